"""Streaming jobs that incrementally update tables from file feeds.

Each is a :class:`~tallyard.streaming.feed.FeedJob`, which can run continuously via ``start``. The
functions here run a job until it has processed all files in ``inbox`` and return its result.
Without an inbox, they replay the feed recorded in the source.
"""

from tallyard.streaming.inserts import stream_client_balance, stream_insert_intake
from tallyard.streaming.orders import stream_daily_status_counts, stream_order_upsert
from tallyard.streaming.turnaround import stream_order_turnaround

__all__ = [
    "stream_client_balance",
    "stream_daily_status_counts",
    "stream_insert_intake",
    "stream_order_turnaround",
    "stream_order_upsert",
]
