"""Stream a folder of incoming Parquet files into a database with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.model import EMPTY_MAPPING
from tallyard.operators.membership import prune_to_batch_keys
from tallyard.schema import RAW_INPUTS
from tallyard.session import run_in_parallel
from tallyard.sources.database import Database, TableFiles
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Tables


class Upsert(NamedTuple):
    """Rows to upsert by ``key``. An existing row is kept if it is newer by ``order_by``."""

    rows: DataFrame
    key: str
    order_by: Sequence[str]


@dataclass
class BatchUpdate:
    """The writes produced by a micro-batch: tables to overwrite, append to or upsert into."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    upsert: dict[str, Upsert] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class FeedJob(ABC):
    """A streaming job that updates several tables of ``database`` in one commit per micro-batch.

    Feeds redeliver messages, and Spark replays a batch after a restart. To avoid double counting, a
    job must either apply messages idempotently or set ``message_id``. IDs are then committed along
    with the updates, and :meth:`apply` sees each message only once. Unlike a watermark, this detects
    duplicates however late they arrive, and it keeps no state on executors.

    ``tables`` holds the source tables used for the job's initial state or for validation.
    """

    name: str
    feed: str
    wanted = "true"
    message_id: str | None = None

    def __init__(self, database: Database, tables: Tables = EMPTY_MAPPING) -> None:
        self.database = database
        self.tables = tables
        self.spark = database.spark
        self._folder = f"{database.folder}/streams/{self.name}"
        self._seen, self._started = f"{self.name}_seen", f"{self.name} has started"

    @abstractmethod
    def initial_tables(self) -> Mapping[str, TableFiles]:
        """Write the initial state of the job's tables, before any messages are processed."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        """Compute the table updates for a batch of rows that match the ``wanted`` filter."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, inbox: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start streaming the files in ``inbox``, resuming from the last checkpoint.

        With a trigger interval ``every``, such as ``"1 minute"``, the query runs until stopped;
        otherwise it ends after processing all available files. ``max_files`` limits the batch size.
        """
        if self._started not in self.database.notes:
            self.database.commit(self.initial_tables(), {self._started: True})
        reader = self.spark.readStream.schema(RAW_INPUTS[self.feed])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (
            reader.parquet(inbox)
            .filter(self.wanted)
            .writeStream.foreachBatch(lambda batch_df, _: self.process(batch_df))
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, inbox: str | None = None) -> DataFrame:
        """Process the files in ``inbox``, or else replay the recorded feed, and return the result."""
        if inbox:
            self.start(inbox).awaitTermination()
        else:
            self.replay()
        return self.result()

    def replay(self, num_batches: int = 3) -> None:
        """Replay the recorded feed in arrival order, restarting the job for each batch."""
        feed_df = self.tables[self.feed]
        inbox = f"{self._folder}/inbox"
        arrival_seconds = F.expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        )
        probabilities = [i / num_batches for i in range(1, num_batches)]
        bounds = feed_df.select(arrival_seconds.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        for lower, upper in pairwise([-inf, *bounds, inf]):
            batch_df = feed_df.filter(
                (arrival_seconds > lower) & (arrival_seconds <= upper)
            )
            batch_df.write.mode("append").parquet(inbox)
            self.start(inbox).awaitTermination()

    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch: write its tables in parallel and commit them atomically."""
        if self.message_id:
            batch_df = self._unseen(batch_df)
        update = self.apply(batch_df)
        if self.message_id:
            update.append[self._seen] = batch_df.select(self.message_id)
        writes = {
            **{
                t: partial(self.database.write, t, df)
                for t, df in update.replace.items()
            },
            **{
                t: partial(self.database.append, t, df)
                for t, df in update.append.items()
            },
            **{
                t: partial(self.database.upsert, t, *args)
                for t, args in update.upsert.items()
            },
        }
        table_files = run_in_parallel(
            self.spark, lambda write: write(), writes.values()
        )
        self.database.commit(dict(zip(writes, table_files)), update.notes)

    def counts_plus(
        self, name: str, increments_df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Return the stored counts plus ``increments_df``, grouped by the ``by`` columns."""
        counts_df = self.database[name]
        sums = [
            F.sum(column).alias(column)
            for column in counts_df.columns
            if column not in by
        ]
        return counts_df.unionByName(increments_df).groupBy(*by).agg(*sums)

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop messages already processed in earlier batches."""
        key = self.message_id
        batch_df = checkpoint(batch_df.distinct())
        if self._seen not in self.database:
            return batch_df
        # IDs increase over time, so filtering on the batch's ID ranges lets Parquet skip most history.
        seen_ids_df = prune_to_batch_keys(batch_df, self.database[self._seen], key)
        return checkpoint(batch_df.join(seen_ids_df, key, "left_anti"))
