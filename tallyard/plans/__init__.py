"""Batch jobs. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is anything that :func:`tallyard.open_tables` accepts. Jobs that write output also take a
``target`` directory; if it is omitted, they do a dry run in scratch space.
"""
