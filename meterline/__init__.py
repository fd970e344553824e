"""Usage metering for message logs on Spark.

The package reads a partitioned message log of JSON usage records, keeps the
billable ones, rolls them up per 300-second arrival batch and usage key, and
writes bill rows, metric points and an offset ledger.  Around that core it
offers the consumer-side tools: record decoding, message handlers, offset
bookkeeping, lag, replay of offset ranges and batch telemetry reports.

Every transform is a function from DataFrame to DataFrame, so the same code
serves batch backfills and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
