"""tally: word, click and message counting on Spark DataFrames, SQL and Structured Streaming.

Modules
-------
functions   Column expressions: tokenizers, UTF-8 decoding, click-log and JSON field parsing.
operators   DataFrame -> DataFrame building blocks: counts, ranked groups, metrics, sketches.
sources     Readers and writers: parquet tables, text folders, JSON lines, JDBC, catalog, broker.
plans       End-to-end batch jobs over a folder of tables.
streaming   The same work on Structured Streaming: per-batch, running and sliding counts,
            replays, checkpointed recovery and consumer-offset bookkeeping.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
