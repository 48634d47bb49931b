"""Structured Streaming jobs: per-batch, running and sliding counts, replays, previews,
checkpointed recovery and consumer-offset bookkeeping.

Sources are any streaming DataFrame: a folder of files (``sources.file_stream``), a text
inbox (``sources.line_stream``) or a broker (``tally.sources.topics.subscribe``). Results are
written per micro-batch through ``foreachBatch`` into tables keyed by batch id, which makes a
replayed batch overwrite its own output instead of duplicating it.
"""
