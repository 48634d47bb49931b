"""End-to-end batch jobs. Each domain module holds composable ``DataFrame -> DataFrame`` steps
and ``run_*`` functions that apply them to a folder of tables (``<name>.parquet``)."""
