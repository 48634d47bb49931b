"""DataFrame -> DataFrame building blocks used by the jobs in ``tally.plans`` and ``tally.streaming``."""
