"""Multi-step pipelines: chained SQL statements and the end-to-end surveillance extraction."""
