"""Jobs that ingest files from the rigs and export files for use outside Spark."""
