"""Streaming and incremental jobs: running log counts, rating upserts, file-by-file ingest."""
