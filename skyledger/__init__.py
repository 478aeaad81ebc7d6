"""Spark jobs that ingest, clean, validate and summarise daily weather observations per city."""
