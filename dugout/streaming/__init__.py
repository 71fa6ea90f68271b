"""Structured Streaming jobs that keep modeled tables current as staging files arrive.

Each job reads an append-only folder of Parquet files with the staging schema
and keeps its progress and state in a checkpoint folder, so it can be stopped
and restarted at any point without losing or double counting rows.  The jobs
run with the ``availableNow`` trigger by default (process what has arrived,
then stop); pass another trigger for a continuously running query.
"""
