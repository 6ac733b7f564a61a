"""Structured Streaming jobs.

Each job reads an input table as a file stream, processes all available data and returns its output
table. Rerun it with the same ``out_dir`` to ingest new files or to recover from an interruption.
Reports can arrive more than a year late, so no job uses a watermark or drops late data.
"""
