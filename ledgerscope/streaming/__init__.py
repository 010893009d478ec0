"""Incremental ingest of fetched workbook rows as a stream."""
