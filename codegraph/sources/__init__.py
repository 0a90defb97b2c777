"""Readers and writers: Parquet tables, JSON-lines folders, manifest
documents and external stores."""
