"""Structured Streaming ingest of the event log into keyed stores."""
