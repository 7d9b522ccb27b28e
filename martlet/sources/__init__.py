"""Readers and writers: typed table scans, CSV exports, text folders and the mart store."""
