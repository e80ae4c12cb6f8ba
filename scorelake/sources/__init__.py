"""Readers and writers: typed table scans, CSV scans, layer tables, history."""
