"""Readers and writers: declared-schema table scans, JSON Lines and neighbour-table sinks."""
