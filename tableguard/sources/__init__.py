"""Readers and writers: declared table schemas, snapshots and text dumps."""
