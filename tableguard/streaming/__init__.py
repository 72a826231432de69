"""Structured Streaming forms of archiving, auditing and detection."""
