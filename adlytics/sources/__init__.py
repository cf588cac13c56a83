"""Readers: stored tables, raw log lines and the app dictionary file."""
