"""Readers and writers for tables, CSV snapshots, the archive and incrementally stored results."""
