"""Readers: stored tables, delimited text, inboxes, event indexes, control records, JDBC, remote search."""
