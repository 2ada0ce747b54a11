"""Readers: stored tables, text files, JSON Lines and JSON array files, and the
same formats delivered as file bodies inside a table."""
