"""Readers and writers for landed tables, the clean zone and JSON Lines folders."""
