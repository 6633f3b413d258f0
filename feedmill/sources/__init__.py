"""Readers and writers: stored tables, the status feed, plain files and snapshot tables."""
