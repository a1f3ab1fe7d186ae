"""Readers and writers: input tables, delimited lines, feed messages, history tables."""
