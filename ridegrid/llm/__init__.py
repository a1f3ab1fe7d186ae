"""Operators for preparing large text corpora: deduplication, search, scoring, extraction, encoding and archives."""
