"""Structured Streaming: feed intake and the market closer that keeps the histories current."""
