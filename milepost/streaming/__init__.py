"""Structured Streaming queries that keep tables up to date as model run outputs arrive."""
