"""Shared test utilities: synthetic tables, pure-Python reference results and comparison helpers."""
