"""Analyses implemented as DataFrame transformations. Nothing in this package publishes a table."""
