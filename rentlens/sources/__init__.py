"""Readers for the input formats and writers for persisted job outputs."""
