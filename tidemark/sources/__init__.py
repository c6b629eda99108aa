"""Readers for raw envelope tables, broker messages and saved API responses."""
