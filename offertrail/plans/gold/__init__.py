"""Exports and per-user reports."""
