"""Offer performance reports."""
