"""Scalar column expressions that require no shuffle."""
