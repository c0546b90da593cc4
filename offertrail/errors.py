"""User-facing exceptions for missing or invalid input data."""

from __future__ import annotations

from collections.abc import Iterable


class MissingTableError(ValueError):
    """Raised when tables required by a job are missing from a directory."""

    def __init__(self, directory: str, table_names: Iterable[str]) -> None:
        super().__init__(f"Missing tables in {directory}: {', '.join(table_names)}")


class BadDataError(ValueError):
    """Raised on an invalid row in strict mode, or when a stored table fails validation."""
