"""The exception that jobs raise on invalid input, and related validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when the data, model or settings passed to a job are invalid."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`InputError` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise InputError(f"Columns absent from {table_name}: {', '.join(missing)}")
