"""Input validation for jobs."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when an input is missing or does not meet the job's requirements."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``source``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(f"{source} lacks the required column(s): {', '.join(missing)}")
