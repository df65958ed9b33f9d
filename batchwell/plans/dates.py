"""Logical dates used by the predefined queries. The underlying jobs accept any date."""

from datetime import UTC, datetime


def logical_date_at(hour: int) -> datetime:
    """Return the logical date of the hourly run that starts at ``hour`` UTC on 10 March 2024."""
    return datetime(2024, 3, 10, hour, tzinfo=UTC)


NOON_RUN = logical_date_at(12)
