"""Date keys and football seasons."""

SEASON_START_MONTH = 7


def to_date_key(date_expr: str) -> str:
    """Convert a date to an integer key in yyyymmdd format."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_key_to_year(date_key: str) -> str:
    """Extract the calendar year from a date key."""
    return f"CAST({date_key} DIV 10000 AS INT)"


def date_key_to_month(date_key: str) -> str:
    """Extract the month (1 to 12) from a date key."""
    return f"CAST({date_key} DIV 100 % 100 AS INT)"


def date_key_to_date(date_key: str) -> str:
    """Convert a date key to a date."""
    return f"make_date({date_key_to_year(date_key)}, {date_key_to_month(date_key)}, {date_key} % 100)"


def date_key_to_season(date_key: str) -> str:
    """Return the calendar season (July to June) of a date key, identified by its start year."""
    return f"({date_key_to_year(date_key)} - IF({date_key_to_month(date_key)} < {SEASON_START_MONTH}, 1, 0))"
