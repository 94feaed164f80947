"""Strict parsing of payment timestamps, independent of the system and session time zones.

A valid timestamp is ``YYYY-MM-DD``, a ``T`` or a space, ``HH:MM:SS`` and an optional ``Z`` or
offset such as ``+03:00``. The default is UTC. The parsers return null for any other input.
"""

SECONDS_PER_DAY = 86_400

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"r'^(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE})?\z'"


def _parse_two_digits(timestamp: str, position: int) -> str:
    return f"try_cast(substr({timestamp}, {position}, 2) AS INT)"


def parse_local_date(timestamp: str) -> str:
    """Parse the local date, ignoring the offset. Invalid dates become null, never rolling over."""
    return f"CASE WHEN {timestamp} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast(substr({timestamp}, 1, 10) AS DATE) END"


def is_valid(timestamp: str) -> str:
    """Check whether the string is a valid timestamp, returning false for null."""
    return f"({parse_local_date(timestamp)} IS NOT NULL)"


def date_features(timestamp: str) -> dict[str, str]:
    """Extract the hour, day, month and year in the payer's local time, keyed by feature name."""
    local_date = parse_local_date(timestamp)
    return {
        "transaction_hour": f"CASE WHEN {is_valid(timestamp)} THEN {_parse_two_digits(timestamp, 12)} END",
        "transaction_day": f"dayofmonth({local_date})",
        "transaction_month": f"month({local_date})",
        "transaction_year": f"year({local_date})",
    }


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp string to epoch seconds, applying its UTC offset."""
    hour, minute, second = (
        _parse_two_digits(timestamp, position) for position in (12, 15, 18)
    )
    abs_offset = f"({_parse_two_digits(timestamp, 21)} * 3600 + {_parse_two_digits(timestamp, 24)} * 60)"
    offset = f"CASE substr({timestamp}, 20, 1) WHEN '+' THEN {abs_offset} WHEN '-' THEN -{abs_offset} ELSE 0 END"
    midnight = f"unix_date({parse_local_date(timestamp)}) * {SECONDS_PER_DAY}L"
    return f"({midnight} + {hour} * 3600 + {minute} * 60 + {second} - {offset})"


def utc_timestamp(epoch_seconds: str) -> str:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {epoch_seconds}))"


def utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return (
        f"date_from_unix_date(CAST(floor({epoch_seconds} / {SECONDS_PER_DAY}) AS INT))"
    )
