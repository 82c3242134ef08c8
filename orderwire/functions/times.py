"""ISO date and timestamp parsing, independent of the session time zone."""

# Stricter than a cast, which also accepts "2024", "2024-1-5" and trailing characters.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(T{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def _if_valid_timestamp(text: str, value: str) -> str:
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', {value}, NULL)"


def parse_date(text: str) -> str:
    """Parse the date part of ``text``, ignoring any time and time zone."""
    return _if_valid_timestamp(text, f"try_cast(left({text}, 10) AS DATE)")


def _has_offset(text: str) -> str:
    return f"(length({text}) > 10 AND substring({text}, -6, 1) IN ('+', '-'))"


def _strip_timezone(text: str) -> str:
    return f"IF({_has_offset(text)}, left({text}, length({text}) - 6), replace({text}, 'Z'))"


def parse_local_timestamp(text: str) -> str:
    """Parse ``text`` as a local timestamp, ignoring any time zone. Date-only values default to midnight."""
    return _if_valid_timestamp(
        text, f"try_cast({_strip_timezone(text)} AS TIMESTAMP_NTZ)"
    )


def parse_timestamp(text: str) -> str:
    """Parse ``text`` as a timestamp, assuming UTC if it has no time zone."""
    as_utc = f"try_cast(concat({_strip_timezone(text)}, IF(length({text}) = 10, 'T00:00:00Z', 'Z')) AS TIMESTAMP_LTZ)"
    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    minutes = f"(CAST(substring({text}, -5, 2) AS BIGINT) * 60 + CAST(right({text}, 2) AS BIGINT))"
    offset = f"IF({_has_offset(text)}, IF(substring({text}, -6, 1) = '-', -1, 1) * {minutes}, 0)"
    return _if_valid_timestamp(
        text, f"timestamp_micros(unix_micros({as_utc}) - {offset} * 60000000)"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def time_bucket_start(timestamp: str, bucket_seconds: int) -> str:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of ``bucket_seconds``."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {bucket_seconds:d}))"
