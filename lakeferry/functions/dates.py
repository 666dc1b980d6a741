"""SQL expressions for legacy date strings, month labels and UTC dates."""

UNKNOWN_MONTH = "unknown"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# (start, length) of each field in yyyyMMdd.
_YEAR, _MONTH, _DAY = (1, 4), (5, 2), (7, 2)


def _hyphenate_substrings(text: str, *spans: tuple[int, int]) -> str:
    """Join (start, length) substrings with hyphens. Slicing by byte is much faster than by character."""
    concat_args = ", binary('-'), ".join(
        f"substr(binary({text}), {start}, {length})" for start, length in spans
    )
    return f"string(concat({concat_args}))"


def parse_date(text: str) -> str:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date, or return null.

    Padding, other formats, invalid dates and year zero yield null and never raise an error.
    A cast is several times faster than a date formatter. It validates every digit but the last,
    where it would also accept a space or a ``T``.
    """
    last_byte = f"substr(binary({text}), 8)"
    ends_in_digit = f"{last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    guard = f"octet_length({text}) = 8 AND {text} >= '0001' AND {ends_in_digit}"
    return f"CASE WHEN {guard} THEN try_cast({_hyphenate_substrings(text, _YEAR, _MONTH, _DAY)} AS DATE) END"


def normalize_date_format(text: str) -> str:
    """Trim and convert yyyy/MM/dd, yyyy-MM-dd or dd-MM-yyyy to yyyyMMdd for ``parse_date``."""
    year_first = r"r'^([0-9]{4})([/-])([0-9]{2})\2([0-9]{2})\z', '$1$3$4'"
    day_first = r"r'^([0-9]{2})-([0-9]{2})-([0-9]{4})\z', '$3$2$1'"
    return f"regexp_replace(regexp_replace(trim({text}), {year_first}), {day_first})"


def days_between(start: str, end: str) -> str:
    """Return the signed number of days from ``start`` to ``end``."""
    return f"datediff({end}, {start})"


def month_label(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``, or return ``unknown`` for null."""
    return f"coalesce(date_format({date_expr}, 'yyyy-MM'), '{UNKNOWN_MONTH}')"


def parse_month(text: str) -> str:
    """Extract ``yyyy-MM`` from a valid ``yyyyMMdd`` string, or return null."""
    return f"CASE WHEN {parse_date(text)} IS NOT NULL THEN {_hyphenate_substrings(text, _YEAR, _MONTH)} END"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight_micros}) DIV {MICROS_PER_DAY}))"


def micros_between(start: str, end: str) -> str:
    """Return signed microseconds from ``start`` to ``end``; integers sum without rounding errors."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def micros_to_seconds(micros: str) -> str:
    """Convert microseconds to fractional seconds."""
    return f"({micros}) / {MICROS_PER_SECOND}D"
