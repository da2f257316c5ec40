"""Parse string columns into typed values. Malformed input returns null and never raises, regardless of ANSI mode.

Spark generates one Java method for all of a table's columns, and the JVM does not JIT-compile methods
larger than 8,000 bytes. Keep these expressions short; a test enforces that limit.
"""

from touchline.functions import array_of, literal

UNKNOWN_LABEL = "Desconocido"

INT16_MAX = 2**15 - 1
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Accepted number and date formats, as Java regular expressions.
INTEGER_PATTERN = r"\A\s*[+-]?\d{1,15}(?:\.\d+)?\s*\z"
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d{1,15}(?:\.\d*)?|\.\d+)\s*\z"
YEAR_FIRST_PATTERN = r"\A *(?!0000)\d{4}([-/])\d\d\1\d\d"
DAY_FIRST_PATTERN = r"(?s)\A *(\d\d?)([-/])(\d\d?)\2(?!0000)(\d{4}).*"

# Non-zero digits past the twentieth decimal place.
_EXCESS_DECIMALS_PATTERN = r"(?<=\.\d{20})0*[1-9]\d*"

_MIN_VALUE_BY_DIGIT_COUNT = array_of(
    [0, 0, *(10**exponent for exponent in range(1, 10))]
)


def is_not_blank(column: str) -> str:
    """Return true unless the value is null, empty or only spaces."""
    return f"coalesce(trim({column}) <> '', false)"


def text(column: str) -> str:
    """Trim surrounding spaces, returning null for blank values."""
    return clean_label(column, default=None)


def clean_label(column: str, default: str | None = UNKNOWN_LABEL) -> str:
    """Trim surrounding spaces, returning ``default`` for null or blank values."""
    return f"IF(trim({column}) <> '', trim({column}), {literal(default)})"


def parse_integer(column: str) -> str:
    """Parse the column as a bigint, rounding half away from zero.

    Nearly all values contain only digits and take a fast path that skips the regex: if the parsed
    value has as many digits as the string has bytes, the string cannot contain other characters.
    """
    digits_only = f"try_cast({column} AS INT) >= get({_MIN_VALUE_BY_DIGIT_COUNT}, octet_length({column}))"
    rounded = f"IF({column} RLIKE {literal(INTEGER_PATTERN)}, BIGINT(try_cast({column} AS DECIMAL(16, 0))), NULL)"
    return f"IF({digits_only}, BIGINT({column}), {rounded})"


def number(column: str) -> str:
    """Parse the column as an unrounded decimal.

    Non-zero digits past the twentieth decimal place are replaced with a single trailing 1 (a sticky
    digit), so later rounding and range checks give the same result as at full precision.
    """
    truncated = f"IF(octet_length({column}) > 21, regexp_replace({column}, {literal(_EXCESS_DECIMALS_PATTERN)}, '1'), {column})"
    return f"IF({column} RLIKE {literal(NUMBER_PATTERN)}, try_cast({truncated} AS DECIMAL(38, 21)), NULL)"


def parse_date(column: str) -> str:
    """Parse a leading date in ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``d/M/yyyy`` or ``d-M-yyyy`` format."""
    year_first = literal(YEAR_FIRST_PATTERN)
    day_first = literal(DAY_FIRST_PATTERN)
    return f"""try_cast(CASE
        WHEN {column} RLIKE {year_first} THEN replace(substr(ltrim({column}), 1, 10), '/', '-')
        WHEN {column} RLIKE {day_first} THEN regexp_replace({column}, {day_first}, '$4-$3-$1')
    END AS DATE)"""


def null_if_out_of_range(value: str, low: float, high: float) -> str:
    """Return the value if it is between ``low`` and ``high`` inclusive, otherwise null."""
    return f"IF({value} >= {low} AND {value} <= {high}, {value}, NULL)"


def is_out_of_range(value: str, low: float, high: float) -> str:
    """Return true if the value is below ``low`` or above ``high``. Null input returns null."""
    return f"({value} < {low} OR {value} > {high})"


def to_money(value: str) -> str:
    """Cast a euro amount to two decimal places, returning null if it is negative or at least 10^12."""
    return f"IF({value} >= 0, try_cast({value} AS DECIMAL(14, 2)), NULL)"
