"""Spark SQL expressions that parse raw feed cells into typed values.

Every function takes and returns SQL text, for use in ``selectExpr`` or ``expr``. The parsers never
raise, regardless of the input or ANSI mode: unparseable values become null. Numbers are never
converted to binary floating point.
"""

# Missing-value markers written by spreadsheet and dataframe tools. Matched without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
WHITESPACE_CHARS = " \t\r\n"
MONEY_TYPE = "decimal(10,2)"
FRACTION_TYPE = "decimal(5,4)"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_END_PATTERN = _WHITESPACE_PATTERN + r"\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]{1,2})?"
_PERCENTAGE_PATTERN = (
    _NUMBER_PATTERN.replace("[.]", "[.,]") + _WHITESPACE_PATTERN + "%?"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches_prefix(cell: str, pattern: str) -> str:
    """Check whether the cell starts with the pattern, ignoring leading whitespace."""
    return f"({cell} RLIKE r'^{_WHITESPACE_PATTERN}{pattern}')"


def trim_whitespace(cell: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({cell}, '{WHITESPACE_CHARS}')"


def is_missing(cell: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"({cell} IS NULL OR {cell} IN ({tokens}))"


def is_number(cell: str) -> str:
    """Check for a decimal number in ASCII digits, with an optional one- or two-digit exponent."""
    return _matches_prefix(cell, _NUMBER_PATTERN + _END_PATTERN)


def is_positive(number: str) -> str:
    return _matches_prefix(number, "[+]?[0.,]*+[1-9]")


def is_negative(number: str) -> str:
    return _matches_prefix(number, "-[0.,]*+[1-9]")


def _round_to_decimal(number: str, decimal_type: str) -> str:
    """Round half away from zero to ``decimal_type``, returning null on overflow."""
    # The cast alone rejects a zero with a large exponent, such as 0e99.
    zero_fallback = f"if({_matches_prefix(number, '[+-]?[0.]++[eE]')}, CAST(0 AS {decimal_type}), NULL)"
    return f"coalesce(try_cast({number} AS {decimal_type}), {zero_fallback})"


def truncate_to_bigint(number: str) -> str:
    """Truncate toward zero, returning null on bigint overflow."""
    # Break up long runs of nines so the decimal cast does not round 0.999... up to 1.
    adjusted = f"replace({number}, '{'9' * 19}', '{'9' * 18}0')"
    return f"try_cast({_round_to_decimal(adjusted, 'decimal(38,19)')} AS bigint)"


def exceeds_scale(number: str, scale: int) -> str:
    """Check for non-zero digits beyond ``scale`` decimal places, in a number of any length."""
    digits = f"replace(regexp_extract({number}, '[0-9.]+', 0), '.')"
    integer_length = f"length(regexp_extract({number}, '^[^0-9.]*([0-9]*)', 1))"
    exponent = f"nullif(regexp_extract({number}, '[eE]([+-]?[0-9]+)', 1), '')"
    max_digits = f"greatest({integer_length} + coalesce(try_cast({exponent} AS int), 0) + {scale}, 0)"
    return f"(substring({digits}, {max_digits} + 1) RLIKE '[1-9]')"


def as_text(cell: str) -> str:
    """Return the cell unchanged, or null if it is missing."""
    return f"if({is_missing(cell)}, NULL, {cell})"


def as_name(cell: str) -> str:
    """Return the trimmed cell, or null if it is missing or blank."""
    # Trimming is slow, so skip it unless the first or last character sorts before "!".
    return f"""CASE
        WHEN {is_missing(cell)} THEN NULL
        WHEN {cell} >= '!' AND substring({cell}, -1) >= '!' THEN {cell}
        ELSE nullif({trim_whitespace(cell)}, '')
    END"""


def as_date(cell: str) -> str:
    """Parse a valid YYYY-MM-DD date, ignoring any time component."""
    parsed_date = f"try_cast(substring(trim(LEADING '{WHITESPACE_CHARS}' FROM {cell}), 1, 10) AS date)"
    return f"if({_matches_prefix(cell, f'{_DATE_PATTERN}(?:[ T]|{_END_PATTERN})')}, {parsed_date}, NULL)"


def as_money(cell: str) -> str:
    """Parse an amount, rounding half away from zero to cents. Return null on overflow."""
    return f"if({is_number(cell)}, {_round_to_decimal(cell, MONEY_TYPE)}, NULL)"


def as_price(cell: str) -> str:
    """Parse a monetary amount, defaulting to 0 if the cell is missing."""
    return f"if({is_missing(cell)}, 0.00, {as_money(cell)})"


def as_id(cell: str) -> str:
    """Parse a bigint, truncating toward zero. Return null on overflow."""
    return f"""CASE
        WHEN {_matches_prefix(cell, "[0-9]{1,18}" + _END_PATTERN)} THEN try_cast({cell} AS bigint)
        WHEN {is_number(cell)} THEN {truncate_to_bigint(cell)}
    END"""


def as_count(cell: str) -> str:
    """Parse an int, truncating toward zero. Return null on overflow."""
    return f"try_cast({as_id(cell)} AS int)"


def is_empty_percent(cell: str) -> str:
    return f"({is_missing(cell)} OR {_matches_prefix(cell, '%?' + _END_PATTERN)})"


def extract_percent_number(percentage: str) -> str:
    """Extract the number from a valid percentage, converting a decimal comma to a point."""
    return f"replace(replace({percentage}, '%'), ',', '.')"


def as_percent(cell: str) -> str:
    """Parse a percentage as a fraction clamped to 0..1, defaulting to 0 if missing or empty."""
    overflow_value = f"if({is_positive(cell)}, 100.00, 0.00)"
    number = f"coalesce(try_cast({extract_percent_number(cell)} AS decimal(5,2)), {overflow_value})"
    return f"""CAST(CASE
        WHEN {_matches_prefix(cell, _PERCENTAGE_PATTERN + _END_PATTERN)}
            THEN least(greatest({number}, 0.00), 100.00) * 0.01
        WHEN {is_empty_percent(cell)} THEN 0.0
    END AS {FRACTION_TYPE})"""
