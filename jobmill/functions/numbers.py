"""Strict number parsing and IEEE arithmetic."""

# Stricter than Spark's built-in cast, which also accepts '12d', '0x1p3' and ' 48'.
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))"
)
_MAX_BIGINT = 2**63 - 1


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_number(text: str) -> str:
    """Check whether the string is a decimal number, NaN or infinity, with no surrounding characters."""
    return is_full_match(text, _NUMBER_PATTERN)


def is_bigint_text(text: str) -> str:
    """Check whether the string is an optionally signed integer that fits in 64 bits."""
    return f"({is_full_match(text, r'[+-]?\d+')} AND try_cast({text} AS bigint) IS NOT NULL)"


def cast_to_double(text: str) -> str:
    """Cast a validated numeric string to the nearest double. The fallback covers signed 'nan', which fails to cast."""
    return f"coalesce(try_cast({text} AS double), double('NaN'))"


def parse_number(text: str) -> str:
    """Parse a string to the nearest double; null if it is not a valid number."""
    return f"if({is_number(text)}, {cast_to_double(text)}, NULL)"


def truncate(value: str) -> str:
    """Truncate a double toward zero to a bigint; null for NaN, infinity and values outside the 64-bit range."""
    # No double equals the largest bigint: the cast only yields it by clamping 2^63.
    return f"nullif(try_cast({value} AS bigint), {_MAX_BIGINT})"


def is_finite(value: str) -> str:
    """Check whether a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def is_finite_positive(value: str) -> str:
    """Check whether a double is finite and greater than zero."""
    return f"({value} > 0 AND {is_finite(value)})"


def ieee_divide(dividend: str, divisor: str) -> str:
    """Divide with IEEE semantics: a zero divisor gives signed infinity or NaN, where Spark would fail or give null."""
    return f"if(({divisor}) = 0, ({dividend}) * pow({divisor}, -1), ({dividend}) / ({divisor}))"


def floor_log2(value: str) -> str:
    """Compute floor(log2(value)) for a positive value. Exact even near a power of two."""
    rounded_log2 = f"rint(log2({value}))"
    return f"int({rounded_log2} - if(pow(2, {rounded_log2}) > {value}, 1, 0))"


def floor_to_multiple(value: str, step: int) -> str:
    """Round a bigint down to a multiple of `step`. The result is a decimal to avoid overflow."""
    return f"(cast({value} AS decimal(20)) - pmod({value}, {step}))"
