"""Text checks and conversions used when mapping deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction or a fraction alone,
# optional exponent. Infinity, NaN and hexadecimal forms are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading and trailing white space (Java's \s class).
_EDGE_SPACE = r"^\s+|\s+$"

# A stored password counts as a digest when it is lower-case hex of SHA-256's length.
DIGEST_PATTERN = r"^[0-9a-f]{64}\z"


def strip_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_decimal_text(col: Column) -> Column:
    """True when the text, without surrounding white space, is a decimal number; null stays null."""
    return strip_space(col).rlike(DECIMAL_PATTERN)


def decimal_or_null(col: Column) -> Column:
    """The nearest double to the decimal text, or null when the text is not a number."""
    return F.when(is_decimal_text(col), strip_space(col).try_cast("double"))


def cast_fails(col: Column) -> Column:
    """True for non-null text that is not a decimal number."""
    return col.isNotNull() & ~is_decimal_text(col)


def integer_or_null(col: Column) -> Column:
    """Digits, with spaces around them allowed, as a 32-bit number; null for other or larger text."""
    return F.when(col.rlike(r"^\x20*[0-9]+\x20*\z"), F.trim(col).try_cast("int"))


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(col, 256)


def is_digest(col: Column) -> Column:
    return col.rlike(DIGEST_PATTERN)


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")
