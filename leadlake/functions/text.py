"""Normalization of free-text input and conversion between strings and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TAG = "(none)"
UNKNOWN = "(unknown)"

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def normalize_campaign_tag(text: Column | str) -> Column:
    """Normalize a source, medium or campaign for grouping in reports, defaulting to ``NO_TAG``."""
    return F.coalesce(normalize_text(text), F.lit(NO_TAG))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with the ``UNKNOWN`` label that reports use for missing values."""
    return F.coalesce(text, F.lit(UNKNOWN))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; anything else is null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def number_text(number: Column) -> Column:
    """Format ``number`` as the shortest string that round-trips, e.g. 5.0, 1.5 or 1.0E7.

    Before version 19, Java prints some very large and very small doubles with extra digits.
    These are reformatted so that stored answers do not depend on the cluster's Java version.
    """

    def format_if_lossless(precision: int) -> Column:
        padded = F.format_string(f"%.{precision - 1}e", number)
        text = F.regexp_replace(padded, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
        return F.when(text.try_cast("double") == number, text)

    default_text = number.cast("string")
    has_extreme_magnitude = (number != 0) & ~F.abs(number).between(1e-3, 1e15)
    return F.coalesce(
        F.when(
            has_extreme_magnitude, F.coalesce(*map(format_if_lossless, (15, 16, 17)))
        ),
        default_text,
    )
