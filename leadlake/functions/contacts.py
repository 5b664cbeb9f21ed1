"""Normalization and validation of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text

# Dummy values that respondents enter to bypass a required field.
PLACEHOLDER_EMAIL = "none@none.example"
PLACEHOLDER_PHONE = "99900000000"

_EMAIL_PATTERN = r"^[^ @]++@(?=[^ @]++\z)[^ @]+\.[^ @]"


def extract_phone_digits(phone: Column | str) -> Column:
    """Strip all non-digit characters from a phone number."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def is_usable_email(email: Column | str) -> Column:
    """Check that the address is well-formed and is not the placeholder. Never returns null."""
    normalized_email = normalize_text(email)
    return F.coalesce(
        normalized_email.rlike(_EMAIL_PATTERN)
        & (normalized_email != PLACEHOLDER_EMAIL),
        F.lit(False),
    )


def is_usable_phone(phone: Column | str) -> Column:
    """Check that the number has 8 to 15 digits and is not the placeholder. Never returns null."""
    digits = extract_phone_digits(phone)
    return F.coalesce(
        F.length(digits).between(8, 15) & (digits != PLACEHOLDER_PHONE), F.lit(False)
    )
