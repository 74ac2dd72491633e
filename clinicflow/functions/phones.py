"""Phone normalisation for the messaging provider."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import digits

COUNTRY_CODE = "55"
MIN_VALID_LENGTH = 12


def messaging_phone(raw: Column) -> Column:
    """'' for a NULL or empty phone; otherwise the country code and all digits.

    The prefix is added even when the number already carries it, and a text
    without digits gives just the prefix: both are how the outbound campaigns
    have always formatted recipients.
    """
    return F.when(raw.isNull() | (raw == ""), F.lit("")).otherwise(
        F.concat(F.lit(COUNTRY_CODE), digits(raw))
    )


def phone_is_valid(phone: Column) -> Column:
    return F.length(phone) >= MIN_VALID_LENGTH
