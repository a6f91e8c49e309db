"""Parse baht amounts and assign price categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import WHITE_SPACE

NO_PRICE = "Price Not Listed"

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# Currency symbols and separators that the default parser removes from anywhere in the string.
IGNORED_CHARACTERS = "฿,THB" + WHITE_SPACE

# Price categories and their exclusive upper bounds.
CATEGORIES = (
    ("Budget (<5K)", 5000),
    ("Mid-Range (5K-15K)", 15000),
    ("Premium (15K-30K)", 30000),
)
TOP_CATEGORY = "Luxury (>30K)"
NO_CATEGORY = "Unknown"

_AMOUNT_PATTERN = r"[0-9]++(?:[,\p{IsWhite_Space}][0-9]{3}(?![0-9]))*+(?:\.[0-9]+)?"


def amount(price: Column) -> Column:
    """Parse the first digit sequence after removing currency symbols and separators; null if none.

    This parser drops decimals and concatenates adjacent prices. See :func:`strict_amount`.
    """
    normalised = F.translate(price, THAI_DIGITS + IGNORED_CHARACTERS, ASCII_DIGITS)
    return F.regexp_extract(normalised, "[0-9]+", 0).try_cast("double")


def strict_amount(price: Column) -> Column:
    """Parse the first well-formed amount, allowing thousands separators and decimals."""
    amount_text = F.regexp_extract(
        F.translate(price, THAI_DIGITS, ASCII_DIGITS), _AMOUNT_PATTERN, 0
    )
    return F.regexp_replace(amount_text, "[^0-9.]", "").try_cast("double")


def category(baht: Column) -> Column:
    """Return the price category for an amount."""
    label = F.when(baht.isNull(), NO_CATEGORY)
    for name, upper_bound in CATEGORIES:
        label = label.when(baht < upper_bound, name)
    return label.otherwise(TOP_CATEGORY)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
