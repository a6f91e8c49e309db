"""The deterministic train/test split and text features shared by both models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One in this many URLs is held out for testing.
TEST_SPLIT_MODULUS = 5

# Matches runs of Thai, other letters, or digits. ``iphone13pro`` splits into three words.
_WORD_PATTERN = r"\p{IsThai}+|[\p{L}\p{M}&&[^\p{IsThai}]]+|\p{Nd}+"


def assign_data_split(url: Column) -> Column:
    """Assign ``train`` or ``test`` by URL checksum, so a listing always gets the same split."""
    return F.when(
        F.crc32(url.cast("binary")) % TEST_SPLIT_MODULUS == 0, "test"
    ).otherwise("train")


def words(text: Column) -> Column:
    """Tokenise text into lowercase words, returning an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def with_bigrams(terms: Column) -> Column:
    """Return the terms followed by their bigrams."""
    next_terms = F.slice(terms, 2, F.size(terms))
    bigrams = F.zip_with(
        terms, next_terms, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.concat(terms, F.array_compact(bigrams))
