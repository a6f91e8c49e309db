"""String helpers for normalising missing values, whitespace and case."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that scrapers and CSV exports use for missing values.
NULL_PLACEHOLDERS = ("", "N/A", "null", "None")

# All characters with the Unicode White_Space property, which excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_NONCHARACTER = "\ufdd0"


def missing_to_null(text: Column) -> Column:
    """Replace exact matches of ``NULL_PLACEHOLDERS`` with null."""
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``d'arlen soi 4b`` becomes ``D'Arlen Soi 4B``.

    ``initcap`` starts a word only after a space, so a mark ending in one is put before each run
    for the call. The mark opens with a letter, so that a sigma before it keeps its proper form.
    """
    marked = F.regexp_replace(text, f"{_CASED_LETTER}+", f"a{_NONCHARACTER} $0")
    return F.regexp_replace(F.initcap(marked), f"[aA]{_NONCHARACTER} ", "")


def capitalise(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def extract(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first regex match, or null if nothing matches."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    labels = (
        F.when(condition, F.lit(label)) for label, condition in conditions.items()
    )
    return F.array_compact(F.array(*labels))
