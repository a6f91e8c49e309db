"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL.

Each text is split into sentences, and those that match a known pattern or contain a legal keyword
are mapped to identifiers. Ordered rules then rewrite the identifier sequence, each consuming the
sentences it matches. A licence's clauses must therefore appear in order, and merely mentioning a
licence does not count as a grant.
"""

from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tables import unpack_row_struct

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")
# Identifier for a legal sentence that matches no known pattern.
UNKNOWN = "Unknown"


class LicenceRule(NamedTuple):
    """A licence and its regular expression over sentence identifiers, each followed by a space."""

    licence: str
    category: str
    sentences: str


# Keywords that mark a sentence as legal text.
_LEGAL_WORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "distribut",
    "domain",
)
_LEGAL_WORDS += ("commons", "cc0", "cc by", "cc-by", "gpl", "advertising")
# Every known sentence without a legal keyword contains one of these. They are common words, so a
# sentence with only these must also match a known pattern. Each is a single word, so it cannot be
# split by a line break.
_CUE_WORDS = ("under", "terms", "software", "gnu")

_SENTENCE_END = "|".join(
    [
        r"\.(?<!\bv\.)(?:\s|\z)",
        r":[ \t\r]*\n|(?<=\bmet):",
        r"\n[^\p{L}\p{N}\n]*\n",
        r"\n(?=[^\p{L}\p{N}\n]*(?:copyright\W+(?:c\b|\d)|spdx|all rights|permission (?:is|to)))",
    ]
)

_LICENSED_UNDER = (
    r"(?:licensed|released|distributed|published|available|modify it) under"
)
_GRANT = rf"(?:{_LICENSED_UNDER}(?: the terms of)?(?: the| an?)?|spdx license identifier|^license)"
_VERSION = r"(?:\b.{0,90}?\bversion | ?v? ?)"
_GPL = rf"{_GRANT} (?:gnu )?(?:general public license|gpl)"
_CC_BY = rf"{_GRANT} (?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"

# Patterns for known sentences, taken from public licence texts and their standard notices,
# lowercased and without punctuation. The first matching pattern determines the identifier.
SENTENCE_PATTERNS = {
    "Denial": rf"\b(?:not|never|no longer) {_LICENSED_UNDER}",
    "AgplGrant": rf"{_GRANT} (?:gnu )?(?:affero general public license|agpl)",
    "LgplGrant": rf"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "Gpl2Grant": rf"{_GPL}{_VERSION}2\b",
    "Gpl3Grant": rf"{_GPL}{_VERSION}3\b",
    "GplGrant": _GPL,
    "GnuNoWarranty": r"in the hope that it will be useful but without any warranty",
    "GnuDetails": r"see the gnu (?:\w+ )?general public license for more details",
    "GnuCopy": r"you should have received a copy of the gnu",
    "MplGrant": rf"(?:{_GRANT}|to the terms of the) (?:mozilla public license|mpl){_VERSION}2",
    "ApacheGrant": rf"{_GRANT} apache(?: software)?(?: license)?{_VERSION}2\b",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "ApacheAsIs": r"distributed under the license is distributed on an as is basis",
    "MitGrant": rf"{_GRANT} (?:mit|expat)\b",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"copyright notice and this permission notice shall be included in all copies",
    "IscGrant": rf"{_GRANT} isc\b",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "Bsd2Grant": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Grant": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BsdPermission": r"redistribution and use in source and binary forms with or without",
    "BsdSource": r"redistributions of source code must retain the",
    "BsdBinary": r"redistributions in binary form must reproduce the",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdNoEndorsement": r"be used to endorse or promote products derived from this software",
    "AsIs": r"software is provided (?:by .{0,90} )?as is",
    "CcByNcNdGrant": rf"{_CC_BY} {_NC} {_ND}\b",
    "CcByNcSaGrant": rf"{_CC_BY} {_NC} {_SA}\b",
    "CcByNcGrant": rf"{_CC_BY} {_NC}\b",
    "CcByNdGrant": rf"{_CC_BY} {_ND}\b",
    "CcBySaGrant": rf"{_CC_BY} {_SA}\b",
    "CcByGrant": rf"{_CC_BY}\b",
    "Cc0Grant": rf"{_GRANT} (?:cc0|creative commons (?:cc0|zero))\b",
    "Unencumbered": r"free and unencumbered software released into the public domain",
    "Dedication": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "Reserved": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c )?\d{4}\b",
}

# Many software licences open with "All rights reserved" boilerplate, so match it as part of them.
_HEADING = r"(?:Copyright Reserved )?"
_GNU_TAIL = r"(?:GnuNoWarranty )?(?:GnuDetails )?(?:GnuCopy )?"
_BSD = r"(?:Reserved )?BsdPermission BsdSource BsdBinary "

# Rules are applied in order. A licence that extends another must come before it.
RULES = (
    LicenceRule("AGPL", "copyleft", f"{_HEADING}AgplGrant {_GNU_TAIL}"),
    LicenceRule("LGPL", "copyleft", f"{_HEADING}LgplGrant {_GNU_TAIL}"),
    LicenceRule("GPL-3.0", "copyleft", f"{_HEADING}Gpl3Grant {_GNU_TAIL}"),
    LicenceRule("GPL-2.0", "copyleft", f"{_HEADING}Gpl2Grant {_GNU_TAIL}"),
    LicenceRule("GPL", "copyleft", f"{_HEADING}GplGrant {_GNU_TAIL}"),
    LicenceRule("MPL-2.0", "copyleft", f"{_HEADING}MplGrant "),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        f"{_HEADING}ApacheGrant (?:ApacheCopy )?(?:ApacheAsIs )?",
    ),
    LicenceRule(
        "MIT",
        "permissive",
        f"{_HEADING}(?:MitPermission MitNotice (?:AsIs )?|MitGrant )",
    ),
    LicenceRule("ISC", "permissive", f"{_HEADING}(?:IscPermission AsIs |IscGrant )"),
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD}BsdAdvertising BsdNoEndorsement (?:AsIs )?",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD}BsdNoEndorsement (?:AsIs )?|{_HEADING}Bsd3Grant ",
    ),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD}AsIs |{_HEADING}Bsd2Grant "),
    LicenceRule("CC-BY-NC-ND", "restricted", "CcByNcNdGrant "),
    LicenceRule("CC-BY-NC-SA", "restricted", "CcByNcSaGrant "),
    LicenceRule("CC-BY-NC", "restricted", "CcByNcGrant "),
    LicenceRule("CC-BY-ND", "restricted", "CcByNdGrant "),
    LicenceRule("CC-BY-SA", "copyleft", "CcBySaGrant "),
    LicenceRule("CC-BY", "permissive", "CcByGrant "),
    LicenceRule("CC0-1.0", "public_domain", "Cc0Grant "),
    LicenceRule("Unlicense", "public_domain", "Unencumbered "),
    LicenceRule("Public-Domain", "public_domain", "Dedication "),
    LicenceRule("All-Rights-Reserved", "proprietary", "Reserved "),
)


def scan_licences(documents: DataFrame) -> DataFrame:
    """Add the licences detected in the full ``text`` of each row, without a shuffle.

    ``sentence_ids`` lists the legal sentences in order, and ``licences`` lists the distinct
    licences they match. ``licence`` is the most restrictive of these, with ties broken by ``RULES``
    order, and ``licence_category`` is its category. Existing columns with these names are replaced.

    If no licence matches, ``licence`` is null and the category is ``unknown`` when there are legal
    sentences, or ``none`` otherwise (as for null or empty text). All rows are preserved, including
    duplicates.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.lower("text").alias("lowered")
    )
    with_sentence_ids = rows.select(
        "row", _extract_sentence_ids(F.col("lowered")).alias("ids")
    )
    with_licences = with_sentence_ids.select(
        "row", "ids", _apply_rules(F.col("ids")).alias("licences")
    )

    ranked_rules = sorted(RULES, key=lambda rule: CATEGORIES.index(rule.category))
    most_restrictive = F.get(
        F.array_intersect(F.lit([r.licence for r in ranked_rules]), "licences"), 0
    )
    category_map = F.create_map(
        *map(F.lit, chain.from_iterable(rule[:2] for rule in RULES))
    )
    fallback_category = F.when(F.size("ids") > 0, "unknown").otherwise("none")
    new_columns = {
        "sentence_ids": F.col("ids"),
        "licences": F.col("licences"),
        "licence": most_restrictive,
        "licence_category": F.coalesce(
            F.try_element_at(category_map, most_restrictive), fallback_category
        ),
    }
    return unpack_row_struct(with_licences, new_columns)


def _contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    return reduce(or_, map(text.contains, keywords))


def _may_be_legal_text(text: Column) -> Column:
    return _contains_any(text, _LEGAL_WORDS + _CUE_WORDS)


def _extract_sentence_ids(lowercase_text: Column) -> Column:
    candidates = F.filter(F.split(lowercase_text, _SENTENCE_END), _may_be_legal_text)
    sentence_ids = F.array_compact(
        F.transform(F.transform(candidates, _normalise), _classify_sentence)
    )
    return F.when(_may_be_legal_text(lowercase_text), sentence_ids).otherwise(F.array())


def _normalise(sentence: Column) -> Column:
    """Strip punctuation, line breaks and comment markers, and standardise on "license" spelling."""
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    pattern_matches = (
        F.when(sentence.rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return F.coalesce(
        *pattern_matches, F.when(_contains_any(sentence, _LEGAL_WORDS), UNKNOWN)
    )


def _apply_rules(sentence_ids: Column) -> Column:
    sequence = F.concat(F.array_join(sentence_ids, " "), F.lit(" "))
    for rule in RULES:
        sequence = F.regexp_replace(
            sequence, rf"(?<!\S)(?:{rule.sentences})", f"[{rule.licence}] "
        )
    licences = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]")))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())
