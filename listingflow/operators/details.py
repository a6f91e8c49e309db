"""Extract the condition and description from listing detail pages.

Sellers put both in several places, so each is extracted by fallback rules, most reliable first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import markup
from listingflow.functions.text import contains_any, strip
from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.harvest import prepare_complete_pages

# The label preceding an explicit condition, the condition phrases to match in the page body, and
# the keywords to match in the Open Graph preview. Earlier entries take precedence.
CONDITION_LABEL = "condition"
CONDITION_PHRASES = (
    "new",
    "used - like new",
    "used - good",
    "used - fair",
    "brand new",
    "like new",
    "excellent condition",
    "good condition",
    "ใหม่",
    "มือสอง",
    "เหมือนใหม่",
    "สภาพดี",
)
PREVIEW_CONDITIONS = ("New", "Used", "ใหม่", "มือสอง")

# To qualify as a description, a meta tag must be longer than META_STUB_LENGTH. A body text block
# must have a length in BODY_LENGTHS and contain neither the site's host nor a boilerplate word.
META_STUB_LENGTH = 20
BODY_LENGTHS = range(51, 1000)
BOILERPLATE_WORDS = ("marketplace", "message", "share")
# Descriptions are truncated to this length to fit the description column.
MAX_DESCRIPTION_LENGTH = 500

_DESCRIPTION_CANDIDATES = ("meta", "og", "blocks")


def extract_page_details(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract each complete page's condition and description, and the rule that matched each."""
    return _choose_description(_parse_pages(pages, site))


def enrich(
    listings: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add ``condition``, ``description`` and ``fetch_id`` from each listing's latest complete page.

    All listings are kept. The columns are null unless ``fetch_details`` is set and a page matches.
    """
    details = F.struct("fetch_id", "condition", *_DESCRIPTION_CANDIDATES)
    fetches = _parse_pages(pages, site).groupBy("run_id", "url")
    latest = fetches.agg(
        F.max_by(details, F.struct("fetched_at", "fetch_id")).alias("page")
    )
    joined = listings.join(latest, ["run_id", "url"], "left")
    masked = joined.withColumn("page", F.when(F.col("fetch_details"), F.col("page")))
    enriched = _choose_description(
        masked.select("*", "page.*"), ["title", "price", "location"]
    )
    return enriched.select(*listings.columns, "condition", "description", "fetch_id")


def _parse_pages(pages: DataFrame, site: Site) -> DataFrame:
    """Replace ``html`` with the extracted condition and description candidates."""
    outline = markup.extract_page_outline(F.col("html"), BODY_LENGTHS)
    leaf_texts = F.transform("spans", lambda span: F.lower(span.leaf))
    parsed = (
        prepare_complete_pages(pages)
        .withColumn("outline", outline)
        .select("*", "outline.*")
        .withColumn("leaves", leaf_texts)
        .withColumn("phrase_ranks", F.transform("leaves", _phrase_rank))
    )
    label_flags = F.transform("leaves", lambda text: text.contains(CONDITION_LABEL))
    best_phrase_pos = _array_position_or_null(
        F.col("phrase_ranks"), F.array_min("phrase_ranks")
    )
    value_span = F.try_element_at(
        "spans", _array_position_or_null(label_flags, F.lit(True)) + 1
    )
    condition, matched_rule = _first_rule_match(
        label=markup.extract_span_text(F.col("text"), value_span),
        keyword=F.try_element_at("spans.leaf", best_phrase_pos),
        meta=F.coalesce(
            *(F.when(F.col("og").contains(word), word) for word in PREVIEW_CONDITIONS)
        ),
    )
    return parsed.select(
        *(name for name in pages.columns if name != "html"),
        condition.alias("condition"),
        matched_rule.alias("condition_found_by"),
        _null_if_stub("meta"),
        _null_if_stub("og"),
        F.filter("blocks", lambda text: _is_prose(text, site)).alias("blocks"),
    )


def _choose_description(
    pages: DataFrame, known_value_cols: Sequence[str] = ()
) -> DataFrame:
    body = F.get(
        F.array_except("blocks", F.array(*known_value_cols).cast("array<string>")), 0
    )
    description, matched_rule = _first_rule_match(
        meta=F.col("meta"), og=F.col("og"), body=body
    )
    description_cols = {
        "description": F.substring(description, 1, MAX_DESCRIPTION_LENGTH),
        "description_found_by": matched_rule,
    }
    return pages.withColumns(description_cols).drop(*_DESCRIPTION_CANDIDATES)


def _phrase_rank(text: Column) -> Column:
    """Return the index of the first ``CONDITION_PHRASES`` entry found in the text, or null."""
    ranks = (
        F.when(text.contains(phrase), rank)
        for rank, phrase in enumerate(CONDITION_PHRASES)
    )
    return F.coalesce(*ranks)


def _array_position_or_null(values: Column, target: Column) -> Column:
    return F.nullifzero(F.array_position(values, target)).cast("int")


def _is_prose(text: Column, site: Site) -> Column:
    boilerplate = [site.host.lower(), *BOILERPLATE_WORDS]
    return ~text.startswith("฿") & ~contains_any(F.lower(text), boilerplate)


def _first_rule_match(**rules: Column) -> tuple[Column, Column]:
    """Return the first non-null rule result and the name of that rule."""
    names = (F.when(result.isNotNull(), name) for name, result in rules.items())
    return F.coalesce(*rules.values()), F.coalesce(*names)


def _null_if_stub(column: str) -> Column:
    content = strip(F.col(column))
    return F.when(F.length(content) > META_STUB_LENGTH, content).alias(column)
