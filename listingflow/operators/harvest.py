"""Extract listing rows from search result pages.

Pages are parsed map-side; only the small extracted rows are shuffled afterwards.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import markup
from listingflow.functions.text import capitalise, contains_any
from listingflow.functions.urls import DEFAULT_SITE, Site, canonical_url
from listingflow.operators.ingest import repartition_for_parsing
from listingflow.operators.keyed import (
    null_safe_join,
    drop_copies,
    first_per_key,
    first_per_key_in_group,
)
from listingflow.operators.ordered import number_rows
from listingflow.operators.skew import split_oversized
from listingflow.schemas import CARD_LISTING, RUN
from listingflow.session import limit_arrow_batch_size
from listingflow.storage.scratch import materialise

# A page without this closing tag was truncated in transfer.
PAGE_END = "</html>"
# Text of up to this many characters is treated as a badge, not a title.
BADGE_LENGTH = 3
# Approximate number of cards per page, used to estimate a run's size before parsing.
CARDS_PER_PAGE = 20

SEARCH_KEY = ("run_id", "keyword")
CARD_ORDER = ("scroll_no", "page_id", "link_no")


@dataclass(frozen=True)
class CardRules:
    """A scraper's rules for parsing the card that contains a listing link."""

    # Currency markers that identify a leaf span as the price.
    currencies: tuple[str, ...] = ("฿", "THB")
    # Lower-case place names that identify a span as the location.
    places: tuple[str, ...] = ()
    # Whether a span with child elements can be the location.
    nested_places: bool = False
    # Whether a missing location defaults to the search location.
    default_location: bool = True
    # Whether untitled cards take part in deduplication, suppressing later cards with the same URL.
    untitled_cards_count: bool = True
    # The site the pages were scraped from.
    site: Site = DEFAULT_SITE

    def on(self, site: Site) -> Self:
        """Return a copy of these rules for another site."""
        return replace(self, site=site)

    def is_price(self, span: Column) -> Column:
        """Return whether a span contains the price."""
        return contains_any(span["leaf"], self.currencies)

    def is_location(self, span: Column) -> Column:
        """Return whether a span of the page's ``text`` contains the location."""
        text = (
            markup.extract_span_text(F.col("text"), span)
            if self.nested_places
            else span["leaf"]
        )
        return contains_any(F.lower(text), self.places)


MAIN_RULES = CardRules(
    currencies=("฿",),
    places=("bangkok", "กรุงเทพ", "chiangmai"),
    nested_places=True,
    default_location=False,
)
MULTI_KEYWORD_RULES = CardRules()
DETAIL_RULES = CardRules(places=("กรุงเทพ", "bangkok", "เชียงใหม่", "ภูเก็ต"))
BASIC_RULES = CardRules(
    places=("กรุงเทพ", "bangkok", "เชียงใหม่", "ภูเก็ต", "chiangmai", "phuket"),
    untitled_cards_count=False,
)


def prepare_complete_pages(pages: DataFrame) -> DataFrame:
    """Repartition pages for parallel parsing and filter out incomplete ones."""
    limit_arrow_batch_size(pages.sparkSession)
    return repartition_for_parsing(pages).where(F.col("html").contains(PAGE_END))


def extract_links(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Explode each page into one row per listing link, with ``link_no``, ``href`` and ``url``."""
    hrefs = markup.extract_listing_hrefs(F.col("html"), site.listing_path)
    parsed = prepare_complete_pages(pages).withColumn("hrefs", hrefs)
    links = parsed.select("*", F.posexplode("hrefs").alias("link_no", "href")).drop(
        "html", "hrefs"
    )
    url = canonical_url(F.col("href"), site)
    return links.withColumns({"link_no": F.col("link_no") + 1, "url": url})


def extract_cards(pages: DataFrame, rules: CardRules = MAIN_RULES) -> DataFrame:
    """Return the :func:`extract_links` rows with each card's title, price, location and image."""
    page_cols = [name for name in pages.columns if name != "html"]
    page = markup.extract_listing_cards(F.col("html"), rules.site.listing_path).alias(
        "page"
    )
    matchers = {"price": rules.is_price, "location": rules.is_location}
    parsed = (
        prepare_complete_pages(pages)
        .select(*page_cols, page)
        .select(*page_cols, "page.*")
    )
    flagged = parsed.withColumns(
        {name: F.transform("spans", fn) for name, fn in matchers.items()}
    )

    def parse_card(card: Column) -> Column:
        fields = (_first_matching_span(card, name).alias(name) for name in matchers)
        return F.struct(*fields, card["links"].alias("links"))

    cards = flagged.select(*page_cols, F.inline(F.transform("cards", parse_card)))
    links = cards.select("*", F.inline("links")).drop("links")
    return links.withColumn("url", canonical_url(F.col("href"), rules.site))


def harvest(
    pages: DataFrame, runs: DataFrame, rules: CardRules = MAIN_RULES
) -> DataFrame:
    """Extract the listings of each search in ``runs``, numbered by ``item_no``.

    Scroll views overlap, so cards are deduplicated by URL, keeping the first. Cards need a valid
    title, and each search is limited to its run's ``max_items``. To avoid a downstream join, each
    listing also carries its ``scroll_no``, its run's ``started_at`` and ``fetch_details``, and
    ``keyword_no``: the first position of its keyword in the run's list, or null if absent.

    The cards of a normal-sized run are shuffled once and processed in a single task. Those of an
    oversized run stay distributed across the cluster. Pages are reparsed on every action.
    """
    normal, oversized = split_oversized(pages, ["run_id"], fan_out=CARDS_PER_PAGE)
    numbered = _number_in_task(_get_candidate_cards(normal, rules)).join(runs, "run_id")
    if oversized is not None:
        numbered_oversized = _number_across_tasks(
            _get_candidate_cards(oversized, rules)
        )
        numbered = numbered.unionByName(
            null_safe_join(numbered_oversized, runs, ["run_id"])
        )

    listings = numbered.where("item_no <= max_items").withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    if rules.default_location:
        search_location = capitalise(F.col("search_location"))
        listings = listings.withColumn(
            "location", F.coalesce("location", search_location)
        )
    keyword_no = F.nullifzero(F.array_position("keywords", F.col("keyword")))
    return listings.select(
        *RUN,
        "fetch_details",
        "scroll_no",
        keyword_no.cast("int").alias("keyword_no"),
        F.col("item_no").cast("int"),
        *CARD_LISTING,
    )


def compute_scroll_yield(pages: DataFrame) -> DataFrame:
    """Count the searches that reached each scroll number and the links first seen there."""
    first_scroll = F.min("scroll_no").alias("scroll_no")
    first_seen = extract_links(pages).groupBy(*SEARCH_KEY, "url").agg(first_scroll)
    link_counts = first_seen.groupBy("scroll_no").agg(
        F.count_distinct(*SEARCH_KEY).alias("fruitful_searches"),
        F.count("*").alias("new_links"),
    )
    search_counts = pages.groupBy("scroll_no").agg(
        F.count_distinct(*SEARCH_KEY).alias("searches")
    )
    return search_counts.join(link_counts, "scroll_no", "left").fillna(0)


def detect_transfer_error(html: Column) -> Column:
    """Return ``no_content`` for an empty page, ``cut_off`` for a truncated one, otherwise null."""
    when_empty = F.when(html.isNull() | (html == ""), "no_content")
    return when_empty.when(~html.contains(PAGE_END), "cut_off")


def faulty_pages(
    search_pages: DataFrame, detail_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the pages that need refetching, with their ``reason`` and ``html``.

    ``recovered`` indicates whether the same run also has a valid page for that keyword or listing.
    """
    limit_arrow_batch_size(search_pages.sparkSession)
    html = F.col("html")
    no_links = F.when(
        F.size(markup.extract_listing_hrefs(html, site.listing_path)) == 0,
        "no_listings",
    )
    searches = repartition_for_parsing(search_pages).select(
        F.lit("search").alias("page_kind"),
        F.col("page_id").alias("source_id"),
        "run_id",
        F.col("keyword").alias("subject"),
        F.coalesce(detect_transfer_error(html), no_links).alias("reason"),
        "html",
    )
    details = detail_pages.select(
        F.lit("detail"),
        "fetch_id",
        "run_id",
        "url",
        detect_transfer_error(html),
        "html",
    )
    is_faulty = F.isnotnull("reason")
    checked = materialise(
        searches.union(details).withColumn("html", F.when(is_faulty, html))
    )

    join_keys = ["page_kind", "run_id", "subject"]
    valid = (
        checked.where(~is_faulty)
        .select(*join_keys, F.lit(True).alias("recovered"))
        .distinct()
    )
    faulty = drop_copies(checked.where(is_faulty), ["page_kind", "source_id"])
    return (
        null_safe_join(faulty, valid, join_keys, "left")
        .fillna({"recovered": False})
        .drop("subject")
    )


def _get_candidate_cards(pages: DataFrame, rules: CardRules) -> DataFrame:
    """Return the cards that take part in deduplication by URL."""
    cards = extract_cards(pages, rules).drop("href")
    return cards if rules.untitled_cards_count else cards.where(_has_title())


def _number_in_task(cards: DataFrame) -> DataFrame:
    deduped = first_per_key_in_group(
        cards, ["run_id"], ["keyword", "url"], CARD_ORDER
    ).where(_has_title())
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy(*CARD_ORDER)
    return deduped.withColumn("item_no", F.row_number().over(search_window))


def _number_across_tasks(cards: DataFrame) -> DataFrame:
    deduped = first_per_key(cards, [*SEARCH_KEY, "url"], CARD_ORDER).where(_has_title())
    return number_rows(deduped, SEARCH_KEY, CARD_ORDER, "item_no")


def _has_title() -> Column:
    return F.length("title") > BADGE_LENGTH


def _first_matching_span(card: Column, flags_col: str) -> Column:
    """Return the text of the card's first span flagged in the page-level array ``flags_col``."""
    pos_in_card = F.array_position(
        F.slice(flags_col, card["first_span"], card["span_count"]), True
    )
    span = F.get(
        "spans", (F.nullifzero(pos_in_card) + card["first_span"] - 2).cast("int")
    )
    return markup.extract_span_text(F.col("text"), span)
