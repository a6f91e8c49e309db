"""Row-by-row reference implementations of the queries that cannot be expressed in SQL.

They use Python's built-in parsers and share no code with the library. Each query function takes
a data directory and returns the expected rows.
"""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter
from urllib.parse import quote

import numpy as np

from tests.support import load_table

AS_OF = datetime(2025, 4, 15, 12)
SITE = ("market.example", "/marketplace/item/")
NULL_VALUES = (None, "", "N/A", "null", "None")
SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
CARD_COLUMNS = (
    "title price location url image_url scraped_at keyword search_location radius_km"
).split()
LISTING_COLUMNS = [*CARD_COLUMNS, "condition", "description"]
TRACKED_COLUMNS = [
    "title",
    "price",
    "location",
    "condition",
    "description",
    "image_url",
]
THAI_PLACES = ["กรุงเทพ", "bangkok", "เชียงใหม่", "ภูเก็ต"]
PLACES = {
    "main": ["bangkok", "กรุงเทพ", "chiangmai"],
    "multi": [],
    "detail": THAI_PLACES,
    "basic": [*THAI_PLACES, "chiangmai", "phuket"],
}
CONDITION_PHRASES = (
    "new|used - like new|used - good|used - fair|brand new|like new|excellent condition|"
    "good condition|ใหม่|มือสอง|เหมือนใหม่|สภาพดี"
).split("|")


def pick(row, *columns):
    return {name: row[name] for name in columns}


def group(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def deduplicate_by(rows, *key_columns):
    return [group_rows[0] for group_rows in group(rows, *key_columns).values()]


def first(values):
    return next(iter(values), None)


def runs_by_id(data_dir):
    return {run["run_id"]: run for run in load_table(data_dir, "scrape_runs")}


def runs_with_pages(data_dir):
    run_ids = {page["run_id"] for page in load_table(data_dir, "search_pages")}
    runs = (
        run for run in load_table(data_dir, "scrape_runs") if run["run_id"] in run_ids
    )
    return sorted(runs, key=itemgetter("started_at", "run_id"))


# Value parsing


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text or "", re.A
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_price(price):
    digits = re.search(
        "[0-9๐-๙]+", "".join(c for c in price or "" if c not in "฿,THB" + SPACES)
    )
    return digits and float(digits[0])


def extract_model(title):
    if iphone := re.search(r"iphone ?(\d+ ?(pro max|promax|pro|plus)?)", title):
        return "iPhone " + iphone[1].rstrip()
    samsung = re.search("samsung|galaxy", title) and re.search(r"[sa]\d+", title)
    return "Samsung " + samsung[0].upper() if samsung else "Other"


def typed(row):
    return row | {
        name: None for name in LISTING_COLUMNS if row.get(name, 0) in NULL_VALUES
    }


# Cleaning and loading


def clean(rows, *kept, site=SITE):
    rows = deduplicate_by(
        (row for row in rows if None not in (row["title"], row["url"])), "url"
    )
    amounts = [parse_price(row["price"]) for row in rows]
    low, high = np.quantile([a for a in amounts if a is not None] or [0], [0.01, 0.99])
    categories = [
        "Budget (<5K)",
        "Mid-Range (5K-15K)",
        "Premium (15K-30K)",
        "Luxury (>30K)",
    ]
    for row, amount in zip(rows, amounts):
        title = re.sub(f"[{SPACES}]+", " ", row["title"].strip(SPACES))
        if "".join(site) not in row["url"] or len(title) >= 200:
            continue
        bucket = amount is not None and sum(
            amount >= bound for bound in (5000, 15000, 30000)
        )
        yield pick(row, *CARD_COLUMNS, *kept) | {
            "title_clean": title,
            "phone_model": extract_model(title.lower()),
            "price": row["price"] or "Price Not Listed",
            "price_numeric": amount,
            "price_category": "Unknown" if amount is None else categories[bucket],
            "is_price_outlier": amount is not None and not low <= amount <= high,
            "location": row["location"] or "Unknown",
            "location_clean": (row["location"] or "Unknown").strip(SPACES).title(),
            "days_since_scraped": row["scraped_at"]
            and (AS_OF - row["scraped_at"]).days,
        }


def load(batches):
    """Upsert ``(load time, cleaned rows)`` batches in order and return the listing table."""
    table = {}
    for loaded_at, rows in batches:
        for row in sorted(rows, key=itemgetter("url")):
            short_len = max(
                len(row[n] or "") for n in ("phone_model", "price", "price_category")
            )
            long_len = max(
                len(row[n] or "")
                for n in ("location_clean", "keyword", "search_location")
            )
            amount = row["price_numeric"]
            if short_len <= 50 and long_len <= 100 and (amount or 0) < 1e8:
                stored = table.setdefault(row["url"], row | {"created_at": loaded_at})
                stored["price_numeric"] = (
                    None if amount is None else Decimal(f"{amount:.2f}")
                )
                stored["scraped_at"] = row["scraped_at"]
    return list(table.values())


def changes(stored, row):
    return any(row[name] not in (None, stored[name]) for name in TRACKED_COLUMNS)


# HTML parsing and extraction


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def find(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag in tags:
                    yield child
                yield from child.find(*tags)

    @property
    def is_leaf(self):
        return all(isinstance(child, str) for child in self.children)

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            c.strip(SPACES) if isinstance(c, str) else c.text for c in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document", [], None)

    def handle_starttag(self, tag, attributes):
        self.current.children.append(Node(tag, attributes, self.current))
        if tag not in ("img", "br", "meta", "hr", "input", "link"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_data(self, data):
        children = self.current.children
        follows_text = children and isinstance(children[-1], str)
        children.append(children.pop() + data if follows_text else data)

    def handle_comment(self, data):
        self.current.children.append("")


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def load_complete_pages(data_dir, table):
    pages = load_table(data_dir, table)
    unique_pages = deduplicate_by(
        pages, "page_id" if table == "search_pages" else "fetch_id"
    )
    return [page for page in unique_pages if "</html>" in (page["html"] or "")]


def cards(page, flow="main", site=SITE):
    (host, path), anchors = site, tree(page["html"]).find("a")
    links = [a for a in anchors if path in a.attributes.get("href", "")]
    for link_no, link in enumerate(links, 1):
        card = link.parent
        while card and card.tag not in ("div", "article"):
            card = card.parent
        spans = list(card.find("span")) if card else []
        href = link.attributes["href"]
        currency = "฿" if flow == "main" else "฿|THB"
        span_texts = (span.text for span in spans if span.is_leaf or flow == "main")
        yield page | {
            "link_no": link_no,
            "href": href,
            "url": (f"https://{host}" if href[0] == "/" else "")
            + href.partition("?")[0],
            "title": first(span.text for span in link.find("span")),
            "price": first(
                s.text for s in spans if s.is_leaf and re.search(currency, s.text)
            ),
            "location": first(
                t for t in span_texts if any(w in t.lower() for w in PLACES[flow])
            ),
            "image_url": first(
                image.attributes.get("src") for image in link.find("img")
            ),
        }


def extract_all_cards(data_dir, flow="main", site=SITE):
    pages = load_complete_pages(data_dir, "search_pages")
    return [card for page in pages for card in cards(page, flow, site)]


def meta(html, attribute, value):
    tags = (tag.attributes for tag in tree(html).find("meta"))
    return (
        first(tag.get("content") for tag in tags if tag.get(attribute) == value) or ""
    )


def find_condition(html):
    spans = list(tree(html).find("span"))
    leaves = [span for span in spans if span.is_leaf]
    label = first(leaf for leaf in leaves if "condition" in leaf.text.lower())
    matches = (
        leaf
        for term in CONDITION_PHRASES
        for leaf in leaves
        if term in leaf.text.lower()
    )
    og_description = meta(html, "property", "og:description")
    candidates = [
        *(
            (next_span.text, "label")
            for span, next_span in zip(spans, spans[1:])
            if span is label
        ),
        *((leaf.text, "keyword") for leaf in matches),
        *(
            (term, "meta")
            for term in ("New", "Used", "ใหม่", "มือสอง")
            if term in og_description
        ),
    ]
    return first(candidates) or (None, None)


def find_description(html, *excluded_texts):
    meta_texts = {
        "meta": meta(html, "name", "description").strip(SPACES),
        "og": meta(html, "property", "og:description").strip(SPACES),
    }
    candidates = [
        (text[:500], rule) for rule, text in meta_texts.items() if len(text) > 20
    ]
    for text in (block.text for block in tree(html).find("div", "span", "p")):
        boilerplate = re.search(
            r"^฿|market\.example|marketplace|message|share", text.lower()
        )
        if 51 <= len(text) <= 999 and not boilerplate and text not in excluded_texts:
            candidates.append((text[:500], "body"))
    return first(candidates) or (None, None)


def harvest_links(data_dir):
    return [
        pick(card, "page_id", "link_no", "href", "url")
        for card in extract_all_cards(data_dir)
    ]


def harvest_cards(data_dir):
    return [
        pick(card, "page_id", "link_no", *CARD_COLUMNS[:5])
        for card in extract_all_cards(data_dir)
    ]


def harvest_listings(data_dir, flow="main", site=SITE, kept=()):
    runs, listings = runs_by_id(data_dir), []
    sort_key = itemgetter("scroll_no", "page_id", "link_no")
    sorted_cards = sorted(extract_all_cards(data_dir, flow, site), key=sort_key)
    for (run_id, _), results in sorted(
        group(sorted_cards, "run_id", "keyword").items()
    ):
        if run := runs.get(run_id):
            results = results if flow == "basic" else deduplicate_by(results, "url")
            valid_cards = deduplicate_by(
                (c for c in results if len(c["title"] or "") > 3), "url"
            )
            for item_no, card in enumerate(valid_cards[: max(run["max_items"], 0)], 1):
                row = (
                    run | card | {"item_no": item_no, "scraped_at": card["fetched_at"]}
                )
                if flow != "main" and row["location"] is None:
                    location = run["search_location"]
                    row["location"] = location[:1].upper() + location[1:].lower()
                listings.append(pick(row, "run_id", "item_no", *CARD_COLUMNS, *kept))
    return listings


def merge_keyword_results(data_dir):
    runs = runs_by_id(data_dir)
    listings = [
        row | {"keyword_no": keywords.index(row["keyword"]) + 1}
        for row in harvest_listings(data_dir, "multi")
        if row["keyword"] in (keywords := runs[row["run_id"]]["keywords"] or [])
    ]
    return [
        pick(rows[0], "run_id", "keyword_no", *CARD_COLUMNS) | {"found_by": len(rows)}
        for rows in group(
            sorted(listings, key=itemgetter("keyword_no")), "run_id", "url"
        ).values()
    ]


def keyword_stats(data_dir):
    search_key = itemgetter("run_id", "keyword")
    n_found = Counter(map(search_key, harvest_listings(data_dir, "multi")))
    n_kept = Counter(map(search_key, merge_keyword_results(data_dir)))
    searches = {
        (run["run_id"], k)
        for run in runs_with_pages(data_dir)
        for k in run["keywords"] or []
    }
    return [
        {
            "run_id": key[0],
            "keyword": key[1],
            "items_found": n_found[key],
            "items_kept": n_kept[key],
        }
        for key in searches
        if key[1] is not None
    ]


def scroll_yield(data_dir):
    sorted_cards = sorted(extract_all_cards(data_dir), key=itemgetter("scroll_no"))
    new_links = group(
        deduplicate_by(sorted_cards, "run_id", "keyword", "url"), "scroll_no"
    )
    return [
        {
            "scroll_no": scroll_no,
            "searches": len(group(pages, "run_id", "keyword")),
            "fruitful_searches": len(group(new_links[scroll_no], "run_id", "keyword")),
            "new_links": len(new_links[scroll_no]),
        }
        for scroll_no, pages in group(
            load_table(data_dir, "search_pages"), "scroll_no"
        ).items()
    ]


def extract_conditions(data_dir):
    columns = ("condition", "found_by")
    return [
        pick(page, "fetch_id", "url") | dict(zip(columns, find_condition(page["html"])))
        for page in load_complete_pages(data_dir, "detail_pages")
    ]


def extract_descriptions(data_dir):
    columns = ("description", "found_by")
    return [
        pick(page, "fetch_id", "url")
        | dict(zip(columns, find_description(page["html"])))
        for page in load_complete_pages(data_dir, "detail_pages")
    ]


def group_fetches_latest_first(data_dir):
    pages = load_complete_pages(data_dir, "detail_pages")
    return group(
        sorted(pages, key=itemgetter("fetched_at", "fetch_id"))[::-1], "run_id", "url"
    )


def extract_details(page, *excluded_texts):
    return {
        "fetch_id": page and page["fetch_id"],
        "condition": page and find_condition(page["html"])[0],
        "description": page and find_description(page["html"], *excluded_texts)[0],
    }


def enrich_with_details(data_dir):
    runs = runs_by_id(data_dir)
    fetches = group_fetches_latest_first(data_dir)
    enriched = []
    for row in harvest_listings(data_dir, "detail"):
        pages = (
            fetches[row["run_id"], row["url"]]
            if runs[row["run_id"]]["fetch_details"]
            else []
        )
        enriched.append(
            row
            | extract_details(first(pages), row["title"], row["price"], row["location"])
        )
    return enriched


def stream_match_details(data_dir):
    fetches = group_fetches_latest_first(data_dir)
    matches = []
    for (run_id, url), links in group(
        extract_all_cards(data_dir), "run_id", "url"
    ).items():
        first_seen = min(link["fetched_at"] for link in links)
        window_end = first_seen + timedelta(hours=1)
        page = first(
            p
            for p in fetches[run_id, url]
            if first_seen <= p["fetched_at"] <= window_end
        )
        matches.append(
            {"run_id": run_id, "url": url, "first_seen": first_seen}
            | extract_details(page)
        )
    return matches


def quarantine_pages(data_dir):
    quarantined = []
    for kind, key, target_col in (
        ("search", "page_id", "keyword"),
        ("detail", "fetch_id", "url"),
    ):
        pages = deduplicate_by(load_table(data_dir, f"{kind}_pages"), key)
        for attempts in group(pages, "run_id", target_col).values():
            reasons = [get_page_failure_reason(page, kind) for page in attempts]
            quarantined += (
                {"page_kind": kind, "source_id": page[key], "run_id": page["run_id"]}
                | {"reason": reason, "recovered": None in reasons}
                for page, reason in zip(attempts, reasons)
                if reason
            )
    return quarantined


def get_page_failure_reason(page, kind):
    if "</html>" not in (page["html"] or ""):
        return "cut_off" if page["html"] else "no_content"
    return "no_listings" if kind == "search" and not first(cards(page)) else None


# Page processing jobs


def basic_scrape_job(data_dir):
    batches = group(harvest_listings(data_dir, "basic"), "run_id")
    summaries = []
    for run in runs_with_pages(data_dir):
        rows = batches[run["run_id"]]
        amounts = {parse_price(row["price"]) for row in rows} - {None}
        summaries.append(
            {
                "run_id": run["run_id"],
                "total_items": len(rows),
                "locations": sorted({row["location"] for row in rows}),
                "min_price": min(amounts, default=None),
                "max_price": max(amounts, default=None),
            }
        )
    return summaries


def multi_keyword_job(data_dir):
    batches = group(merge_keyword_results(data_dir), "run_id")
    run_stats = group(keyword_stats(data_dir), "run_id")
    summaries = []
    for run in runs_with_pages(data_dir):
        is_valid = 1 <= run["max_items"] <= 200 and run["keywords"]
        rows, searches = (
            (batches[run["run_id"]], run_stats[run["run_id"]]) if is_valid else ([], [])
        )
        passes_checks = len(rows) >= 3 and 2 * sum(
            row["title"] in NULL_VALUES for row in rows
        ) <= len(rows)
        route = "upload_to_storage" if passes_checks else "handle_failure"
        n_found, stored = sum(s["items_found"] for s in searches), (
            rows if passes_checks else []
        )
        summaries.append(
            {
                "run_id": run["run_id"],
                "route": route if is_valid else "invalid_config",
                "keywords_requested": len(searches),
                "items_found": n_found,
                "duplicates_removed": n_found - len(rows),
                "items_stored": len(stored),
                "keywords_stored": len({row["keyword"] for row in stored}),
            }
        )
    return summaries


def listing_etl_job(data_dir):
    batches = group(map(typed, harvest_listings(data_dir)), "run_id")
    runs = runs_with_pages(data_dir)
    return load((run["started_at"], clean(batches[run["run_id"]])) for run in runs)


def multi_site_job(data_dir):
    rows = []
    for site in [
        ("mirror.example", SITE[1]),
        ("ads.example", "/out/marketplace/item/"),
    ]:
        for batch in group(
            map(typed, harvest_listings(data_dir, site=site)), "run_id"
        ).values():
            rows += (
                {"site_host": site[0]} | row
                for row in clean(batch, "run_id", site=site)
            )
    return rows


def crawl_backlog_job(data_dir):
    def build_row(run, kind, url, pages, status):
        status = status or ("failed" if pages else "never_fetched")
        is_pending = status in ("unfinished", "failed", "never_fetched")
        base_row = {
            "run_id": run["run_id"],
            "page_kind": kind,
            "url": url,
            "status": status,
        }
        return base_row | {"page_count": len(pages), "pending": is_pending}

    def filter_complete(pages):
        return [page for page in pages if "</html>" in (page["html"] or "")]

    search_pages = group(
        deduplicate_by(load_table(data_dir, "search_pages"), "page_id"),
        "run_id",
        "keyword",
    )
    detail_pages = group(
        deduplicate_by(load_table(data_dir, "detail_pages"), "fetch_id"),
        "run_id",
        "url",
    )
    results = group(harvest_listings(data_dir, kept=["scroll_no"]), "run_id", "keyword")
    rows = []
    for run_id, run in runs_by_id(data_dir).items():
        keywords = (
            set(run["keywords"] or []) - {None} if 1 <= run["max_items"] <= 200 else ()
        )
        for keyword in keywords:
            pages, listings = search_pages[run_id, keyword], results[run_id, keyword]
            scrolls_with_items = {row["scroll_no"] for row in listings}
            scroll_flags = "".join(
                "-+"[n in scrolls_with_items]
                for n in sorted(group(filter_complete(pages), "scroll_no"))
            )
            checks = {
                "full": len(listings) == run["max_items"],
                "exhausted": "-----" in scroll_flags,
                "scroll_limit": len(scroll_flags) >= 100,
                "unfinished": scroll_flags,
            }
            url = (
                f"https://market.example/marketplace/{quote(run['search_location'], '')}/search"
                f"?query={quote(keyword, '')}&sortBy=creation_time_descend"
                f"&radius={run['radius_km']}"
            )
            rows.append(
                build_row(run, "search", url, pages, first(filter(checks.get, checks)))
            )
        detail_urls = {
            row["url"] for keyword in keywords for row in results[run_id, keyword]
        }
        for url in detail_urls if run["fetch_details"] else ():
            pages = detail_pages[run_id, url]
            rows.append(
                build_row(
                    run, "detail", url, pages, filter_complete(pages) and "fetched"
                )
            )
    return rows


def simulate_tracking(data_dir):
    """Process the runs in order and return the daily snapshot rows and per-run reports."""
    batches = group(map(typed, enrich_with_details(data_dir)), "run_id")
    snapshots, reports = defaultdict(dict), []
    for run in runs_with_pages(data_dir):
        day, rows = run["started_at"].date(), deduplicate_by(
            batches[run["run_id"]], "url"
        )
        snapshot, counts = snapshots[day], {
            "new_items": 0,
            "updated_items": 0,
            "unchanged_items": 0,
        }
        for row in (row for row in rows if row["url"] is not None):
            stored = snapshot.get(row["url"])
            if stored and not changes(stored, row):
                counts["unchanged_items"] += 1
                continue
            counts["updated_items" if stored else "new_items"] += 1
            snapshot[row["url"]] = {"snapshot_day": day} | pick(
                row, "run_id", *LISTING_COLUMNS
            )
        metrics = {
            "total_items": len(rows),
            "with_condition": sum(row["condition"] is not None for row in rows),
            "with_description": sum(row["description"] is not None for row in rows),
            "locations": sorted({row["location"] for row in rows} - {None}),
            "daily_total": len(snapshot),
        }
        reports.append(pick(run, "run_id", "started_at") | metrics | counts)
    return [
        row for snapshot in snapshots.values() for row in snapshot.values()
    ], reports


def detail_tracking_job(data_dir):
    return simulate_tracking(data_dir)[0]


def tracking_report(data_dir):
    return simulate_tracking(data_dir)[1]


# File ingestion


def parse_csv(file):
    """Parse a raw CSV file and return its header and well-formed records."""
    buffer = io.StringIO((file["body"] or "").removeprefix("\ufeff"), newline="")
    header, *records = [fields for fields in csv.reader(buffer) if fields] or [[]]
    rows = []
    for record_no, fields in enumerate(records, 1):
        if len(fields) == len(header):
            raw_row = dict(zip(header, fields))
            row = typed({name: raw_row.get(name) for name in LISTING_COLUMNS})
            radius = re.fullmatch(r"([0-9]{1,9})(\.0)?", row["radius_km"] or "")
            row["radius_km"] = radius and int(radius[1])
            row["scraped_at"] = parse_timestamp(row["scraped_at"])
            rows.append(
                {"object_key": file["object_key"], "record_no": record_no} | row
            )
    return header, rows


def validate_file(file):
    header, rows = parse_csv(file)
    n_missing_titles = (
        sum(row["title"] is None for row in rows) if "title" in header else 0
    )
    checks = {
        "no_data": not rows,
        "too_few": len(rows) in (1, 2),
        "missing_columns": not {"title", "price", "url", "keyword"} <= set(header),
        "missing_titles": 2 * n_missing_titles > len(rows),
    }
    issues = [issue for issue, failed in checks.items() if failed and file["body"]]
    route = "handle_failure" if issues else "upload_to_storage"
    return {
        "object_key": file["object_key"],
        "route": route if file["body"] else "skip_upload",
        "issues": issues,
        "row_count": len(rows),
        "missing_titles": n_missing_titles,
        "duplicate_urls": (
            len(rows) - len(deduplicate_by(rows, "url")) if "url" in header else 0
        ),
    }


def read_raw_files(data_dir):
    files = sorted(load_table(data_dir, "raw_files"), key=itemgetter("object_key"))
    return [row for file in files for row in parse_csv(file)[1]]


def gate_raw_files(data_dir):
    return [validate_file(file) for file in load_table(data_dir, "raw_files")]


def stream_ingest_raw_files(data_dir):
    files = load_table(data_dir, "raw_files")
    valid_files = (
        file for file in files if validate_file(file)["route"] == "upload_to_storage"
    )
    return [row for file in valid_files for row in parse_csv(file)[1]]


def reprocess_raw_files_job(data_dir):
    return list(clean(read_raw_files(data_dir), "object_key"))


def stream_clean_and_load(data_dir):
    files = sorted(
        load_table(data_dir, "raw_files"), key=itemgetter("landed_at", "object_key")
    )
    return load((file["landed_at"], clean(parse_csv(file)[1])) for file in files)


def parse_json(body):
    try:
        return json.loads(body or "", parse_constant=int)
    except ValueError:
        return None


def get_typed_field(value, name, *types):
    """Return a JSON object's field if it has one of the given types, otherwise None."""
    field = value.get(name) if isinstance(value, dict) else None
    overflows_int64 = (
        types == (int,) and type(field) is int and not -(2**63) <= field < 2**63
    )
    return field if type(field) in types and not overflows_int64 else None


def read_document_items(data_dir):
    rows = []
    for file in load_table(data_dir, "json_documents"):
        document = parse_json(file["body"])
        metadata = get_typed_field(document, "metadata", dict)
        rows += (
            {
                "object_key": file["object_key"],
                "item_no": item_no,
                "item_id": get_typed_field(item, "id", int),
                "item_value": get_typed_field(item, "value", str),
                "created_at": parse_timestamp(
                    get_typed_field(metadata, "created_at", str)
                ),
                "source": get_typed_field(metadata, "source", str),
                "version": get_typed_field(metadata, "version", str),
            }
            for item_no, item in enumerate(
                get_typed_field(document, "items", list) or [], 1
            )
        )
    return rows


def convert_record_files(data_dir):
    rows = []
    for file in load_table(data_dir, "json_exports"):
        records = parse_json(file["body"])
        for record_no, record in enumerate(
            records if isinstance(records, list) else [], 1
        ):
            value = get_typed_field(record, "value", int, float)
            row = {
                "object_key": file["object_key"],
                "record_no": record_no,
                "record_id": get_typed_field(record, "id", int),
                "record_name": get_typed_field(record, "name", str) or None,
                "record_value": None if value is None else float(value),
            }
            rows += (row | {"file_format": name} for name in ("csv", "json", "parquet"))
    return rows
