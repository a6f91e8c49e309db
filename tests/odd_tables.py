"""Small input tables covering edge cases and malformed data.

All data is synthetic, including the corrupted pages and files. Values are drawn from small pools
to produce duplicate keys, tied timestamps and boundary cases for every rule.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from html import escape

SITE = "https://market.example"
NULL_VALUES = [None, "", "N/A", "null", "None"]
URLS = [
    *(f"{SITE}/marketplace/item/{number}/" for number in range(30)),
    f"{SITE}/marketplace/item/1",
    "https://MARKET.example/marketplace/item/1/",
    "https://marketXexample/marketplace/item/2/",
    " ",
]
TITLES = [
    *["iPhone 13"] * 4,
    "IPHONE14ProMax",
    " iphone\u00a012\t mini\n",
    "iPhone ๑๓ plus",
    "iPhone XR",
    "iPhone case for galaxy S9",
    "Galaxy A52s",
    "\u200b Samsung\u3000fridge 🔥",
    'TV 55", "like new", C:\\tv\\',
    "#1 offer\r\nsecond line\r",
    "n/a",
    "  ",
    "x" * 199,
    "x" * 200,
    "x" * 100 + " " * 300 + "y",
]
PRICES = [
    *(
        f"฿{amount:,}"
        for amount in (0, 4999, 5000, 9000, 9100, 9200, 9400, 15000, 30000)
    ),
    "THB 9,400",
    "฿๔,๒๐๐",
    "฿7.3K",
    "฿820.50",
    "฿9\u00a0900",
    "฿1,2345",
    "฿4,000฿6,000",
    "฿99,999,999",
    "฿100,000,000",
    "THB 300 - 450",
    "Free",
    "฿8,700 or a near offer, delivery and a spare cover are both included",
]
PLACES = [
    "Bangkok",
    " BANGKOK\u00a0",
    "d'arlen  soi 4b",
    "ตลาดnoi",
    "\t",
    "ÉCOLE",
    "far " * 30,
]
KEYWORDS = [
    "iphone 13",
    "iphone_13",
    "iPhone 13",
    "a/b 100% & c",
    "ไอโฟน",
    "..",
    "*~+=",
    "ก" * 101,
]
CONDITIONS = ["New", "Used - Good", "Used - Fair", "ใหม่"]
DESCRIPTIONS = [
    "short",
    "d" * 50,
    *(f'{"long " * 11}"{number}"\n\\' for number in range(60)),
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 10:00:60",
    "0000-01-01 00:00:00",
    "2025-03-09",
    "2025-03-09 10:00:00Z",
    "2025-03-09 10:00:00\n",
    "2025-03-09 10:00:00.1234567",
    "just now",
]
# The first timestamp falls in the DST gap of the test session's time zone.
START_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 45),
    datetime(2025, 3, 9, 3, 30),
    datetime(2025, 3, 9, 23, 59, 59, 999999),
    datetime(2025, 3, 10),
    datetime(2025, 3, 16, 8),
    datetime(2025, 4, 15, 12, 30),
    datetime(2025, 4, 15, 13),
]
RUN_IDS = list(range(-1, 24))


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "scrape_runs": [_run(rng, run_id) for run_id in RUN_IDS[:-2] + [99]],
        "raw_listings": _with_duplicates(rng, _sightings(rng)),
        "search_pages": _with_duplicates(
            rng, [_search_page(rng, page_id) for page_id in range(120)]
        ),
        "detail_pages": _with_duplicates(
            rng, [_detail_page(rng, fetch_id) for fetch_id in range(300)]
        ),
        "raw_files": _raw_files(rng),
        "product_rows": _with_duplicates(rng, [_product(rng) for _ in range(80)]),
        "json_documents": _files(DOCUMENTS),
        "json_exports": _files(EXPORTS),
        "store_buckets": [
            {"bucket_name": name, "created_at": START_TIMES[0]} for name in "aAb"
        ],
        "store_objects": [
            {
                "bucket_name": bucket,
                "object_key": key,
                "size_bytes": size,
                "modified_at": START_TIMES[0],
            }
            for bucket in ("a", "unlisted")
            for size, key in enumerate(OBJECT_KEYS)
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _choose_or_missing(rng, pool, missing_rate=0.12):
    return rng.choice(NULL_VALUES if rng.random() < missing_rate else pool)


def _run(rng, run_id):
    keywords = rng.choices([*KEYWORDS[:3] * 3, *KEYWORDS, None, "None"], k=5)
    return {
        "run_id": run_id,
        "schedule_id": rng.choice([1, 2]),
        "flow_name": rng.choice(["main", "detail", "unknown"]),
        "started_at": rng.choice(START_TIMES),
        "keywords": rng.choice([keywords] * 8 + [None, [], [None]]),
        "search_location": rng.choice(
            ["bangkok", "ban TALORA", "ภูเก็ต/x", "none", ""]
        ),
        "radius_km": rng.choice([20, -1]),
        "max_items": rng.choice([-1, 0, 1, 3, 5, 5, 8, 200, 200, 201, 5000]),
        "fetch_details": rng.choice([True, True, True, False, None]),
    }


def _listing(rng):
    scraped_at = rng.choice(START_TIMES) + timedelta(minutes=rng.choice([0, 0, 1, 59]))
    if rng.random() < 0.3:
        # Simulate a promoted listing whose fields are missing more often than their values change.
        fields = {"url": URLS[0], "title": _choose_or_missing(rng, TITLES[:1], 0.2)}
        fields |= {
            name: _choose_or_missing(rng, ["same"], 0.4)
            for name in ("location", "condition")
        }
        fields |= {"price": _choose_or_missing(rng, ["฿9,000"] * 6 + ["฿9,100"], 0.3)}
    else:
        image_urls = [
            f"https://img.example/{rng.randrange(4000)}.jpg?s={rng.random()}",
            "none.png",
        ]
        fields = {
            "title": _choose_or_missing(rng, TITLES),
            "price": _choose_or_missing(rng, PRICES),
            "location": _choose_or_missing(rng, PLACES),
            "url": _choose_or_missing(rng, URLS, 0.05),
            "image_url": _choose_or_missing(rng, image_urls),
            "condition": _choose_or_missing(rng, CONDITIONS, 0.4),
            "description": _choose_or_missing(rng, DESCRIPTIONS, 0.92),
        }
    return fields | {
        "scraped_at": _choose_or_missing(
            rng,
            [str(scraped_at), scraped_at.isoformat()] * 20 + INVALID_TIMESTAMPS,
            0.05,
        ),
        "keyword": _choose_or_missing(rng, KEYWORDS),
        "search_location": _choose_or_missing(rng, ["bangkok", "phuket"]),
        "radius_km": rng.choice([20, 20, None]),
    }


def _sightings(rng):
    return [
        _listing(rng)
        | {"run_id": run_id, "row_no": row_no, "landed_at": rng.choice(START_TIMES[:6])}
        for run_id in RUN_IDS
        for row_no in range(rng.choice([1, 2, 15, 40]))
    ]


def _page(rng, body, head=""):
    full_html = f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"
    return rng.choice(
        [full_html] * 12 + [None, "", full_html[:-3], "<html><p>Sign in</p></html>"]
    )


def _card(rng):
    path = rng.choice(URLS[:8]).removeprefix(SITE)
    href = rng.choice(
        [path, path + "?a=1&amp;b=2", SITE + path, "?next=" + path, "/help"]
    )
    title = escape(
        rng.choice([*TITLES, "abc", "", "None", "null", "pick up in Bangkok"])
    )
    price = escape(rng.choice(PRICES))
    location = rng.choice([*PLACES, "ภูเก็ต", "Phuket", "ChiangMai"])
    link = f'<a href="{href}"><img alt="a > b" src="p.jpg?x=1&amp;y"><span>{title}</span></a>'
    return rng.choice(
        [
            *[f"<div>{link}<span>{price}</span><span>{location}</span></div>"] * 5,
            f"<article>{link}<div><span><b>{location}</b> !</span>"
            f"<span><i>{price}</i></span></div></article>",
            f"<div><a href='{href}'><img data-src='x'></a>{link}<span>&#3647;1 < 2</span></div>",
            f'<DIV><A data-href="x" HREF = "{href}">'
            f"<SPAN> a <br/> <!-- c -->b {title}</SPAN></A></DIV>",
            f"<section>{link}<span><span>{price}</span> <span>{location}</span></span></section>",
            f"<div></b>{link}<span>{price}<p>unclosed</div>",
            f"<!-- <div>{link}</div> --><script>var row = '{link}';</script>",
            f'<div><a data-href="{href}" title=\'href="{href}"\'><span>{title}</span></a></div>',
        ]
    )


def _search_page(rng, page_id):
    cards = "\n".join(_card(rng) for _ in range(rng.randrange(7)))
    return {
        "page_id": page_id,
        "run_id": rng.choice(RUN_IDS),
        "keyword": rng.choice([*KEYWORDS[:3] * 3, KEYWORDS[-1], "None"]),
        "scroll_no": rng.choice([1, 2]),
        "fetched_at": rng.choice(START_TIMES[:5]),
        "html": _page(rng, rng.choice([f"<div>{cards}</div>", cards])),
    }


def _detail_page(rng, fetch_id):
    descriptions = [
        "Exactly twenty chars",
        " Twenty-one characters\u00a0",
        "Used &amp; New",
        "é" * 600,
    ]
    meta_tags = [
        f'<meta name="description" content="{rng.choice(descriptions)}">',
        f'<meta content="{rng.choice(descriptions)}" property="og:description"/>',
        '<meta name="description">',
    ]
    body_fragments = [
        "<div><span> CONDITION: </span></div><span><span>Used - Good</span></span>",
        "<span>Condition</span>",
        "<span><b>Condition</b></span>",
        "<span>สภาพดี</span><span>Renewed</span>",
        "<span>good condition</span><span></span>",
        *(f"<p>{'x' * length}</p>" for length in (50, 51, 199, 999, 1000)),
        f"<div>฿5 <p>{'inner ' * 12}</p></div>",
        f"<p>Please SHARE {'this ' * 12}</p>",
        f"<div><style>p {{}}</style>{'styled ' * 12}</div>",
    ]
    head = rng.sample(meta_tags, rng.randrange(2))
    body = rng.sample(body_fragments, rng.randrange(5))
    return {
        "fetch_id": fetch_id,
        "run_id": rng.choice(RUN_IDS),
        "url": rng.choice(URLS[:8]),
        "fetched_at": rng.choice(START_TIMES[:5]),
        "html": _page(rng, "".join(body), "".join(head)),
    }


def _raw_files(rng):
    base_columns = "title price location url image_url scraped_at keyword search_location radius_km".split()
    bodies = [None, "", "\n", "\ufeff", "title,url\n"]
    bodies += ['title\n""\n \n\nx', "\r\n\ntitle,url\r\na,\r\n,"]
    for _ in range(30):
        header = rng.choice(
            [
                base_columns,
                base_columns,
                [*base_columns, "condition", "description"],
                base_columns[1:],
                base_columns[:3],
            ]
        )
        header = rng.choice([header, header[::-1], [*header, "Title"]])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(header)
        for _ in range(rng.choice([1, 2, 3, 4, 12])):
            row = _listing(rng) | {
                "radius_km": rng.choice(["20", "20.0", "20 km", "1234567890"])
            }
            fields = [row.get(name) for name in header]
            writer.writerow(
                rng.choice([fields] * 10 + [fields[1:], [*fields, "extra"], []])
            )
        body = buffer.getvalue()
        bodies.append(rng.choice([body, "\ufeff" + body, body.removesuffix("\r\n")]))
    return [file | {"landed_at": rng.choice(START_TIMES)} for file in _files(bodies)]


def _product(rng):
    return {
        "file_key": rng.choice(
            ["sample_data_1.csv", "sample_data_๒.csv", "z/../sample_data", ""]
        ),
        "product_id": rng.choice([1, 2, 3, None]),
        "product_name": _choose_or_missing(rng, TITLES),
        "price": rng.choice([0, -5, 100, 2**31 - 1, None]),
        "category": _choose_or_missing(rng, ["Home", " "]),
        "created_at": _choose_or_missing(rng, ["2025-03-01T00:00:00", "soon"]),
    }


def _files(bodies):
    return [
        {"object_key": f"in/{index}", "body": body} for index, body in enumerate(bodies)
    ]


_INVALID_JSON = [
    None,
    "",
    " ",
    "failed",
    "null",
    "7",
    '"text"',
    "{'items': []}",
    "[NaN]",
    "[1,]",
]
DOCUMENTS = [
    *_INVALID_JSON,
    '{"metadata": {"created_at": "2025-03-09T02:30:00.5", "source": "", "version": "2.10", "x": 1},'
    '\n "items": [{"id": 1, "value": "caf\\u00e9 \\"ไม้\\"\\n🙂"},'
    ' {"id": 1}, {"id": null}, null, {}]}',
    ' \n{"items": [{"id": 9223372036854775807, "value": "N/A"}],'
    ' "metadata": {"created_at": "now"}}',
    '{"items": [{"id": 1}], "metadata": null}',
    '{"items": [{"id": 1}]',
    '{"items": [{"id": 1}]} trailing',
    '{"items": [{"id": 1}]}{"items": []}',
    '{"items": [{"id": 1}]}, 5]',
    '[{"items": [{"id": 1}]}]',
    '{"x": 1, "x": 2, "items": [{"id": 1, "id": 2, "value": "repeated members"}, {"id": true}]}',
    '{"items": [{"id": 3}], "wide": 123456789012345678901234567890123456789012345, "far": 1e400}',
    '{"x": 1, "x": 2, "items": [{"id": 4}]} trailing',
    '{"items": {"id": 1}}',
    '{"items": null}',
    '{"items": []}',
    "{}",
]
EXPORTS = [
    *_INVALID_JSON,
    '[{"id": 1, "name": " a,\\"b\\"\\r\\n\\\\ ", "value": 0.1}, {"id": 1, "name": "", "value": 7}]',
    '[{"id": "1", "name": 5, "value": "7"}, {"id": 1.5, "name": {"a": 1}, "value": true}]',
    '[{"id": 9223372036854775808, "name": "null", "value": 1e300}, {"id": -9223372036854775808}]',
    '[{"value": 123456789012345678901234567890}, {"value": 0.30000000000000004}, {"value": "NaN"}]',
    '[null, 5, [], {}, {"ID": 1, "other": [1]}]',
    '[{"x": 1, "x": 2, "id": 5, "name": "n", "value": 3}, {"id": 9223372036854775808}, 7]',
    '[{"value": 123456789012345678901234567890123456789012345}, {"id": 6, "far": 1e400}]',
    '[{"x": 1, "x": NaN, "id": 4}]',
    '[{"id": 1}, {"id": 2',
    '[{"id": 1}] trailing',
    '{"id": 1}',
    "[]",
]
OBJECT_KEYS = [
    "raw/",
    "raw/marketplace_raw_20250316_235959.csv",
    "raw/marketplace_raw_20250317_000000.csv",
    "raw/marketplace_raw_20250230_000000.csv",
    "raw/marketplace_raw_00000101_000000.csv",
    "raw/marketplace_raw_2025.csv0101.csv",
    "raw/marketplace_raw_marketplace_raw_20250101.csv",
    "raw/marketplace_raw_2025-1-1.csv",
    "raw/marketplace_raw_2025.csv",
    "raw/old/copy_marketplace_raw_20250101.csv",
    "raw/marketplace_raw_20250101/log.txt",
    "Raw/marketplace_raw_20250101_000000.csv",
    "hourly/marketplace_20250101_09.csv",
    "hourly/marketplace_20250101_0900.csv",
    "daily/a\nb_20250101_20250102.parquet",
    "daily/x_20250101.CSV",
    "daily/x_20250101.json\n",
    "_99999999.json",
    "\uffee_20250101.csv",
    "🙂_20250101.csv",
]
