"""Tables of URLs for a crawler to fetch."""

from listingflow.schemas import RUN_ID
from listingflow.storage.table import Table

PLANNED_SEARCHES = Table(
    "planned_searches",
    RUN_ID
    | {
        "keyword_no": "int",
        "keyword": "string",
        "search_url": "string",
        "max_items": "int",
    },
)
PENDING_PAGES = Table(
    "pending_pages", RUN_ID | {"page_kind": "string", "url": "string"}
)
CRAWL_STATUS = Table(
    "crawl_status",
    PENDING_PAGES.columns
    | {"status": "string", "page_count": "bigint", "pending": "boolean"},
)
