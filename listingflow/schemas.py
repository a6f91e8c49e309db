"""Column names and types. Schemas are always declared, so types cannot drift between runs.

A schema is an ordered mapping of column name to Spark type; combine schemas with ``|``.
"""

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


RUN_ID = {"run_id": "bigint"}
RUN = RUN_ID | {"started_at": "timestamp_ntz"}
ROW_ID = RUN_ID | {"row_no": "int"}
FILE_ID = {"object_key": "string"}
RECORD_ID = FILE_ID | {"record_no": "int"}

# Listing fields from a search result card, plus the search parameters.
CARD_LISTING = {
    "title": "string",
    "price": "string",
    "location": "string",
    "url": "string",
    "image_url": "string",
    "scraped_at": "timestamp_ntz",
    "keyword": "string",
    "search_location": "string",
    "radius_km": "int",
}
DETAILS = {"condition": "string", "description": "string"}
LISTING = CARD_LISTING | DETAILS

CLEAN_LISTING = {
    "url": "string",
    "title": "string",
    "title_clean": "string",
    "phone_model": "string",
    "price": "string",
    "price_numeric": "double",
    "price_category": "string",
    "is_price_outlier": "boolean",
    "location": "string",
    "location_clean": "string",
    "keyword": "string",
    "search_location": "string",
    "radius_km": "int",
    "image_url": "string",
    "scraped_at": "timestamp_ntz",
    "days_since_scraped": "int",
}

PRODUCT = {
    "file_key": "string",
    "product_id": "bigint",
    "product_name": "string",
    "price": "int",
    "category": "string",
    "created_at": "string",
}

INPUT_TABLES = {
    "scrape_runs": {
        "run_id": "bigint",
        "schedule_id": "bigint",
        "flow_name": "string",
        "started_at": "timestamp_ntz",
        "keywords": "array<string>",
        "search_location": "string",
        "radius_km": "int",
        "max_items": "int",
        "fetch_details": "boolean",
    },
    "raw_listings": ROW_ID
    | LISTING
    | {"scraped_at": "string", "landed_at": "timestamp_ntz"},
    "search_pages": {
        "page_id": "bigint",
        "run_id": "bigint",
        "keyword": "string",
        "scroll_no": "int",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "detail_pages": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "raw_files": FILE_ID | {"landed_at": "timestamp_ntz", "body": "string"},
    "product_rows": PRODUCT,
    "json_documents": FILE_ID | {"body": "string"},
    "json_exports": FILE_ID | {"body": "string"},
    "store_buckets": {"bucket_name": "string", "created_at": "timestamp_ntz"},
    "store_objects": {
        "bucket_name": "string",
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
}
