"""Command-line interface. Each job takes an input, an output and job-specific options."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import Site
from listingflow.jobs import (
    archive,
    archive_retention,
    basic_scrape,
    convert_records,
    crawl_backlog,
    daily_csv,
    detail_tracking,
    export_table,
    intake,
    listing_etl,
    listing_history,
    multi_keyword,
    multi_site,
    product_etl,
    product_upload,
    publish_clean,
    raw_retention,
    reprocess_raw_files,
    score_models,
    snapshots,
    streams,
    table_load,
    train_models,
)
from listingflow.plans import cleaning, files, harvest, listing_table, quality
from listingflow.session import build_session
from listingflow.sinks.daily import BY_RULE
from listingflow.storage.formats import FILE_FORMATS, write_files

Query = Callable[[SparkSession, str], DataFrame]


def find_query(name: str) -> Query:
    """Look up a predefined query by its dotted name, such as ``market.top_models``."""
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"listingflow.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from None


def save_query(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    query: Query,
    file_format: str = "parquet",
) -> None:
    """Write the result of a predefined query to a new directory."""
    write_files(query(spark, input_dir), output_dir, file_format)


JOBS: dict[str, Callable] = {
    "pack-files": intake.pack_files,
    "list-objects": intake.list_objects,
    "plan-searches": harvest.plan_searches,
    "crawl-backlog": crawl_backlog.run,
    "quarantine-pages": harvest.quarantine_pages,
    "listing-etl": listing_etl.run,
    "multi-keyword": multi_keyword.run,
    "multi-site": multi_site.run,
    "detail-tracking": detail_tracking.run,
    "basic-scrape": basic_scrape.run,
    "archive-runs": archive.by_run,
    "archive-keywords": archive.by_keyword,
    "archive-retention": archive_retention.run,
    "hourly-snapshots": snapshots.hourly,
    "daily-tables": snapshots.daily,
    "daily-csv": daily_csv.run,
    "listing-history": listing_history.run,
    "conform-to-table": listing_table.conform_to_table,
    "table-load": table_load.run,
    "export-table": export_table.run,
    "clean-runs": publish_clean.run_by_run,
    "publish-clean": publish_clean.run,
    "verify-clean": publish_clean.verify,
    "cleaning-rejects": cleaning.cleaning_rejects,
    "quality-report": quality.quality_report,
    "read-raw-files": files.read_raw_files,
    "gate-raw-files": files.gate_raw_files,
    "read-documents": files.read_document_items,
    "reprocess-raw-files": reprocess_raw_files.run,
    "raw-retention": raw_retention.run,
    "product-etl": product_etl.run,
    "product-upload": product_upload.run,
    "convert-records": convert_records.run,
    "train-fair-price": train_models.train_fair_price,
    "train-condition": train_models.train_condition,
    "score-prices": score_models.score_prices,
    "score-conditions": score_models.score_conditions,
    "stream": streams.run,
    "save-query": save_query,
}

# argparse settings for each supported job parameter.
OPTIONS = {
    "name": {
        "choices": streams.STREAM_NAMES,
        "required": True,
        "help": "the stream to run",
    },
    "query": {
        "type": find_query,
        "required": True,
        "help": "such as market.top_models",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now)",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "take only the runs started by this time",
    },
    "site": {"type": Site.parse, "help": "HOST,LISTING_PATH,SEARCH_ADDRESS"},
    "sites": {
        "type": Site.parse,
        "nargs": "+",
        "required": True,
        "help": "each as for --site",
    },
    "retire": {
        "action": "store_true",
        "help": "hide the expired runs from all readers",
    },
    "jdbc_url": {"help": "also upsert the rows into the database at this address"},
    "retention_days": {"type": int, "help": "for how many days raw snapshots are kept"},
    "rule": {
        "choices": BY_RULE,
        "help": "what a later sighting does to a day's stored row",
    },
    "pattern": {"help": "take only the files whose names match this, such as '*.csv'"},
    "table": {"help": "the name of the table in the database"},
    "file_format": {"choices": FILE_FORMATS, "help": "the format to write"},
    "formats": {"nargs": "+", "choices": FILE_FORMATS, "help": "the formats to write"},
    "csv_copy": {"action": "store_true", "help": "also keep one CSV folder per hour"},
    "packed": {"action": "store_true", "help": "the raw files are packed in Parquet"},
    "strict": {"action": "store_true", "help": "fail if verification fails"},
    "every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(prog="listingflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="where the result goes")
        parameters = inspect.signature(job).parameters
        for option in (option for option in OPTIONS if option in parameters):
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
        if "as_of" in parameters:
            subparser.set_defaults(as_of=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listingflow").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    job(build_session(), options.pop("input"), options.pop("output"), **options)
