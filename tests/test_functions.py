"""Test the column functions that parse and normalise scalar values."""

import re
from datetime import date, datetime
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listingflow.functions import csv_text, prices, text, times, urls
from listingflow.functions.phones import phone_model
from tests.support import make_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def text_lists(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=100, max_size=100)


def apply(spark, column_fn, values, dtype="string"):
    df = make_df(spark, {"value": dtype}, [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, dtype))) == cases


def test_only_exact_null_markers_become_null(spark):
    unchanged_cases = {value: value for value in (" ", "n/a", "NULL", "None ")}
    assert_cases(
        spark,
        text.missing_to_null,
        dict.fromkeys([None, "", "N/A", "null", "None"]) | unchanged_cases,
    )


def test_default_amount_parses_first_digit_sequence(spark):
    cases = {
        "฿12,500": 12500,
        "THB 8,000": 8000,
        "฿๔,๒๐๐": 4200,
        "฿9\u00a0900": 9900,
        "฿1,000.50": 1000,
        "12.5K": 12,
        "THB 500 - 700": 500,
        "฿5,000฿7,000": 50007000,
        "TABLET 9": 9,
        "Free": None,
        None: None,
    }
    assert_cases(spark, prices.amount, cases)


def test_strict_amount_parses_first_monetary_value(spark):
    cases = {
        "฿4,000฿6,000": 4000,
        "฿820.50": 820.5,
        "1 234,567.8": 1234567.8,
        "12,3456": 12,
        "12,34": 12,
        "-๗.": 7,
        "Free": None,
    }
    assert_cases(spark, prices.strict_amount, cases)


def test_price_category_lower_bound_is_inclusive(spark):
    cases = {
        None: "Unknown",
        4999.0: "Budget (<5K)",
        5000.0: "Mid-Range (5K-15K)",
        15000.0: "Premium (15K-30K)",
        30000.0: "Luxury (>30K)",
    }
    assert_cases(spark, prices.category, cases, "double")


def test_extracts_phone_model_from_title(spark):
    cases = {
        "iPhone 13 Pro Max 256GB": "iPhone 13 pro max",
        "IPHONE14ProMax": "iPhone 14promax",
        "iPhone 12 mini": "iPhone 12",
        "iphone x or iphone ๑๑": "iPhone ๑๑",
        "iPhone X": "Other",
        "Samsung Galaxy S21 Ultra": "Samsung S21",
        "samsung a52s": "Samsung A52",
        "iPhone case for galaxy S9": "Samsung S9",
        "galaxy note 20": "Other",
        "oppo a5": "Other",
        "": "Other",
        None: None,
    }
    assert_cases(spark, phone_model, cases)


@few_examples
@given(text_lists("abZ É'-3\tßǆΣσก\u00a0🔥ª"))
def test_title_case_matches_python(spark, values):
    assert apply(spark, text.title_case, values) == [value.title() for value in values]


@few_examples
@given(text_lists("a\u200b" + text.WHITE_SPACE))
def test_whitespace_handling_matches_python(spark, values):
    assert apply(spark, text.strip, values) == [value.strip() for value in values]
    assert apply(spark, text.collapse_spaces, values) == [
        " ".join(v.split()) for v in values
    ]


@few_examples
@given(text_lists("aZ9-._~*+% &/7Eก🔥"))
def test_percent_encoding_matches_python(spark, values):
    assert apply(spark, urls.percent_encode, values) == [
        quote(v, safe="") for v in values
    ]


def test_canonical_urls(spark):
    cases = {
        "/marketplace/item/1?ref=x?y": "https://market.example/marketplace/item/1",
        "https://other/marketplace/item/2#top": "https://other/marketplace/item/2#top",
        "?next=/marketplace/item/3": "",
    }
    assert_cases(spark, urls.canonical_url, cases)


def test_parses_only_complete_valid_timestamps_and_dates(spark):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2025-02-29 00:00:00": None,
        "2025-03-01 00:00": None,
        " 2025-03-01 00:00:00": None,
        "2025-03-01 00:00:00+07:00": None,
    }
    assert_cases(spark, times.parse_time, cases)
    date_cases = {"20240229": date(2024, 2, 29), "20250229": None, "2025": None}
    assert_cases(spark, times.parse_day_stamp, date_cases)


def test_periods_between_rounds_down(spark):
    as_of = times.timestamp_literal(datetime(2024, 1, 2, 1))
    cases = {
        datetime(2024, 1, 1, 1): 1,
        datetime(2024, 1, 1, 1, 0, 0, 1): 0,
        datetime(2024, 1, 2, 1, 0, 0, 1): -1,
        datetime.min: 738886,
        None: None,
    }
    assert_cases(
        spark,
        lambda ts: times.periods_between(ts, as_of, times.DAY),
        cases,
        "timestamp_ntz",
    )


def test_csv_split_preserves_large_quoted_field(spark):
    value = 'line,\n"quoted"' * 50_000
    body = 'a,"{}",b\r\nnext'.format(value.replace('"', '""'))
    [records] = apply(spark, csv_text.split_records, [body])
    assert apply(spark, csv_text.split_fields, records) == [["a", value, "b"], ["next"]]


@pytest.mark.parametrize("body", ['a,"b\nc,d', 'a"b,"c"d,"\n"', '"'])
def test_csv_split_preserves_text_with_malformed_quoting(spark, body):
    [records] = apply(spark, csv_text.split_records, [body])
    assert re.sub("\n", "", "".join(records)) == body.replace("\n", "")
