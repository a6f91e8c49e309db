"""Models outperform their baselines on held-out listings and can be reloaded for scoring."""

import math
import zlib
from statistics import mean, median, mode

import pytest

from listingflow.jobs import score_models, train_models
from listingflow.models import condition, fair_price, registry
from listingflow.plans import models
from listingflow.plans.cleaning import clean_listings
from listingflow.sources.tables import read_sightings
from tests.brute_force import group
from tests.rows import AS_OF, sighting, url
from tests.support import collect_rows, write_tables

ITEMS = range(60)
TEST_ITEMS = [item for item in ITEMS if zlib.crc32(url(item).encode()) % 5 == 0]


def test_fair_price_model_beats_median_baseline_and_scores_after_reload(
    spark, warehouse, sample_dir, odd_dir
):
    rows = collect_rows(
        train_models.train_fair_price(spark, sample_dir, warehouse.folder, AS_OF)
    )
    splits = group(rows, "data_split")
    median_price = median(row["price_numeric"] for row in splits["train"])
    error = median(
        abs(row["fair_price"] / row["price_numeric"] - 1) for row in splits["test"]
    )
    baseline = median(
        abs(median_price / row["price_numeric"] - 1) for row in splits["test"]
    )
    assert len(splits["test"]) >= 200
    assert error <= 0.7 * baseline
    report = warehouse.read(fair_price.REPORT).first()
    assert (report.test_error, report.baseline_error) == pytest.approx(
        (error, baseline), rel=0.05
    )

    model = registry.load(warehouse, fair_price.REPORT)
    new_predictions = collect_rows(
        fair_price.score(model, fair_price.prepare(clean_listings(spark, odd_dir)))
    )
    assert new_predictions and all(
        0 < row["fair_price"] < math.inf for row in rows + new_predictions
    )


def test_condition_model_beats_majority_baseline_and_scores_after_reload(
    spark, warehouse, sample_dir, odd_dir
):
    rows = collect_rows(
        train_models.train_condition(spark, sample_dir, warehouse.folder)
    )
    splits = group(rows, "data_split")
    majority_class = mode(row["stated_grade"] for row in splits["train"])
    accuracy = mean(
        row["predicted_grade"] == row["stated_grade"] for row in splits["test"]
    )
    baseline = mean(majority_class == row["stated_grade"] for row in splits["test"])
    assert accuracy >= baseline + 0.15
    report = warehouse.read(condition.REPORT).first()
    assert (report.test_accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )

    model = registry.load(warehouse, condition.REPORT)
    new_predictions = collect_rows(
        condition.score(
            model, condition.prepare_examples(read_sightings(spark, odd_dir))
        )
    )
    assert new_predictions and {
        row["predicted_grade"] for row in rows + new_predictions
    } <= set(condition.GRADES)


def test_scoring_jobs_apply_saved_models_to_new_runs(spark, warehouse, tmp_path):
    labelled_rows = [
        sighting(1, item, description="boxed", condition="New") for item in ITEMS
    ]
    training_dir = write_tables(tmp_path / "earlier", raw_listings=labelled_rows)
    unpriced_row = sighting(2, 99, price=None, description="boxed")
    scoring_dir = write_tables(tmp_path / "later", raw_listings=[unpriced_row])
    with pytest.raises(FileNotFoundError, match="no model"):
        score_models.score_conditions(spark, scoring_dir, warehouse.folder)

    train_models.train_fair_price(spark, training_dir, warehouse.folder, AS_OF)
    train_models.train_condition(spark, training_dir, warehouse.folder)
    prices = score_models.score_prices(spark, scoring_dir, warehouse.folder, AS_OF)
    grades = score_models.score_conditions(spark, scoring_dir, warehouse.folder)
    assert prices.collect() == [(url(99), None, pytest.approx(9000))]
    assert grades.collect() == [(url(99), None, "New")]


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    holdout_overrides = {"price": "฿50", "condition": "New"}
    rows = [
        sighting(1, item, description="boxed", condition="Used - Fair")
        | (holdout_overrides if item in TEST_ITEMS else {})
        for item in ITEMS
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    prices = models.fair_price_model(spark, data_dir).collect()
    assert {row.url for row in prices if row.data_split == "test"} == set(
        map(url, TEST_ITEMS)
    )
    assert [row.fair_price for row in prices] == pytest.approx([9000] * len(ITEMS))
    grades = models.predict_condition(spark, data_dir).collect()
    assert {row.predicted_grade for row in grades} == {"Used - Fair"}


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_listings=[sighting(1, 1, price="฿0", description="d")]
    )
    assert models.fair_price_model(spark, data_dir).collect() == [
        (url(1), "unpriced", 0, None)
    ]
    grades = models.predict_condition(spark, data_dir)
    assert grades.collect() == [(url(1), "unlabelled", None, None)]
