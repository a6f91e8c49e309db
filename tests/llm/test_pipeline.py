"""Tests that each corpus pipeline stage removes exactly the content it targets."""

from collections import Counter

import pytest

import corpus_pipeline
from listingflow.llm import jaccard
from listingflow.llm.tables import CORPUS_TABLES, read_corpus_table
from listingflow.schemas import to_ddl
from listingflow.storage.scratch import materialise
from tests.llm.support import (
    get_query_plan,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import session_settings


@pytest.fixture(params=[0, jaccard.BROADCAST_IDS], ids=["shuffled", "broadcast"])
def either_join(request, spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", request.param)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def write_corpus(spark, folder, **rows_by_table):
    for name in ("documents", "labels"):
        df = table(spark, to_ddl(CORPUS_TABLES[name]), rows_by_table.get(name, []))
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.usefixtures("either_join")
def test_applies_each_stage_and_preserves_clean_and_edge_case_documents(
    spark, tmp_path
):
    clean = {n: random_text(n, 60) for n in range(100)} | {
        100: None,
        101: "",
        102: random_text(102, 50_000),
    }
    # The insults are made up for the test.
    toxic = {n: f"{random_text(n, 60)} grobnackle snivelwort" for n in range(200, 230)}
    duplicates = {300: clean[1], 301: f"{clean[1]} more"}
    overlapping = {
        400: f"{random_text(400, 90)}<{random_text(999, 60)}",
        401: f"{random_text(999, 60)}>{random_text(401, 90)}",
    }
    texts = clean | toxic | duplicates | overlapping | {402: random_text(999, 60)}
    sources = ["hot", "hot", "other", None]
    rows = [
        (n, text, None, sources[n % 4], len(text or "") or None)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in [*range(60), *range(200, 220)]]
    folder = write_corpus(spark, tmp_path, documents=[*rows, rows[5]], labels=labels)

    docs_df = with_conflicting_columns(
        read_corpus_table(spark, folder, "documents"), "score"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, folder))
        assert name == "packing" or dict(docs_df.dtypes) == CORPUS_TABLES["documents"]
        outputs[name] = docs_df.collect()

    assert {row.doc_id for row in outputs["toxicity"]} == texts.keys() - toxic
    assert {row.doc_id for row in outputs["near_duplicates"]} == texts.keys() - (
        toxic | duplicates
    )
    trimmed = {400: f"{random_text(400, 90)}<", 401: f">{random_text(401, 90)}"}
    assert {
        row.doc_id: row.text for row in outputs["repeated_passages"]
    } == clean | trimmed
    assert all(
        row.n_chars == len(row.text) for row in outputs["repeated_passages"] if row.text
    )
    assert set(outputs["source_mixing"]) < set(outputs["repeated_passages"])
    packed_counts = Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
    assert packed_counts == Counter(row.doc_id for row in outputs["source_mixing"])


def test_passage_removal_evaluates_python_udf_once(spark, capsys):
    docs_df = table(
        spark, to_ddl(CORPUS_TABLES["documents"]), [(1, "ab" * 150, None, None, None)]
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert (
        get_query_plan(trimmed_df, capsys).count("ArrowEvalPython") == 1
        and trimmed_df.collect() == []
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
