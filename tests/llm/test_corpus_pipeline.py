"""Tests for the corpus pipeline. Inline documents, junk text, leaks and emails are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import create_df, generate_text
from tracktally.storage.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
QUESTION = generate_text(900, 20)


def write_inputs(spark, sf_dir, texts):
    docs = [
        (
            doc_id,
            text,
            None,
            ["big", "big", "big", None][n % 4],
            text and len(text) or None,
            "own",
        )
        for n, (doc_id, text) in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 75, 2)]
    tables = {
        "documents": create_df(spark, docs, DOCUMENTS_SCHEMA),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{sf_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_handles_target_rows_and_preserves_edge_cases(spark, tmp_path):
    clean = [(i, generate_text(i, 120)) for i in range(60)]
    junk = [
        (i, generate_text(i, 120).upper().replace(" ", "!! ")) for i in range(60, 75)
    ]
    injected = [
        (100, clean[0][1]),
        (101, clean[1][1] + " ba"),
        (102, f"{generate_text(102, 80)} {QUESTION}"),
        (103, f"{generate_text(103, 80)} kim@example.org"),
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, generate_text(202, 120)),
        (203, generate_text(203, 50_000)),
        clean[2],
    ]
    docs = write_inputs(spark, tmp_path, clean + junk + injected + edge_cases)

    dropped_ids = {
        "quality": set(range(60, 75)),
        "near_duplicates": {100, 101},
        "decontamination": {102},
        "personal_data": set(),
    }
    columns = docs.columns
    ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            ids - dropped_ids[name],
        )
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == ids, name

    cleaned = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(cleaned)
    assert cleaned[103].text.endswith(" <EMAIL>") and cleaned[103].n_chars == len(
        cleaned[103].text
    )
    assert all(cleaned[doc_id].text == text for doc_id, text in clean + edge_cases)

    samples = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert all(row[:6] == cleaned[row.doc_id] for row in samples)
    assert max(row.epoch for row in samples) > 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_retains_most_sample_documents(spark, data_root):
    samples = corpus_pipeline.run(spark, f"{data_root}/sf0.01").collect()
    assert len(samples) == pytest.approx(750, abs=100)
    assert len({(row.text, row.epoch) for row in samples}) == len(samples)
    assert not any("@mail" in row.text for row in samples)
