import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, generate_text, read_sample_rows
from tracktally.llm.frames import read_input
from tracktally.llm.importance import (
    FOREIGN_LOG_RATIO,
    PASSAGE_WORDS,
    count_ngrams,
    drop_low_quality,
    compute_foreign_log_ratios,
    gumbel_noise,
    gumbel_top_k,
    compute_log_ratios,
    log_weight,
    resample_by_quality,
)
from tracktally.llm.queries import quality_labels, quality_resampling

LABELS_SCHEMA = "doc_id long, good boolean"


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def test_selection_matches_labels_on_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    train_labels = quality_labels(spark, sf_dir).filter("doc_id % 2 = 0")
    result = resample_by_quality(
        read_input(spark, sf_dir, "documents"), train_labels
    ).collect()
    selected = {row.doc_id: row.selected for row in result}
    labels = read_sample_rows(data_root, "labels", "doc_id", "quality", "toxic")
    held_out = [
        (selected[doc_id], good, toxic) for doc_id, good, toxic in labels if doc_id % 2
    ]
    assert (
        np.mean(
            [is_selected for is_selected, good, toxic in held_out if good and not toxic]
        )
        >= 0.99
    )
    assert (
        np.mean([is_selected for is_selected, good, _ in held_out if not good]) <= 0.1
    )


def test_drops_toxic_and_retains_clean_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    train_labels = quality_labels(spark, sf_dir).filter("doc_id % 5 != 1")
    result = resample_by_quality(read_input(spark, sf_dir, "documents"), train_labels)
    held_out = result.join(
        read_input(spark, sf_dir, "labels").filter("doc_id % 5 = 1"), "doc_id"
    )
    rates_df = held_out.groupBy("quality", "toxic").agg(
        F.avg(F.col("selected").cast("int"))
    )
    selection_rates = {
        (quality, toxic): rate for quality, toxic, rate in rates_df.collect()
    }
    assert selection_rates[1, 0] >= 0.99
    assert selection_rates[1, 1] <= 0.1 and selection_rates[0, 0] <= 0.02


@pytest.mark.parametrize("near", [False, True])
def test_drops_toxic_text_when_one_bad_document_is_heavily_duplicated(
    spark, data_root, near
):
    sf_dir = f"{data_root}/sf0.1"
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    train_labels = quality_labels(spark, sf_dir).filter("doc_id % 5 != 1")
    bad_docs = docs.join(train_labels, "doc_id").filter(
        "NOT good AND length(text) BETWEEN 800 AND 2000"
    )
    # Synthetic duplicates make up a third of the rows; each near-duplicate ends in a unique token.
    text = F.concat_ws(
        " ", F.lit(bad_docs.orderBy("doc_id").first().text), *(["id"] if near else [])
    )
    duplicates = spark.range(-5000, 0).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    train_labels = train_labels.union(
        duplicates.filter("doc_id >= -2000").select("doc_id", F.lit(False))
    )

    result = resample_by_quality(docs.union(duplicates), train_labels)
    held_out = result.join(
        read_input(spark, sf_dir, "labels").filter("doc_id % 5 = 1"), "doc_id"
    )
    rates_df = held_out.groupBy("quality", "toxic").agg(
        F.avg(F.col("selected").cast("int"))
    )
    selection_rates = {
        (quality, toxic): rate for quality, toxic, rate in rates_df.collect()
    }
    assert selection_rates[1, 0] >= 0.99
    assert selection_rates[1, 1] <= 0.1 and selection_rates[0, 0] <= 0.02
    assert result.filter("doc_id < 0 AND NOT selected").count() == 5000


def test_word_is_foreign_only_if_in_many_bad_and_few_good_documents(spark):
    # "blarg" is a placeholder for a toxic word; all texts are synthetic.
    rows = [
        *((f"{generate_text(i, 60)} common", True) for i in range(60)),
        *((f"{generate_text(i, 60)} common Blarg!", False) for i in range(60, 72)),
        ("spam " * 500, False),
        *[("unlabelled", None), (None, False), ("", True)] * 20,
    ]
    labelled = create_df(spark, rows, "text string, good boolean")
    foreign_ratios = compute_foreign_log_ratios(labelled)
    assert np.count_nonzero(foreign_ratios == FOREIGN_LOG_RATIO) == 1
    assert np.array_equal(
        compute_foreign_log_ratios(labelled.repartition(5)), foreign_ratios
    )
    assert not compute_foreign_log_ratios(labelled.filter("NOT good")).any()

    texts = [
        "blarg",
        "common spam unlabelled",
        "BLARG, " + "ok " * (4 * PASSAGE_WORDS - 1),
        None,
    ]
    weights = create_df(spark, enumerate(texts)).select(
        log_weight(np.zeros(8), foreign=foreign_ratios)
    )
    assert [row[0] for row in weights.collect()] == [
        FOREIGN_LOG_RATIO,
        0,
        FOREIGN_LOG_RATIO / 4,
        0,
    ]


def test_toxic_passage_penalty_is_not_diluted_by_surrounding_text(spark):
    # "blarg" is a placeholder for a toxic word; all texts are synthetic.
    rows = [(generate_text(i, 60) + " blarg" * (i >= 60), i < 60) for i in range(72)]
    foreign_ratios = compute_foreign_log_ratios(
        create_df(spark, rows, "text string, good boolean")
    )
    passages = ["ok " * n + "blarg " * 5 + "ok " * (2000 - n) for n in (2000, 0, 126)]
    scattered = ("blarg " + "ok " * (4 * PASSAGE_WORDS - 1)) * 5
    docs = create_df(spark, enumerate([*passages, scattered])).coalesce(1)
    weights = [
        row[0]
        for row in docs.select(
            log_weight(np.zeros(8), foreign=foreign_ratios)
        ).collect()
    ]
    assert weights == [4 * FOREIGN_LOG_RATIO] * 3 + [FOREIGN_LOG_RATIO / 4]


def test_query_selects_rows_with_highest_sampling_keys(spark, data_root):
    rows = quality_resampling(spark, f"{data_root}/sf0.01").collect()
    selected_keys, dropped_keys = (
        [row.sampling_key for row in rows if row.kept == selected]
        for selected in (True, False)
    )
    assert len(rows) == 1000 and min(selected_keys) > max(dropped_keys)


def test_weight_is_likelihood_ratio_of_document_ngrams(spark):
    texts = [generate_text(1, 50), generate_junk_text(2), generate_text(3, 9)]
    doc_counts = [
        count_ngrams(create_df(spark, [(0, text)]), n_buckets=512) for text in texts
    ]
    docs = create_df(spark, enumerate(texts))
    raw_counts = count_ngrams(docs, n_buckets=512)
    assert raw_counts.tolist() == sum(doc_counts).tolist() and raw_counts.sum() == 4 * (
        50 + 80 + 9
    )

    ratios = compute_log_ratios(doc_counts[0], raw_counts, smoothing=1)
    weights = [row[0] for row in docs.select(log_weight(ratios)).collect()]
    assert weights == pytest.approx(
        [counts @ ratios * PASSAGE_WORDS * 4 / counts.sum() for counts in doc_counts]
    )
    assert weights[0] > 0 > weights[1]


def test_gumbel_sampling_is_proportional_to_weight(spark):
    candidates = spark.range(30_000).selectExpr(
        "id", "id div 3 AS trial", "id % 3 + 1 AS weight"
    )
    key = F.log("weight") + gumbel_noise([F.col("id")])
    sampled = candidates.groupBy("trial").agg(F.max_by("weight", key).alias("weight"))
    for weight, count in sampled.groupBy("weight").count().collect():
        assert count / 10_000 == pytest.approx(weight / 6, abs=0.02)


@pytest.mark.parametrize(("k", "n_selected"), [(0, 0), (1, 2), (37, 38), (500, 200)])
def test_top_k_is_exact_across_tasks_and_includes_ties(
    spark, tiny_limits, k, n_selected
):
    keys = [math.sin(i // 2) for i in range(200)]
    rows = gumbel_top_k(create_df(spark, zip(keys), "sampling_key double"), k).collect()
    assert (
        sorted(row[0] for row in rows if row.selected)
        == sorted(keys)[200 - n_selected :]
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        *((i, generate_text(i, 80)) for i in range(40)),
        *((i, generate_junk_text(i)) for i in range(40, 55)),
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, generate_text(61, 80)),
        (62, generate_text(62, 200_000)),
        texts[0],
        texts[54],
    ]
    labels = [
        *((i, i < 40) for i in range(0, 55, 2)),
        (1, None),
        (None, True),
        (40, True),
    ]
    docs = create_df(spark, texts + edge_cases).withColumns(
        {"selected": F.lit("own"), "id": F.lit(0)}
    )
    result = drop_low_quality(docs, create_df(spark, labels, LABELS_SCHEMA)).collect()
    assert sorted((row.doc_id for row in result), key=str) == sorted(
        [*range(40), 0, 60, 61, 62, None], key=str
    )
    assert {(row.selected, row.id) for row in result} == {("own", 0)}
    assert [row.text for row in result if row.doc_id == 60] == [None]


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [(1, "a"), (2, generate_junk_text(1))])
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    assert drop_low_quality(docs, empty_labels).count() == 2
    assert resample_by_quality(create_df(spark, []), empty_labels).count() == 0
