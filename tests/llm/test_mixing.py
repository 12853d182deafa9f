import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, generate_text, read_sample_rows
from tracktally.llm.mixing import (
    MixtureSettings,
    choose_exponent,
    mix_sources,
    word_count,
)
from tracktally.llm.queries import source_mixture

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, n_tokens long"
SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def compute_weights(exponent, sizes=SIZES):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(weights):
    return -(weights * np.log2(weights)).sum()


def test_bisection_converges_to_target_entropy():
    exponent = choose_exponent(
        SIZES, ONE_EACH, MixtureSettings(target_entropy=1.2, max_epochs=100)
    )
    assert entropy(compute_weights(exponent)) == pytest.approx(1.2)


def test_max_epochs_takes_precedence_over_target():
    exponent = choose_exponent(
        SIZES, ONE_EACH, MixtureSettings(evenness=1.0, max_epochs=3)
    )
    assert (10_000 * compute_weights(exponent) / SIZES).max() == pytest.approx(3)


@pytest.mark.parametrize(("target", "exponent"), [(0.0, 1.0), (9.0, 0.0)])
def test_unreachable_target_clamps_exponent(target, exponent):
    settings = MixtureSettings(target_entropy=target, max_epochs=100)
    assert choose_exponent(SIZES, ONE_EACH, settings) == pytest.approx(exponent)


def test_budget_exceeding_max_epochs_is_rejected():
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, ONE_EACH, MixtureSettings(budget=50_000, max_epochs=4))


def test_token_budgets_are_filled_epoch_by_epoch_regardless_of_partitioning(
    spark, tiny_limits
):
    rng = random.Random(0)
    sources = ["web"] * 1500 + ["books"] * 300 + [None] * 120
    docs = [(i, source, rng.randint(1, 60)) for i, source in enumerate(sources)]
    settings = MixtureSettings(block_tokens=400)
    samples = mix_sources(
        create_df(spark, docs, TOKEN_COUNTS_SCHEMA), settings
    ).collect()
    repartitioned = mix_sources(
        create_df(spark, docs[::-1], TOKEN_COUNTS_SCHEMA).repartition(7), settings
    ).collect()
    assert set(samples) == set(repartitioned)

    names = ["web", "books", None]
    sizes = np.array(
        [sum(n for _, source, n in docs if source == name) for name in names], float
    )
    weights = compute_weights(choose_exponent(sizes, ONE_EACH, settings), sizes)
    for name, weight in zip(names, weights):
        source_rows = sorted(
            (row for row in samples if row.source == name), key=lambda row: row.position
        )
        budget, lengths = round(weight * sizes.sum()), [
            row.n_tokens for row in source_rows
        ]
        assert source_rows[0].weight == pytest.approx(weight)
        assert sum(lengths[:-1]) < budget <= sum(lengths)
        assert [row.position * budget for row in source_rows] == pytest.approx(
            np.cumsum([0, *lengths[:-1]])
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert (
            np.ptp([sample_counts[i] for i, source, _ in docs if source == name]) <= 1
        )
        assert max(sample_counts.values()) <= settings.max_epochs

    first_epoch, second_epoch = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[
            (1, "a", None),
            (2, "a", ""),
            (3, "a", " x\ty\n"),
            (3, "a", " x\ty\n"),
            (None, "a", "z"),
        ],
        *[(4, "a", generate_text(1, 200_000)), (5, "silent", None)],
    ]
    docs = create_df(spark, rows, "doc_id long, source string, text string")
    docs = docs.withColumns(
        {"n_tokens": word_count(), "Epoch": F.lit("x"), "block": F.lit("own")}
    )
    samples = mix_sources(docs).select("doc_id", "n_tokens", "block", "epoch", "weight")
    expected = [(None, 1), (1, 0), (2, 0), (3, 2), (3, 2), (4, 200_000)]
    assert samples.orderBy("doc_id").collect() == [
        (*row, "own", 0, 1.0) for row in expected
    ]
    assert mix_sources(create_df(spark, [], TOKEN_COUNTS_SCHEMA)).count() == 0


def test_query_rebalances_sample_sources(spark, data_root):
    before, after = Counter(), Counter()
    for source, text in read_sample_rows(data_root, "documents", "source", "text"):
        before[source] += len(text.split())
    for row in source_mixture(spark, f"{data_root}/sf0.01").collect():
        after[row.source] += row.n_tokens
    assert after.total() == pytest.approx(before.total(), rel=0.05)
    assert np.std(list(after.values())) < np.std(list(before.values())) / 2
