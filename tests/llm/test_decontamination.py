import hashlib
import re

import pytest

from tests.llm.support import (
    create_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tracktally.llm.decontamination import drop_contaminated, find_contamination
from tracktally.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 25)
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[12:]) + " " + generate_text(2, 6)),
    (2, "What is 2+2?"),
    (3, "É"),
    (None, "orphan item"),
    (4, None),
    (5, " ... "),
]
DOCS = [
    (
        1,
        f"😀 {generate_text(3, 5)}, {QUESTION.replace(' ', ' --  ')} {generate_text(2, 6)}. The end",
    ),
    (2, "So: WHAT is\n2 + 2? what is 2 22; somewhat is 2 2"),
    (2, "So: WHAT is\n2 + 2? what is 2 22; somewhat is 2 2"),
    (3, "é É éÉ orphan_item"),
    (4, " ".join(QUESTION.split()[:9])),
    (5, None),
    (6, ""),
    (None, "what is 2 2 what is 2 2"),
    (7, generate_text(4, 300_000) + " " + QUESTION),
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, benchmark):
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    docs = create_df(spark, DOCS)
    benchmark = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result = find_contamination(
        docs, benchmark, automaton_bytes=automaton_bytes
    ).collect()
    counts = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result]
    assert sorted(counts, key=str) == sorted(
        brute_force_contamination(DOCS, BENCHMARK), key=str
    )

    passages = {
        row.doc_id: [row.text[span.start : span.end] for span in row.spans]
        for row in result
    }
    assert passages[1] == [f"{QUESTION.replace(' ', ' --  ')} {generate_text(2, 6)}"]
    assert passages[2] == ["WHAT is\n2 + 2"]
    assert passages[3] == ["É", "orphan_item"]
    assert passages[7] == [QUESTION]


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark = create_df(
        spark, [("q", "red fox", "blue owl")], "id string, ask string, reply string"
    )
    docs = create_df(spark, [(1, "a blue owl"), (2, "fox blue")])
    result = find_contamination(
        docs, benchmark, item_id="id", item_texts=["ask", "reply"]
    )
    assert {row.doc_id: row.item_ids for row in result.collect()} == {1: ["q"], 2: []}


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    row = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])


def test_colliding_columns_are_overwritten_by_scan_and_preserved_by_filter(spark):
    schema = "body string, text int, N_HIT string, hits int, doc int, `a.b` int"
    docs = create_df(
        spark, [("what is 2+2", 1, "x", 2, 3, 4), ("clean", 5, "y", 6, 7, 8)], schema
    )
    benchmark = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    row = find_contamination(docs, benchmark, text="body").filter("text = 1").first()
    assert (row.n_hit, row.hits, row.doc, row["a.b"]) == (4, 2, 3, 4)
    assert drop_contaminated(docs, benchmark, "body").collect() == [
        ("clean", 5, "y", 6, 7, 8)
    ]


def test_query_matches_brute_force_and_scans_once_without_shuffle(spark, data_root):
    docs = read_sample_rows(data_root, "documents", "doc_id", "text")
    benchmark = read_sample_rows(data_root, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n, n_hit, ids in brute_force_contamination(docs, benchmark)
    ]
    result = benchmark_contamination(spark, f"{data_root}/sf0.01")
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert sorted(result.collect()) == sorted(expected)
    assert any(row[-1] for row in expected)
