"""All addresses, numbers, names and credentials in these tests are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tracktally.llm.chain_crf import forward_backward, viterbi
from tracktally.llm.pii import find_personal_data, redact_personal_data, train_tagger
from tracktally.llm.pii_examples import (
    LABELLED_TEXT_SCHEMA,
    generate_synthetic_examples,
)
from tracktally.llm.pii_patterns import find_pattern_spans
from tracktally.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    terms = (digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits)))
    return sum(term - 9 if term > 9 else term for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# PII in the sample documents that the reference rules miss: adjacent numbers that the
# patterns cannot separate, and credentials.
SAMPLE_PII_PATTERN = re.compile(
    r'(?P<credential>password=[0-9a-f]+|AKIA[A-Z0-9]{16}|(?<=")[0-9a-f]{40})'
    r"|(?P<card>[0-9]{16})|(?P<phone>\+1 \([0-9]{3}\) 555-[0-9]{4})",
    re.IGNORECASE,
)


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(
        spark, [(i, generate_text(i, 100).capitalize() + ".") for i in range(200)]
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(generate_synthetic_examples(corpus))


FUZZ_FRAGMENTS = [
    *"a@._-+( )é0",
    "1.2",
    "255",
    "256",
    "007",
    "x.org",
    "4111111111111111",
    "555 0100",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += seed / 6
    is_boundary = np.isin(np.arange(10), [0, 3, 4, 9])
    scores[is_boundary, 1:] = -1e4
    paths = np.array(
        list(product(*([0] if boundary else range(3) for boundary in is_boundary)))
    )
    path_scores = scores[np.arange(10), paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    assert viterbi(scores, transitions).tolist() == paths[path_scores.argmax()].tolist()

    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    expected_transition_counts = np.zeros((3, 3))
    for prev_tags, next_tags in pairwise(paths.T):
        np.add.at(expected_transition_counts, (prev_tags, next_tags), path_probs)
    marginals, transition_counts = forward_backward(scores, transitions, is_boundary)
    assert marginals == pytest.approx(np.tensordot(path_probs, np.eye(3)[paths], 1))
    assert transition_counts == pytest.approx(expected_transition_counts)


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(corpus, tagger):
    held_out_df = generate_synthetic_examples(
        corpus, n_examples=1500, seed=7
    ).withColumnRenamed("spans", "truth")
    rows = find_personal_data(held_out_df, tagger).collect()
    # Exclude IPs and cards: random digits rarely pass validation, so they are correctly ignored.
    positives = [
        row for row in rows if row.truth and row.truth[0].kind not in ("ip", "card")
    ]
    assert (
        np.mean(
            [tuple(row.truth[0]) in {s[:3] for s in row.spans} for row in positives]
        )
        > 0.98
    )
    assert np.mean([bool(row.spans) for row in rows if not row.truth]) < 0.01


def test_redacts_both_pattern_and_crf_spans(spark, tagger):
    cases = {
        "😀 write to jo.7@mail.example.com, soon": "😀 write to <EMAIL>, soon",
        "or kim [at] example [dot] org today": "or <EMAIL> today",
        "ring (202) 555-0143. Or +1 (202) 555-0143!": "ring <PHONE>. Or <PHONE>!",
        "ask Dr. Ada Quill about 123-45-6789": "ask Dr. <NAME> about <NATIONAL_ID>",
        'set key = "00ab12cd34ef56ab78cd90ef12ab34cd" now': 'set key = "<CREDENTIAL>" now',
        "in commit 00ab12cd34ef56ab78cd90ef12ab34cd": "in commit 00ab12cd34ef56ab78cd90ef12ab34cd",
        "paid 4111 1111 1111 1111 from 10.0.0.7": "paid <CARD> from <IP>",
        "both 4111111111111111@example.com here": "both <EMAIL> here",
        "not 4111111111111112 nor 999.10.0.7 either": "not 4111111111111112 nor 999.10.0.7 either",
        "Version 2.0 of 2024-03-01 cost $1,250.00.": "Version 2.0 of 2024-03-01 cost $1,250.00.",
    }
    redacted_df = redact_personal_data(create_df(spark, enumerate(cases)), tagger)
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_handles_edge_cases_and_conflicting_columns(spark, tagger):
    long_text = (
        f"{generate_text(1, 200_000)} {'a' * 200_000} {'7' * 200_000}.1.1.1 x@y.org"
    )
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        *[(None, "x@y.org", 0)] * 2,
        (4, long_text, 0),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, spans int")
    actual = find_personal_data(docs_df, tagger).collect()
    assert [[row.text[s.start : s.end] for s in row.spans] for row in actual] == [
        *[[]] * 3,
        *[["x@y.org"]] * 3,
    ]
    assert redact_personal_data(docs_df, tagger).collect()[:4] == [
        *rows[:3],
        (None, "<EMAIL>", 0),
    ]


def test_empty_input_returns_no_rows_and_untrained_crf_adds_no_spans(spark):
    untrained_tagger = train_tagger(create_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert find_personal_data(create_df(spark, []), untrained_tagger).count() == 0
    actual = find_personal_data(
        create_df(spark, [(1, "at x@y.org now")]), untrained_tagger
    ).first()
    assert actual.spans == [("email", 3, 10, True)]
    assert generate_synthetic_examples(create_df(spark, []), n_examples=5).count() == 5


def test_query_includes_pattern_spans_without_false_positives(spark, data_root):
    result_df = personal_data_spans(spark, f"{data_root}/sf0.01")
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    n_credentials = n_detected = 0
    for doc_id, text in read_sample_rows(data_root, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows_by_id[doc_id][:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        pattern_spans, detected_spans = (
            set(serialized.split(",")) - {""}
            for serialized in (serialized_spans, rows_by_id[doc_id].spans)
        )
        known_pii_spans = {
            f"{m.lastgroup}:{m.start()}:{m.end()}"
            for m in SAMPLE_PII_PATTERN.finditer(text)
        }
        assert pattern_spans <= detected_spans <= pattern_spans | known_pii_spans

        credentials = {
            span for span in known_pii_spans if span.startswith("credential")
        }
        n_credentials += len(credentials)
        n_detected += len(credentials & detected_spans)
    assert n_detected >= 0.85 * n_credentials > 0
