import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import create_df, generate_text, read_sample_rows
from tracktally.llm.queries import TOKENIZER, document_token_counts
from tracktally.llm.token_counts import TokenizerFile, count_tokens

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "  two  spaces\n"),
        (5, "<s> and </s> <|endoftext|>"),
    ],
    *[(6, "é"), (7, "é"), (8, "😀\x00"), (8, "😀\x00"), (None, "no id")],
    (9, generate_text(1, 100_000)),
]


def load_reference_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def expected_counts(docs, name):
    token_counter = load_reference_counter(name)
    return [
        (doc_id, len((text or "").encode()), token_counter(text))
        for doc_id, text in docs
    ]


def test_edge_cases_match_both_reference_tokenizers_with_shared_cache(
    spark, tmp_path, tiny_limits
):
    docs_df = create_df(spark, DOCS).withColumns(
        {"digest": F.lit(1), "n_tokens": F.lit("x")}
    )
    for name in (TOKENIZER, BYTE_LEVEL_TOKENIZER):
        actual = count_tokens(docs_df, TokenizerFile.load(name), tmp_path).collect()
        assert sorted(map(tuple, actual), key=str) == sorted(
            expected_counts(DOCS, name), key=str
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = TokenizerFile.load(TOKENIZER)
    cache_dir = f"{tmp_path}/tokenizer={tokenizer.version_digest()}"
    # Seed the cache with a duplicated sentinel count to tell cache hits from tokenizer output.
    cached_rows = [(hashlib.sha256(b"cached").digest(), 777)] * 2
    create_df(spark, cached_rows, "digest binary, n_tokens long").write.parquet(
        cache_dir
    )

    docs_df = create_df(
        spark, [(0, "cached"), *((i, f"new {i % 3}") for i in range(1, 50))]
    )
    for _ in range(2):
        counts = (
            count_tokens(docs_df.repartition(4), tokenizer, tmp_path)
            .orderBy("doc_id")
            .collect()
        )
        assert len(counts) == 50 and counts[0].n_tokens == 777
        assert spark.read.parquet(cache_dir).count() == 2 + 3


def test_identical_normalised_texts_share_a_cache_entry(spark, tmp_path):
    docs_df = create_df(spark, [(1, "Hello"), (2, "HELLO")])
    counts_df = count_tokens(
        docs_df, TokenizerFile.load(TOKENIZER), tmp_path, normalise=F.lower
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        load_reference_counter(TOKENIZER)("hello")
    ] * 2
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            create_df(spark, []), TokenizerFile.load(TOKENIZER), tmp_path
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        TokenizerFile.load("vocabulary.txt")


def test_query_matches_reference_tokenizer(spark, data_root):
    expected = expected_counts(
        read_sample_rows(data_root, "documents", "doc_id", "text"), TOKENIZER
    )
    actual = sorted(document_token_counts(spark, f"{data_root}/sf0.01").collect())
    assert actual == [(*row, row[2] > 4096) for row in sorted(expected)]
