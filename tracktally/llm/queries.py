"""Named jobs that run the text operators on a directory of Parquet input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.llm.decontamination import find_contamination
from tracktally.llm.frames import read_input
from tracktally.llm.importance import resample_by_quality
from tracktally.llm.main_text import extract_main_text, train_content_model
from tracktally.llm.mixing import mix_sources, word_count
from tracktally.llm.near_duplicates import near_duplicate_groups
from tracktally.llm.neighbours import build_index, nearest_neighbours
from tracktally.llm.page_examples import build_training_pages
from tracktally.llm.pii import find_personal_data, train_tagger
from tracktally.llm.pii_examples import generate_synthetic_examples
from tracktally.llm.pii_patterns import PATTERN_KINDS
from tracktally.llm.shingles import SimilaritySettings
from tracktally.llm.token_counts import TokenizerFile, count_tokens
from tracktally.storage.scratch import materialize, new_output_path

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_ID_INTERVAL = 100


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with passages from benchmark items."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_input(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 80% Jaccard threshold on four-word shingles."""
    docs = read_input(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilaritySettings(shingle_words=4))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ID is a multiple of 100."""
    embeddings = read_input(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return nearest_neighbours(build_index(embeddings), queries)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the validated regex matches by kind."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_input(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(
        docs, train_tagger(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_input(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_content_model(build_training_pages(pages))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, then resample by weight."""
    docs = read_input(spark, data_dir, "documents")
    resampled = resample_by_quality(docs, quality_labels(spark, data_dir))
    return resampled.withColumnRenamed("selected", "kept")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window.

    Pass the same `cache_dir` across runs to reuse counts. If omitted, a new empty cache is used.
    """
    docs = read_input(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        docs, tokenizer, cache_dir or new_output_path(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan document repeat counts and read order so that sources are approximately balanced."""
    docs = read_input(spark, data_dir, "documents")
    return mix_sources(
        materialize(docs.select("doc_id", "source", word_count().alias("n_tokens")))
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each labelled document as `good` if it is high quality and not marked toxic."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_input(spark, data_dir, "labels").select("doc_id", is_good.alias("good"))
