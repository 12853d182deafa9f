"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last preserve their input columns. Edge cases are handled as documented by each operator: null text
has a neutral quality score and is never flagged as a near-duplicate or as contaminated, so it
reaches the mix unchanged; identical rows are deduplicated; extra columns are passed through; and
empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.llm.decontamination import drop_contaminated
from tracktally.llm.frames import materialize_and_clean_up, read_input
from tracktally.llm.importance import drop_low_quality
from tracktally.llm.mixing import mix_sources, word_count
from tracktally.llm.near_duplicates import drop_near_duplicates
from tracktally.llm.pii import redact_personal_data, train_tagger
from tracktally.llm.pii_examples import generate_synthetic_examples
from tracktally.llm.queries import quality_labels


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic text by importance resampling towards documents labelled good."""
    return drop_low_quality(docs, quality_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = redact_personal_data(
        docs, train_tagger(generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, adding `n_tokens` and sample positions."""
    return mix_sources(docs.withColumn("n_tokens", word_count()))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
