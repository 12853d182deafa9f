"""Class balancing by resampling the negative class or by applying class weights."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_shuffled_index
from tracktally.schemas import OBJECT_KEY, ROW_KEY
from tracktally.settings import SEED, max_broadcast_rows, max_group_rows
from tracktally.storage.scratch import materialize, materialize_compressed

_DRAWS_PER_TASK = 5_000_000
_MAX_LOCAL_COPIES = 100


class MissingClassError(ValueError):
    """Raised when the input to balancing or training is missing one of the two classes."""


class ClassSizes(NamedTuple):
    n_true: int
    n_false: int


def count_classes(df: DataFrame, label_col: str = "ground_truth") -> ClassSizes:
    """Count the rows in each class, raising `MissingClassError` if either is empty."""
    sizes = ClassSizes(
        *df.agg(F.count_if(F.col(label_col)), F.count_if(~F.col(label_col))).first()
    )
    if not all(sizes):
        raise MissingClassError(
            f"Both classes are needed, but there are {sizes.n_true} true rows "
            f"and {sizes.n_false} false rows"
        )
    return sizes


def summarize_classes(features: DataFrame) -> DataFrame:
    """Return the row count, object count and `with_class_weight` weight of each class present."""
    class_counts = features.groupBy("ground_truth").agg(
        F.count("*").alias("n_rows"), F.count_distinct(*OBJECT_KEY).alias("n_objects")
    )
    return class_counts.withColumn(
        "weight", F.expr("sum(n_rows) OVER () / (2 * n_rows)")
    )


def with_sample_counts(
    df: DataFrame, label_col: str = "ground_truth", seed: int = SEED
) -> DataFrame:
    """Add `copies`: 1 for positive rows, and the number of times sampled for negative rows.

    Negatives are sampled with replacement, with exactly one draw per positive row. Each draw's ID
    is hashed to the index of a negative row, so the result is independent of row order and
    partitioning. Only the keys of the negatives are indexed, and positives are never shuffled.
    `df` is read several times, so it should be a plain scan.

    If the sample counts are too large to broadcast, they are joined to the negatives and
    materialized, so repeated reads of the result do not trigger a shuffle.
    """
    spark = df.sparkSession
    n_true, n_false = count_classes(df, label_col)
    n_partitions = max(spark.sparkContext.defaultParallelism, n_true // _DRAWS_PER_TASK)
    sampled_index = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_false)).alias("index")
    draw_counts = (
        spark.range(n_true, numPartitions=n_partitions).groupBy(sampled_index).count()
    )

    negatives = df.filter(~F.col(label_col))
    indexed_keys = with_shuffled_index(
        negatives.select(*ROW_KEY, label_col), ROW_KEY, [label_col], seed, n_false
    )
    sample_counts = indexed_keys.join(draw_counts, "index").selectExpr(
        *ROW_KEY, "count AS copies"
    )
    if (max_sampled_rows := min(n_true, n_false)) <= max_broadcast_rows(spark):
        negatives = join_lookup_table(
            negatives, materialize(sample_counts), ROW_KEY, at_most=max_sampled_rows
        )
    else:
        # The join key is unique per row, so there is no skew.
        negatives = materialize_compressed(
            negatives.join(sample_counts.hint("merge"), list(ROW_KEY), "left")
        )
    positives = df.filter(F.col(label_col)).withColumn("copies", F.lit(1).cast("long"))
    return positives.unionByName(negatives.fillna(0, ["copies"]))


def repeat_rows(df: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows numbered by `copy_no`, and drop `copies`.

    Most rows are replicated within their partition. When negatives are rare, one row can be
    sampled many times, so its copies are generated in batches across tasks to avoid skew.
    """
    batch_size = max_group_rows(df.sparkSession)
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    local_rows = df.filter(copies.between(1, min(batch_size, _MAX_LOCAL_COPIES)))
    skewed_rows = df.filter(copies > min(batch_size, _MAX_LOCAL_COPIES))
    skewed_rows = skewed_rows.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(batch_size)))
    )
    return (
        local_rows.withColumn("first_copy", F.lit(1))
        .unionByName(skewed_rows.repartition(*ROW_KEY, first_copy))
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + batch_size - 1, copies))
            ),
        )
        .drop("first_copy", "copies")
    )


def with_class_weight(
    df: DataFrame, sizes: ClassSizes, label_col: str = "ground_truth"
) -> DataFrame:
    """Add `weight` as total rows / (2 * class size), giving both classes equal total weight."""
    class_size = F.when(F.col(label_col), sizes.n_true).otherwise(sizes.n_false)
    return df.withColumn("weight", F.lit(sum(sizes) / 2) / class_size)
