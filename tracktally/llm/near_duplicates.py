"""Group near-duplicates using MinHash LSH with tensored banding, verifying matches on full text.

1. Deduplicate documents that have identical shingle sets.
2. Build each bucket key from a left and a right half-key. A left half-key unique to one document
   cannot cause a collision, so most documents never produce a key.
3. Verify each bucket member against the bucket's pivot, its most central member. This connects
   a duplicate group of any size in linear time.
4. Prune hot buckets, which arise when many documents share a line or passage. Members with too
   many unique shingles to match any other member are dropped.
5. Screen members of different components against each other in bounded-size tiles, using a bound
   with no false negatives. Only pairs that pass are emitted, and they are also verified.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.llm.components import connected_components
from tracktally.llm.frames import (
    column,
    materialize_and_clean_up,
    text_of,
    with_struct_fields,
)
from tracktally.llm.shingles import (
    FINGERPRINT_SCHEMA,
    SimilaritySettings,
    compute_fingerprints,
    hash_shingle_sets,
    find_candidate_pairs,
    shingle_set,
    sketch_distance,
)
from tracktally.llm.texts import map_texts
from tracktally.storage.scratch import materialize

TILE_ROWS = 2048


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    forms a single shingle. `component_id` is the smallest id in the connected component, and that
    document is kept.

    Null and blank texts have no shingles and never match; long texts are not truncated. Rows that
    share an id are treated as one document, which can match on any of their texts. Rows with a
    null id have no component and are kept. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        column(doc_id).cast("long").alias("id"), text_of(text).alias("text")
    )
    groups = materialize_and_clean_up(
        docs.sparkSession, lambda: _build_duplicate_groups(texts, similarity, tile_rows)
    )
    return groups.select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs` kept by `near_duplicate_groups`, with their columns unchanged.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    rows = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        text_of(text).alias("text"),
        F.struct("*").alias("doc"),
    )
    keep_flags = near_duplicate_groups(rows, similarity).dropna(subset="doc_id")
    keep_flags = keep_flags.groupBy("doc_id", "kept").count()
    affected_ids = materialize(keep_flags.filter("NOT kept OR count > 1"))
    result = join_lookup_table(rows, affected_ids, ["doc_id"], "anti").select("doc")
    repeated_ids = affected_ids.filter("kept")
    if n_repeated := repeated_ids.count():
        duplicates = join_lookup_table(
            rows, repeated_ids, ["doc_id"], "semi", at_most=n_repeated
        ).groupBy("doc_id")
        result = result.union(
            duplicates.agg(F.max_by("doc", "text").alias("doc")).select("doc")
        )
    return result.select("doc.*")


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilaritySettings, tile_rows: int
) -> DataFrame:
    fingerprint = map_texts(
        lambda batch: compute_fingerprints(batch, similarity),
        texts.text,
        FINGERPRINT_SCHEMA,
    )
    fingerprints = materialize(with_struct_fields(texts, fingerprint).drop("text"))
    valid_docs = fingerprints.dropna(subset=["id", "digest"])
    first_values = (
        F.first(name).alias(name) for name in ("size", "lefts", "rights", "sketch")
    )
    distinct_sets = materialize(
        valid_docs.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("n"), *first_values
        )
    )
    canonical_ids = distinct_sets.filter("n > 1").select(
        "digest", F.col("id").alias("b")
    )
    exact_edges = valid_docs.join(
        _prevent_broadcast(canonical_ids), "digest"
    ).selectExpr("id AS a", "b")

    candidates = materialize(_find_candidates(distinct_sets))
    texts = materialize(
        join_lookup_table(texts, candidates.select("id"), ["id"], "semi")
    )
    pivot_edges = _verify_pairs(
        _pairs_with_pivots(candidates, similarity), texts, similarity
    )
    components = connected_components(pivot_edges)

    labelled_candidates = materialize(
        _with_component(candidates.drop("pivots"), components)
    )
    members = labelled_candidates.withColumn("half", F.explode("lefts")).drop("lefts")
    multi_component_groups = _find_multi_component_groups(members)
    # Screening is already linear in group size for groups that need only one row of tiles.
    hot_keys = multi_component_groups.filter(F.col("n_apart") > tile_rows).select(
        "half"
    )
    if not hot_keys.isEmpty():
        members = _prune_unmatchable_members(members, hot_keys, texts, similarity)
        multi_component_groups = _find_multi_component_groups(members)
    candidate_pairs = _pairs_still_apart(
        members, multi_component_groups, similarity, tile_rows
    )
    edges = (
        _verify_pairs(candidate_pairs, texts, similarity)
        .union(components)
        .union(exact_edges)
    )
    return _with_component(
        fingerprints.select("id", "size"), connected_components(edges)
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast either side of a join with `df`.

    Spark estimates size from compressed files and ignores exploded arrays. The keys, sketches
    and texts of near-duplicates can be 100 times the estimate and exhaust driver memory.
    """
    return df.hint("merge")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(_prevent_broadcast(components), "id", "left")
    return df.withColumn("component", F.coalesce("component", "id"))


def _find_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return shingle sets that share a bucket, with those buckets' `pivots` and left half-keys."""
    half_keys = distinct_sets.select("id", F.explode("lefts").alias("half"))
    shared_keys = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    # The source text of a duplicate group has the most frequent half-keys. The hash breaks ties.
    centrality = F.sum("count") + F.hash("id") / 2**32
    members = materialize(
        half_keys.join(_prevent_broadcast(shared_keys), "half")
        .groupBy("id")
        .agg(F.collect_set("half").alias("lefts"), centrality.alias("centrality"))
        .join(
            _prevent_broadcast(distinct_sets.select("id", "rights", "size", "sketch")),
            "id",
        )
    )

    entries = members.withColumn("half", F.explode("lefts"))
    entries = entries.withColumn("other", F.explode("rights"))
    entries = entries.select(
        "id", "centrality", "half", F.xxhash64("half", "other").alias("key")
    )
    buckets = entries.groupBy("key").agg(
        F.max_by("id", "centrality").alias("pivot"), F.count("*").alias("n")
    )
    return (
        entries.join(
            _prevent_broadcast(materialize(buckets.filter("n > 1").drop("n"))), "key"
        )
        .groupBy("id")
        .agg(
            F.collect_set("pivot").alias("pivots"), F.collect_set("half").alias("lefts")
        )
        .join(_prevent_broadcast(members.select("id", "size", "sketch")), "id")
    )


def _pairs_with_pivots(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    @F.arrow_udf("long")
    def compute_distance(sketches_a: pa.Array, sketches_b: pa.Array) -> pa.Array:
        return pa.array(
            map(sketch_distance, sketches_a.to_pylist(), sketches_b.to_pylist()),
            pa.int64(),
        )

    members = candidates.selectExpr("id AS a", "size", "sketch", "explode(pivots) AS b")
    pivots = candidates.selectExpr(
        "id AS b", "size AS pivot_size", "sketch AS pivot_sketch"
    )
    total_size = F.col("size") + F.col("pivot_size")
    size_diff = F.abs(F.col("size") - F.col("pivot_size"))
    pairs = members.filter("a != b").join(_prevent_broadcast(pivots), "b")
    pairs = with_struct_fields(
        pairs, F.struct(compute_distance("sketch", "pivot_sketch").alias("distance"))
    )
    return pairs.filter(
        similarity.margin(total_size, F.greatest(size_diff, "distance")) >= 0
    ).select("a", "b")


def _find_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return left half-keys whose `n` members span multiple components; `major` is the largest."""
    largest = F.max(F.struct("count", "component")).alias("largest")
    sizes = members.groupBy("half", "component").count()
    sizes = sizes.groupBy("half").agg(F.sum("count").alias("n"), largest)
    sizes = sizes.selectExpr(
        "half", "n", "n - largest.count AS n_apart", "largest.component AS major"
    )
    return materialize(sizes.filter("n_apart > 0"))


def _prune_unmatchable_members(
    members: DataFrame,
    hot_keys: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Drop members of hot-key groups that have too many unique shingles to match in the group."""

    def hash_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [
            hashes.view(np.int64)
            for hashes in hash_shingle_sets(batch, similarity.shingle_words)
        ]

    hot_members = materialize(join_lookup_table(members, hot_keys, ["half"], "semi"))
    sizes = hot_members.select("id", "size", "sketch").distinct().groupBy("id")
    sizes = materialize(sizes.agg(F.sum("size").alias("size_of_id")))
    shingle = F.explode(map_texts(hash_shingles, F.col("text"), "array<long>")).alias(
        "shingle"
    )
    unique_counts = (
        join_lookup_table(texts, sizes, ["id"], "semi")
        .select("id", shingle)
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
        .groupBy("id")
        .count()
    )
    # Use a lower bound: if an id has several texts, some counted shingles may belong to the others.
    min_unique = F.expr("greatest(0, count - size_of_id + size)")
    shingle_counts = materialize(
        sizes.join(_prevent_broadcast(unique_counts), "id", "left")
    )
    hot_members = hot_members.join(_prevent_broadcast(shingle_counts), "id")
    hot_members = hot_members.filter(
        100 * min_unique <= (100 - similarity.percent) * F.col("size")
    )
    hot_members = materialize(
        hot_members.withColumn("margin", similarity.margin(F.col("size"), min_unique))
    )

    best_margins = materialize(
        hot_members.groupBy("half").agg(F.max("margin").alias("best_margin"))
    )
    matchable = (
        join_lookup_table(hot_members, best_margins, ["half"])
        .filter("margin + best_margin >= 0")
        .select(members.columns)
    )
    return materialize(
        join_lookup_table(members, hot_keys, ["half"], "anti").unionByName(matchable)
    )


def _pairs_still_apart(
    members: DataFrame,
    divided: DataFrame,
    similarity: SimilaritySettings,
    tile_rows: int,
) -> DataFrame:
    """Return candidate pairs that share a left half-key but belong to different components.

    Buckets with the same left half-key are screened together. Members of the largest component
    need not be compared with each other, so they appear only as tile columns; all other members
    appear as both rows and columns.
    """
    grid_height, grid_width = (
        F.ceil(F.col(name) / tile_rows) for name in ("n_apart", "n")
    )
    tile = F.col("tile")
    grid_row = F.pmod(F.xxhash64("id"), grid_height)
    grid_col = F.pmod(F.xxhash64("id"), grid_width)
    is_major = F.col("component") == F.col("major")
    column_tiles = F.transform(
        F.sequence(F.lit(0), grid_height - 1), lambda i: i * grid_width + grid_col
    )
    row_tiles = F.sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
    tile_ids = F.when(is_major, column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    tiles = (
        join_lookup_table(members, divided, ["half"], "inner")
        .withColumn("tile", F.explode(tile_ids))
        .select(
            *("half", "tile", "id", "component", "size", "sketch"),
            is_major.alias("is_major"),
            (~is_major & (F.floor(tile / grid_width) == grid_row)).alias("is_row"),
            (tile % grid_width == grid_col).alias("is_column"),
        )
    )

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for _, tile_members in groupby(records, itemgetter("half", "tile")):
            yield from _screen_tile(list(tile_members), similarity)

    sorted_tiles = tiles.repartition("half", "tile").sortWithinPartitions(
        "half", "tile"
    )
    return sorted_tiles.mapInArrow(screen_partition, "a long, b long").distinct()


def _screen_tile(
    members: list[dict], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    rows = [member for member in members if member["is_row"]]
    columns = [member for member in members if member["is_column"]]
    get_metadata = itemgetter("id", "component", "is_major")
    get_sketch = itemgetter("size", "sketch")
    row_metadata, column_metadata = (
        np.array([*map(get_metadata, side)], np.int64) for side in (rows, columns)
    )
    for i, j in find_candidate_pairs(
        [*map(get_sketch, rows)], [*map(get_sketch, columns)], similarity
    ):
        (a, component_a, _), (b, component_b, is_major) = (
            row_metadata[i].T,
            column_metadata[j].T,
        )
        mask = (component_a != component_b) & ((is_major == 1) | (a < b))
        if mask.any():
            yield pa.record_batch({"a": a[mask], "b": b[mask]})


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_match(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        matches = []
        text_pairs = (
            (text_a.as_py(), text_b.as_py()) for text_a, text_b in zip(texts_a, texts_b)
        )
        for text_b, group in groupby(text_pairs, itemgetter(1)):
            shingles_b = shingle_set(text_b, similarity.shingle_words)
            for text_a, _ in group:
                shingles_a = shingle_set(text_a, similarity.shingle_words)
                total_size = len(shingles_a) + len(shingles_b)
                n_different = total_size - 2 * len(shingles_a & shingles_b)
                matches.append(
                    total_size > 0 and similarity.margin(total_size, n_different) >= 0
                )
        return pa.array(matches, pa.bool_())

    binary_texts = _prevent_broadcast(texts.select("id", F.col("text").cast("binary")))
    pairs = pairs.join(binary_texts.toDF("a", "first"), "a").join(
        binary_texts.toDF("b", "second"), "b"
    )
    pairs = with_struct_fields(
        pairs, F.struct(is_match("first", "second").alias("linked"))
    )
    return materialize(pairs.filter("linked").select("a", "b"))
