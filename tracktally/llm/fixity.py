"""Audit replicas of WARC files with Merkle trees.

A leaf hashes, in order, the records that start in one offset range; an internal node hashes its
children in order. Copies with equal roots are identical. Where roots differ, the audit traverses
only mismatched branches, so its cost scales with the amount of corruption, not the collection size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.llm.warc import hash_records
from tracktally.storage.scratch import materialize

RANGE_BYTES = 1 << 16
FAN_OUT = 16
MAX_REPLICAS = 100


@dataclass(frozen=True)
class MerkleTrees:
    """One tree per copy of an archive. `levels` is ordered from the leaves to the roots."""

    records: DataFrame
    levels: list[DataFrame]
    range_bytes: int
    fan_out: int


def build_trees(
    archives: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT
) -> MerkleTrees:
    """Build Merkle trees from a table of (`replica`, `archive`, `content`).

    Only digests are shuffled and stored. Rows with nulls or empty content are skipped, and
    duplicate rows count once. Other columns are ignored. Each task holds one file in memory at a
    time, and a record may be as large as its file.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    records = materialize(hash_records(archives))
    levels = [
        _build_parent_level(
            records.withColumn("node", F.col("offset")), range_bytes, depth=0
        )
    ]
    last_node = levels[0].agg(F.max("node")).first()[0]
    while last_node:
        levels.append(_build_parent_level(levels[-1], fan_out, depth=len(levels)))
        last_node //= fan_out
    return MerkleTrees(records, levels, range_bytes, fan_out)


def audit(trees: MerkleTrees) -> DataFrame:
    """Return one row per fault and one per fault-free copy. Empty input gives an empty result.

    Each row has the `archive`, the `replica`, its `root` and a `status`. A fault-free copy is
    `intact`, or `absent` if only other replicas have the archive. Fault rows include the record's
    `offset`, `length`, `record_id` and `target_uri`, and a `repair_from` replica if available:

    - `corrupt`: the record fails its own length or digest check.
    - `altered`: the record is valid, but most copies have a different one at that offset.
    - `disputed`: different valid records are tied for the most copies.
    - `missing`: at least half of the copies have a record at that offset that this one lacks.
    - `unexpected`: most copies have no record at that offset.
    - `moved`: all copies have the record, but this one has it at a different offset than most.
    """
    roots = trees.levels[-1]
    replicas = [
        row[0] for row in roots.select("replica").distinct().take(MAX_REPLICAS + 1)
    ]
    if len(replicas) > MAX_REPLICAS:
        raise ValueError(f"An audit compares at most {MAX_REPLICAS} replicas")
    replica_col = F.explode(F.lit(replicas).cast("array<string>")).alias("replica")
    expected = roots.select("archive").distinct().select("archive", replica_col)

    join_keys = ["archive", "replica"]
    copies = expected.join(
        roots.select(*join_keys, F.lower(F.hex("digest")).alias("root")),
        join_keys,
        "left",
    )
    default_status = F.when(F.col("root").isNull(), "absent").otherwise("intact")
    report = copies.join(_find_faults(find_suspect_records(trees)), join_keys, "left")
    return report.withColumn("status", F.coalesce("status", default_status))


def find_suspect_records(trees: MerkleTrees) -> DataFrame:
    """Return records in mismatched or corrupt leaves; `holders` lists the archive's replicas."""
    roots = trees.levels[-1]
    archive_replicas = F.sort_array(
        F.collect_set("replica").over(Window.partitionBy("archive"))
    )
    suspects = _find_mismatched_nodes(roots.withColumn("holders", archive_replicas))
    for level in reversed(trees.levels[:-1]):
        suspects = _find_mismatched_nodes(
            _select_children(suspects, level, "node", trees.fan_out)
        )
    return _select_children(
        suspects, trees.records, "offset", trees.range_bytes
    ).distinct()


def _build_parent_level(children: DataFrame, parent_span: int, depth: int) -> DataFrame:
    ordered = F.sort_array(F.collect_set(F.struct("node", "digest")))
    encoded = F.transform(
        ordered, lambda child: F.concat_ws(":", child.node, F.hex(child.digest))
    )
    parents = children.groupBy(
        "replica", "archive", _parent_index("node", parent_span)
    ).agg(
        F.unhex(F.sha2(F.concat_ws(",", F.lit(depth), encoded), 256)).alias("digest"),
        F.min("sound").alias("sound"),
    )
    return materialize(parents.withColumnRenamed("parent", "node"))


def _parent_index(position_col: str, parent_span: int) -> Column:
    return F.expr(f"`{position_col}` div {parent_span}").alias("parent")


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    compared = nodes.groupBy("archive", "node", "holders").agg(
        F.count("*").alias("n_copies"),
        ((F.min("digest") == F.max("digest")) & F.min("sound")).alias("agreed"),
    )
    mismatched = compared.filter("NOT agreed OR n_copies < size(holders)")
    return materialize(
        mismatched.select("archive", F.col("node").alias("parent"), "holders")
    )


def _select_children(
    parents: DataFrame, level: DataFrame, position_col: str, parent_span: int
) -> DataFrame:
    level = level.select("*", _parent_index(position_col, parent_span))
    return join_lookup_table(level, parents, ["archive", "parent"], "inner").drop(
        "parent"
    )


def _find_faults(records: DataFrame) -> DataFrame:
    by_digest = Window.partitionBy("archive", "digest")
    n_in_replica = F.count("*").over(Window.partitionBy("archive", "digest", "replica"))
    # A record is under-replicated (`scarce`) if one copy has it less often than another, at any offset.
    under_replicated = F.count("*").over(by_digest) < F.max("here").over(
        by_digest
    ) * F.size("holders")
    votes = F.count_if("sound").over(Window.partitionBy("archive", "digest", "offset"))
    records = records.withColumn("here", n_in_replica).withColumns(
        {"scarce": under_replicated, "votes": votes}
    )

    detail_cols = ["length", "record_id", "target_uri"]
    version = F.struct("votes", "scarce", "digest", "replica", "sound", *detail_cols)
    offsets = records.groupBy("archive", "offset", "holders").agg(
        F.sort_array(F.collect_list(version), asc=False).alias("versions")
    )
    offsets = offsets.withColumn("holder", F.explode("holders"))
    local_versions = F.filter(
        "versions", lambda version: version.replica == F.col("holder")
    )
    offsets = offsets.withColumns(
        {
            "own": F.try_element_at(local_versions, F.lit(-1)),
            "best": offsets.versions[0],
        }
    )

    local, best = F.col("own"), F.col("best")
    is_minority = 2 * F.size("versions") < F.size("holders")
    is_tied = F.exists(
        "versions",
        lambda v: (v.votes == best.votes) & (v.digest != best.digest) & v.scarce,
    )
    source = F.when(best.sound & ~is_minority & ~is_tied, best.replica)

    def build_fault(
        status: str, record: Column, header: Column, repair_from: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            "offset",
            record["length"].alias("length"),
            header.record_id.alias("record_id"),
            header.target_uri.alias("target_uri"),
            F.lit(repair_from).cast("string").alias("repair_from"),
        )

    # A corrupt record's header may be unreadable, so take its identifiers from the repair source.
    local_fault = (
        F.when(
            ~local.sound,
            build_fault("corrupt", local, F.nvl2(source, best, local), source),
        )
        .when(
            ~local.scarce,
            F.when(
                2 * local.votes <= F.size("holders"), build_fault("moved", local, local)
            ),
        )
        .when(local.sound & is_minority, build_fault("unexpected", local, local))
        .when(
            is_tied & (local.votes == best.votes), build_fault("disputed", local, local)
        )
        .when(local.digest != best.digest, build_fault("altered", local, local, source))
    )
    is_missing = source.isNotNull() & best.scarce & (local.isNull() | ~local.scarce)
    faults = F.array(
        local_fault, F.when(is_missing, build_fault("missing", best, best, source))
    )
    return offsets.select(
        "archive", F.col("holder").alias("replica"), F.inline(F.array_compact(faults))
    )
