"""Tests for WARC fixity audits. All archives are synthetic, and any corruption is deliberate."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df
from tracktally.llm.fixity import audit, build_trees, find_suspect_records
from tracktally.llm.warc import hash_records, read_replicas, split_records

ARCHIVES_SCHEMA = "replica string, archive string, content binary"


def make_record(record_no, payload=None):
    payload = random.Random(record_no).randbytes(200) if payload is None else payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <urn:{record_no:04}>\r\nWARC-Target-URI: http://x.test/\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def flip_bit(data, position):
    return data[:position] + bytes([data[position] ^ 0x10]) + data[position + 1 :]


def split_into_chunks(data, size):
    return [data[start : start + size] for start in range(0, len(data), size)]


RECORD_SIZE = len(make_record(0))
RECORDS = [make_record(record_no) for record_no in range(6)]
INTACT_ARCHIVE = b"".join(RECORDS)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("slice_bytes", [7, 1 << 20])
def test_splits_records_regardless_of_payload(pack, slice_bytes):
    encoded = [
        pack(make_record(i, payload))
        for i, payload in enumerate([b"", INTACT_ARCHIVE, bytes(300_000)])
    ]
    records = list(split_records(split_into_chunks(b"".join(encoded), slice_bytes)))
    assert [(r.length, r.digest, r.sound, r.record_id) for r in records] == [
        (len(data), hashlib.sha256(data).digest(), True, f"<urn:{i:04}>")
        for i, data in enumerate(encoded)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_bit_flip_affects_only_the_containing_record(pack):
    first, second, third = (pack(data) for data in RECORDS[:3])
    before = list(split_records([first + second + third]))
    for position in range(len(second)):
        after = list(
            split_records(
                split_into_chunks(first + flip_bit(second, position) + third, 100)
            )
        )
        assert (after[0], after[-1]) == (before[0], before[2]) and before[
            1
        ] not in after
        assert sum(record.length for record in after) == len(first + second + third)


def test_audit_classifies_and_locates_each_fault_type(spark, tiny_limits):
    def replace_record(index, replacement):
        return b"".join(RECORDS[:index] + [replacement] + RECORDS[index + 1 :])

    replica_c_archives = {
        "fine": INTACT_ARCHIVE,
        "rotten": flip_bit(INTACT_ARCHIVE, 3 * RECORD_SIZE - 20),
        "rewritten": replace_record(4, make_record(4, bytes(200))),
        "short": INTACT_ARCHIVE[: 5 * RECORD_SIZE],
        "long": INTACT_ARCHIVE + make_record(9),
        "gap": replace_record(4, b""),
        "lost": None,
    }
    rows = [
        (replica, archive, content)
        for archive, replica_c_content in replica_c_archives.items()
        for replica, content in zip(
            "abc", [INTACT_ARCHIVE, INTACT_ARCHIVE, replica_c_content]
        )
    ]
    rows += [
        ("a", "pair", INTACT_ARCHIVE),
        ("b", "pair", replace_record(1, make_record(1, bytes(200)))),
    ]
    rows += [
        (replica, "born bad", flip_bit(INTACT_ARCHIVE, RECORD_SIZE - 20))
        for replica in "abc"
    ]
    report = audit(
        build_trees(create_df(spark, rows, ARCHIVES_SCHEMA), range_bytes=500, fan_out=2)
    ).collect()

    faults = [row for row in report if row.status != "intact"]
    assert {
        (r.archive, r.replica, r.status, r.offset, r.repair_from) for r in faults
    } == {
        ("rotten", "c", "corrupt", 2 * RECORD_SIZE, "b"),
        ("rewritten", "c", "altered", 4 * RECORD_SIZE, "b"),
        ("short", "c", "missing", 5 * RECORD_SIZE, "b"),
        ("long", "c", "unexpected", 6 * RECORD_SIZE, None),
        ("gap", "c", "missing", 4 * RECORD_SIZE, "b"),
        ("gap", "c", "moved", 4 * RECORD_SIZE, None),
        ("lost", "c", "absent", None, None),
        ("pair", "a", "disputed", RECORD_SIZE, None),
        ("pair", "b", "disputed", RECORD_SIZE, None),
        ("pair", "c", "absent", None, None),
        *(("born bad", replica, "corrupt", 0, None) for replica in "abc"),
    }
    assert {r.status: r.record_id for r in faults if r.archive == "gap"} == {
        "missing": "<urn:0004>",
        "moved": "<urn:0005>",
    }
    assert len({row.root for row in report if row.status == "intact"}) == 1
    assert len(report) - len(faults) == 3 + 6 * 2


def test_merkle_traversal_isolates_corrupt_leaf_in_files_on_disk(spark, tmp_path):
    members = [gzip.compress(make_record(record_no)) for record_no in range(2000)]
    content = b"".join(members)
    offset = sum(map(len, members[:1234]))
    for replica, data in {"a": content, "b b": flip_bit(content, offset + 50)}.items():
        (tmp_path / replica / "2024").mkdir(parents=True)
        (tmp_path / replica / "2024" / "crawl 1.warc.gz").write_bytes(data)

    files = read_replicas(spark, {name: str(tmp_path / name) for name in ("a", "b b")})
    trees = build_trees(files, range_bytes=2048, fan_out=8)
    assert len(trees.levels) == 4 and find_suspect_records(trees).count() <= 2 * 7
    faults = (
        audit(trees).filter("status != 'intact'").drop("root", "target_uri").collect()
    )
    length = len(members[1234])
    assert faults == [
        ("2024/crawl 1.warc.gz", "b b", "corrupt", offset, length, "<urn:1234>", "a")
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        ("a", "x", INTACT_ARCHIVE),
        ("a", "x", INTACT_ARCHIVE),
        ("b", "x", INTACT_ARCHIVE),
        ("a", "y", b"no archive"),
    ]
    rows += [(None, "x", INTACT_ARCHIVE), ("a", None, INTACT_ARCHIVE), ("b", "y", b"")]
    archives = create_df(spark, rows, ARCHIVES_SCHEMA).withColumns(
        {"start": F.lit(5), "digest": F.lit(1)}
    )
    report = audit(build_trees(archives)).select("archive", "replica", "status")
    assert sorted(report.collect()) == [
        *[("x", "a", "intact"), ("x", "b", "intact")],
        *[("y", "a", "corrupt"), ("y", "b", "absent")],
    ]
    assert (
        hash_records(archives, slice_bytes=64).collect()
        == hash_records(archives).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert audit(build_trees(create_df(spark, [], ARCHIVES_SCHEMA))).count() == 0
