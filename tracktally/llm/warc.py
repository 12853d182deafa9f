"""Split WARC files into records and hash each record's raw stored bytes.

Files may be uncompressed or gzipped per record. After corrupt data, the reader resynchronises at
the next record, so every byte of a file belongs to exactly one hashed segment.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tracktally.storage.folders import Folder

RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, digest binary, sound boolean, "
    "record_id string, target_uri string"
)
SLICE_BYTES = 1 << 22

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)*+)\r\n")
_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_MAX_HEADER_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 14
_RECORDS_PER_BATCH = 10_000


class WarcRecord(NamedTuple):
    """Metadata for a record. `sound` is true if its length, checksum and block digest are valid."""

    offset: int
    length: int
    digest: bytes
    sound: bool
    record_id: str | None
    target_uri: str | None


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each replica's WARC files as `replica`, `archive` (relative path) and `content`."""

    def read_replica(replica: str, folder: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        root = Folder(spark, folder).absolute_path().rstrip("/") + "/"
        archive = F.substr("path", F.instr("path", root) + len(root)).alias("archive")
        files = reader.format("binaryFile").load(str(folder))
        return files.select(F.lit(replica).alias("replica"), archive, "content")

    return reduce(DataFrame.union, (read_replica(*entry) for entry in folders.items()))


def hash_records(archives: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return one `RECORD_SCHEMA` row per record or corrupt segment in each archive.

    Files are streamed to Python in slices of `slice_bytes`.
    """
    schema = to_arrow_schema(DataType.fromDDL(RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, replica, archive), slices in groupby(
            _iter_file_slices(batches), itemgetter(0, 1, 2)
        ):
            for record in split_records(data for *_, data in slices):
                yield replica, archive, *record

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_records(batches), _RECORDS_PER_BATCH):
            yield pa.record_batch([list(values) for values in zip(*rows)], schema)

    starts = F.sequence(F.lit(1), F.length("content"), F.lit(slice_bytes))
    files = (
        archives.select("replica", "archive", "content")
        .dropna()
        .filter("length(content) > 0")
    )
    slices = files.withColumn("start", F.explode(starts)).select(
        F.col("replica").cast("string"),
        F.col("archive").cast("string"),
        "start",
        F.substring("content", F.col("start"), slice_bytes),
    )
    return slices.mapInArrow(scan_partition, RECORD_SCHEMA)


def split_records(slices: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Yield the records and corrupt segments of one file, given its consecutive byte slices."""
    unread, offset = _ReadBuffer(slices), 0
    while unread.holds(1):
        unread.holds(_MAX_HEADER_BYTES)
        read_record = (
            _read_compressed if unread.data.startswith(_GZIP_MAGIC) else _read_plain
        )
        length, is_valid, fields = read_record(unread)
        length = length or _find_next_record_start(unread)
        digest = hashlib.sha256(unread.data[:length]).digest()
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        yield WarcRecord(offset, length, digest, is_valid, *identifiers)
        del unread.data[:length]
        offset += length


class _ReadBuffer:
    """A lazily filled buffer of a file's bytes, starting at the current record."""

    def __init__(self, slices: Iterable[bytes]):
        self.data = bytearray()
        self._slices = iter(slices)

    def holds(self, n_bytes: int) -> bool:
        while (
            len(self.data) < n_bytes
            and (next_slice := next(self._slices, None)) is not None
        ):
            self.data += next_slice
        return len(self.data) >= n_bytes


def _iter_file_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, str, bytes]]:
    file_no = 0
    for batch in batches:
        for row in zip(*batch.columns):
            replica, archive, start, data = (value.as_py() for value in row)
            file_no += start == 1
            yield file_no, replica, archive, data


def _read_plain(unread: _ReadBuffer) -> tuple[int | None, bool, dict[str, str]]:
    """Return a record's length (None if its framing is invalid), validity and header fields."""
    if not (header := _HEADER_PATTERN.match(unread.data, 0, _MAX_HEADER_BYTES)):
        return None, False, {}
    start = header.end()
    lines = header[1].decode(errors="replace")
    fields = {name.lower(): value for name, value in _FIELD_PATTERN.findall(lines)}
    if not re.fullmatch("[0-9]{1,12}", fields.get("content-length", "")):
        return None, False, fields
    end = start + int(fields["content-length"])
    if not unread.holds(end + len(_BLANK_LINE)) or not unread.data.startswith(
        _BLANK_LINE, end
    ):
        return None, False, fields
    is_valid = _digest_matches(
        fields.get("warc-block-digest", ""), unread.data[start:end]
    )
    return end + len(_BLANK_LINE), is_valid, fields


def _read_compressed(unread: _ReadBuffer) -> tuple[int | None, bool, dict[str, str]]:
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = _ReadBuffer([])
    bytes_read = 0
    while not decompressor.eof and unread.holds(bytes_read + 1):
        chunk = unread.data[bytes_read : bytes_read + _INFLATE_BYTES]
        try:
            decompressed.data += decompressor.decompress(chunk)
        except zlib.error:
            break
        bytes_read += len(chunk)
    _, is_valid, fields = _read_plain(decompressed)
    if not decompressor.eof:
        return None, False, fields
    return bytes_read - len(decompressor.unused_data), is_valid, fields


def _digest_matches(declared_digest: str, block: bytes) -> bool:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _find_next_record_start(unread: _ReadBuffer) -> int:
    search_start = 1
    while not (match := _RECORD_START_PATTERN.search(unread.data, search_start)):
        search_start = max(1, len(unread.data) - len("WARC/1.1\r\n"))
        if not unread.holds(len(unread.data) + 1):
            return len(unread.data)
    return match.start()
