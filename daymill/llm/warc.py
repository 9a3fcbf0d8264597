"""Write WARC files and scan their records in parallel. Scans support per-record gzip and uncompressed files."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.filesystem import qualify_path, relative_source_path
from daymill.llm.batches import MIB
from daymill.llm.files import create_output_folder, open_file, published
from daymill.plans.sizing import task_count

SPLIT_BYTES = 16 * MIB

_SPLITS_PER_TASK = 1, 16
_READ_BYTES = 8192
_MAX_HEADER_BYTES = MIB
# Gzip header: magic number, deflate method, flags, 4-byte mtime, compression level and operating system.
_MEMBER_START = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x13\xff]", re.DOTALL
)
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MAX_START_BYTES = 11
_DOUBLE_CRLF = b"\r\n\r\n"
_BLOCK_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_HEADER_FIELD = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def _build_resource_record(
    page_id: int | None, url: bytes | None, html: bytes | None, captured_at: datetime
) -> bytes:
    block, target_uri = html or b"", quote(
        url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="
    )
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _DOUBLE_CRLF


def write_warc(pages: DataFrame, folder: str, captured_at: datetime) -> int:
    """Write ``page_id``, ``url`` and ``html`` to a new folder, one file per partition, and return the record count.

    Each row becomes one ``resource`` record dated ``captured_at`` (UTC); duplicate rows produce identical records.
    Null HTML is written as empty, a missing URL as ``about:blank``, and invalid URL characters are percent-encoded.
    """
    folder = create_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, record_count = next(batches, None), 0
        if batch is None:
            return
        with published(
            f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as stream:
            while batch is not None:
                for page in zip(*batch.columns, strict=True):
                    record = _build_resource_record(
                        *(value.as_py() for value in page), captured_at
                    )
                    stream.write(gzip.compress(record, compresslevel=6, mtime=0))
                batch, record_count = next(batches, None), record_count + len(batch)
        yield pa.record_batch({"records": [record_count]})

    df = pages.select(
        "page_id",
        *(F.col(name).cast("string").cast("binary") for name in ("url", "html")),
    )
    return (
        df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value.rstrip()
        for name, value in _HEADER_FIELD.findall(header.decode(errors="replace"))
    }


def _compute_digest(
    file: BinaryIO, start: int, end: int, algorithm: str = "sha256"
) -> bytes:
    file.seek(start)
    hasher = hashlib.new(algorithm)
    remaining = end - start
    while data := file.read(min(MIB, remaining)):
        hasher.update(data)
        remaining -= len(data)
    return hasher.digest()


def _matches_digest(text: str, digest: bytes) -> bool:
    """Check whether ``text`` matches ``digest`` in any encoding that crawlers use: base32, hex or base64."""
    candidates = (
        encode(digest).decode()
        for encode in (base64.b32encode, base64.b16encode, base64.b64encode)
    )
    return text.rstrip("=").lower() in (
        candidate.rstrip("=").lower() for candidate in candidates
    )


def _check_gzip_member(file: BinaryIO, start: int) -> tuple[int | None, bytes]:
    """Return the end offset and WARC header of the gzip member at ``start``.

    The end offset is None unless the member is complete and passes its checksum.
    """
    file.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    while not decompressor.eof and (data := file.read(_READ_BYTES)):
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error:
            break
        if len(head) < _MAX_HEADER_BYTES and _DOUBLE_CRLF not in head:
            head += decompressed
    if not decompressor.eof:
        return None, b""
    return file.tell() - len(decompressor.unused_data), head.partition(_DOUBLE_CRLF)[0]


def _check_plain_record(file: BinaryIO, start: int) -> tuple[int | None, bytes]:
    """Return the end offset and WARC header of the uncompressed record at ``start``.

    The end offset is None unless the content block matches the length and any supported digest in the header.
    """
    file.seek(start)
    head = file.read(_READ_BYTES)
    if not _VERSION_LINE.match(head):
        return None, b""
    while (
        len(head) < _MAX_HEADER_BYTES
        and _DOUBLE_CRLF not in head
        and (data := file.read(_READ_BYTES))
    ):
        head += data
    header, blank_line, _ = head.partition(_DOUBLE_CRLF)
    fields = _parse_header_fields(header)
    if not blank_line or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None, b""
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    block_start = start + len(header) + len(blank_line)
    can_verify = algorithm in _BLOCK_DIGESTS
    digest = _compute_digest(
        file,
        block_start,
        block_start + int(fields["content-length"]),
        algorithm if can_verify else "sha256",
    )
    if file.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF or (
        can_verify and not _matches_digest(expected_digest, digest)
    ):
        return None, b""
    return file.tell(), header


class _RecordFormat(NamedTuple):
    """A record storage format: a pattern matching the start of a record, and a function that validates one."""

    opening: re.Pattern[bytes]
    check: Callable[[BinaryIO, int], tuple[int | None, bytes]]

    def next_opening(self, file: BinaryIO, position: int, limit: int) -> int:
        """Return the offset of the first candidate record at or after ``position``, or ``limit`` if there is none."""
        while position < limit:
            file.seek(position)
            if match := self.opening.search(file.read(_READ_BYTES + _MAX_START_BYTES)):
                return min(position + match.start(), limit)
            position += _READ_BYTES
        return limit

    def next_intact(self, file: BinaryIO, position: int, limit: int) -> int:
        """Return the offset of the first valid record at or after ``position``, or ``limit`` if there is none."""
        position = self.next_opening(file, position, limit)
        while position < limit and not self.check(file, position)[1].startswith(
            b"WARC/"
        ):
            position = self.next_opening(file, position + 1, limit)
        return position


_GZIPPED = _RecordFormat(_MEMBER_START, _check_gzip_member)
_PLAIN = _RecordFormat(_VERSION_LINE, _check_plain_record)


def _read_split_records(
    file: BinaryIO, record_format: _RecordFormat, size: int, start: int, stop: int
) -> Iterator[dict]:
    """Yield the records and corrupt ranges from this split's first valid record up to that of a later split.

    Payload bytes can look like the start of a record, so only a valid record can serve as a split boundary.
    """
    position = record_format.next_intact(file, start, stop) if start else 0
    if position == stop:
        return
    while position < size:
        end, header = record_format.check(file, position)
        is_intact = header.startswith(b"WARC/")
        fields = _parse_header_fields(header)
        if is_intact and position >= stop:
            return
        end = end or record_format.next_opening(file, position + 1, size)
        yield {
            "offset": position,
            "length": end - position,
            "digest": _compute_digest(file, position, end),
            "intact": is_intact,
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }
        position = end


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative path (``file``) and ``size`` of every ``*.warc`` and ``*.warc.gz`` under ``folder``.

    Skips empty files and paths that Spark treats as hidden (those starting with ``_`` or ``.``).
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        relative_source_path(spark, folder).alias("file"), F.col("length").alias("size")
    )


def scan_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per record under ``folder``. Large files are split across tasks, and records are streamed.

    The columns are ``file``, ``offset``, ``length``, the SHA-256 ``digest`` of the stored bytes, ``intact``,
    ``record_id`` and ``target_uri``. Corrupt data does not fail the scan: the bytes up to the next record become a
    row with ``intact`` false and no id or URI, so every byte of every file is covered. Rows overlap only if a
    split starts inside a payload that is itself a WARC file, in which case the nested records are listed too.
    """
    folder = qualify_path(spark, folder)
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits = list_warc_files(spark, folder).withColumn("start", split_offsets)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, start in zip(*batch.to_pydict().values(), strict=True):
                record_format = _GZIPPED if name.endswith(".gz") else _PLAIN
                with io.BufferedReader(open_file(f"{folder}/{name}"), 4 * MIB) as file:
                    records = _read_split_records(
                        file, record_format, size, start, min(start + split_bytes, size)
                    )
                    yield pa.RecordBatch.from_pylist(
                        [{"file": name, **record} for record in records], _RECORD_SCHEMA
                    )

    n_tasks = task_count(spark, splits.count(), *_SPLITS_PER_TASK)
    return splits.repartition(n_tasks).mapInArrow(
        scan_splits, from_arrow_schema(_RECORD_SCHEMA)
    )
