"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import shutil
from datetime import datetime

import pytest

from daymill.llm.fixity import audit_replica, build_tree, compare_trees, root_digest
from daymill.llm.warc import scan_records, write_warc
from daymill.plans.inspection import scan_details
from tests.llm.corpus import make_dataframe, generate_text

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "https://example.org/é x\r\nWARC-Type: forged", ""),
    *[(2, "https://example.org/twice", "a\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    (3, "https://example.org/long", generate_text(60_000, seed=0)),
]
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(500, page_id))
        for page_id in range(10, 310)
    ),
    *EDGE_CASE_PAGES,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    assert write_warc(
        make_dataframe(spark, PAGES, "pages").repartition(4),
        str(archive_dir),
        CAPTURED_AT,
    ) == len(PAGES)
    return archive_dir


@pytest.fixture(scope="module")
def records(spark, archive):
    return sorted(scan_records(spark, str(archive)).collect())


@pytest.fixture(scope="module")
def tree(spark, archive, tmp_path_factory):
    tree_dir = str(tmp_path_factory.mktemp("tree"))
    build_tree(spark, str(archive), tree_dir)
    return tree_dir


def test_pages_round_trip_through_warc_records(archive, records):
    payloads = []
    for record in records:
        compressed = (archive / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert record.intact and record.digest == hashlib.sha256(compressed).digest()
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            "resource",
            "2024-05-06T07:08:09Z",
        )
        assert (fields["WARC-Target-URI"], int(fields["Content-Length"])) == (
            record.target_uri,
            len(body) - 4,
        )
        payloads.append(body[:-4].decode())
    assert sorted(payloads) == sorted(html or "" for _, _, html in PAGES)


def test_identical_replica_is_verified_by_root_digest_only(
    spark, archive, tree, tmp_path
):
    replica_dir = shutil.copytree(archive, tmp_path / "replica")
    assert build_tree(spark, str(replica_dir), str(tmp_path / "tree")) == root_digest(
        spark, tree
    )
    findings_df = compare_trees(spark, tree, str(tmp_path / "tree"))
    assert findings_df.count() == 0 and scan_details(findings_df, "Location") == []


def test_audit_reports_changed_missing_and_unexpected_records(
    spark, archive, records, tree, tmp_path
):
    replica_dir = tmp_path / "replica"
    file_names = sorted({record.file for record in records})
    corrupted, truncated, missing, intact = (
        [record for record in records if record.file == name] for name in file_names
    )
    contents = {
        name: bytearray((archive / name).read_bytes())
        for name in file_names
        if name != missing[0].file
    }
    bit_flips = {
        corrupted[0]: 0,
        corrupted[20]: 1,
        corrupted[21]: 300,
        corrupted[50]: 5,
        corrupted[-1]: corrupted[-1].length - 1,
    }
    for record, byte_index in bit_flips.items():
        contents[record.file][record.offset + byte_index] ^= 1
    del contents[truncated[0].file][truncated[-2].offset + 50 :]
    contents["more/extra.warc.gz"] = contents[intact[0].file][: intact[0].length]
    (replica_dir / "more").mkdir(parents=True)
    for name, content in contents.items():
        (replica_dir / name).write_bytes(content)

    build_tree(spark, str(replica_dir), str(tmp_path / "tree"))
    findings = compare_trees(spark, tree, str(tmp_path / "tree")).collect()
    # Byte 5 of a gzip member is part of its timestamp, which no gzip checksum covers.
    expected = [
        *(
            (record.file, record.offset, "changed", record.record_id, byte_index == 5)
            for record, byte_index in bit_flips.items()
        ),
        (
            truncated[-2].file,
            truncated[-2].offset,
            "changed",
            truncated[-2].record_id,
            False,
        ),
        *(
            (record.file, record.offset, "missing", record.record_id, None)
            for record in [truncated[-1], *missing]
        ),
        ("more/extra.warc.gz", 0, "unexpected", intact[0].record_id, True),
    ]
    actual = [
        (row.file, row.offset, row.finding, row.record_id, row.replica_intact)
        for row in findings
    ]
    assert sorted(actual) == sorted(expected)
    unsplit_scan, split_scan = (
        sorted(scan_records(spark, str(replica_dir), size).collect())
        for size in (10**9, corrupted[20].offset)
    )
    assert (
        unsplit_scan
        == split_scan
        == sorted(scan_records(spark, str(replica_dir), 700).collect())
    )
    assert sum(record.length for record in unsplit_scan) == sum(
        map(len, contents.values())
    )


def test_audit_locates_corruption_in_uncompressed_files(
    spark, archive, records, tmp_path
):
    file_name = records[0].file
    file_records = [record for record in records if record.file == file_name]
    compressed = (archive / file_name).read_bytes()
    uncompressed = [
        gzip.decompress(compressed[record.offset :][: record.length])
        for record in file_records
    ]
    corrupted = list(uncompressed)
    bad_block_idx, bad_length_idx, bad_date_idx = [
        i for i, record in enumerate(uncompressed) if len(record) > 1000
    ][3:18:5]
    corrupted[bad_block_idx] = (
        uncompressed[bad_block_idx][:-9] + b"#" + uncompressed[bad_block_idx][-8:]
    )
    corrupted[bad_length_idx] = uncompressed[bad_length_idx].replace(
        b"Content-Length: ", b"Content-Length:9", 1
    )
    corrupted[bad_date_idx] = uncompressed[bad_date_idx].replace(
        b"WARC-Date: 2024", b"WARC-Date: 2025", 1
    )
    for side, content in (("primary", uncompressed), ("replica", corrupted)):
        (tmp_path / side).mkdir()
        (tmp_path / side / "pages.warc").write_bytes(b"".join(content))

    findings = (
        audit_replica(spark, str(tmp_path / "primary"), str(tmp_path / "replica"))
        .orderBy("offset")
        .collect()
    )
    # The block digest does not cover the header, so only comparing with the primary detects the changed date.
    expected = [
        (file_records[i].record_id, True, i == bad_date_idx)
        for i in (bad_block_idx, bad_length_idx, bad_date_idx)
    ]
    assert [
        (row.record_id, row.primary_intact, row.replica_intact) for row in findings
    ] == expected
    split_scan = sorted(scan_records(spark, str(tmp_path / "replica"), 700).collect())
    assert [record.length for record in split_scan] == list(map(len, corrupted))


@pytest.mark.parametrize("name", ["pages.warc", "pages.warc.gz"])
def test_scan_ignores_record_markers_inside_payloads(spark, tmp_path, name):
    block = (
        gzip.compress(b"a compressed response")
        + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\nno"
    ) * 20
    sha1 = hashlib.sha1(block).digest()
    digests = [
        f"sha1:{base64.b32encode(sha1).decode()}",
        f"SHA1:{sha1.hex()}",
        "unheard-of:1",
    ]
    headers = [
        f"WARC/1.0\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
        for digest in digests
    ]
    raw_records = [header.encode() + block + b"\r\n\r\n" for header in headers]
    if name.endswith(".gz"):
        raw_records = [gzip.compress(record, compresslevel=0) for record in raw_records]
    (tmp_path / name).write_bytes(b"".join(raw_records))
    actual = sorted(scan_records(spark, str(tmp_path), 100).collect())
    assert [(row.length, row.intact) for row in actual] == [
        (len(record), True) for record in raw_records
    ]


def test_audit_of_empty_archives_has_no_findings(spark, tmp_path):
    archive_dirs = str(tmp_path / "a"), str(tmp_path / "b")
    assert [
        write_warc(make_dataframe(spark, [], "pages"), path, CAPTURED_AT)
        for path in archive_dirs
    ] == [0, 0]
    assert audit_replica(spark, *archive_dirs).count() == 0
