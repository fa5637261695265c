"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import random
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chronomart.llm.fixity import audit, build_merkle_trees
from chronomart.llm.warc import (
    build_response_record,
    scan_archives,
    scan_segments,
    write_archives,
)
from chronomart.operators.frames import from_records
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns
from tests.support import to_sorted_tuples

CRAWLED_AT = datetime(2024, 4, 1)
PAGES_DDL = "page_id long, url string, html string"


def make_archive_record(page_id, html):
    """Build a WARC record at gzip level 0, so its length depends only on the length of `html`."""
    return gzip.compress(
        build_response_record(
            page_id, f"http://a.example/{page_id:03}", html, CRAWLED_AT
        ),
        0,
        mtime=0,
    )


def write_archive_folder(path, **archives):
    path.mkdir()
    for name, members in archives.items():
        (path / f"{name}.warc.gz").write_bytes(b"".join(members))
    return str(path)


@pytest.fixture(scope="module")
def members():
    generator = TextGenerator(1)
    return [
        make_archive_record(page_id, generator.text(2000)[:9000])
        for page_id in range(300)
    ]


def test_edge_case_pages_are_written_as_complete_records(spark, tmp_path):
    rows = [
        {"page_id": None, "url": html and "http://a.example/é \r\n", "html": html}
        for html in EDGE_CASE_TEXTS
    ]
    pages = with_conflicting_columns(
        from_records(spark, rows * 2, PAGES_DDL), "records"
    ).repartition(3)
    archive_dir = tmp_path / "odd name 100%"
    assert write_archives(pages, str(archive_dir), CRAWLED_AT) == 2 * len(rows)
    bodies = []
    for record in scan_archives(spark, str(archive_dir)).collect():
        compressed = (archive_dir / record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        header, block = gzip.decompress(compressed).split(b"\r\n\r\n", 1)
        assert record.readable and record.url in (
            "",
            "http://a.example/%C3%A9%20%0D%0A",
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        bodies.append(block[:-4].split(b"\r\n\r\n", 1)[1].decode())
    assert sorted(bodies) == sorted(html or "" for html in EDGE_CASE_TEXTS * 2)

    replica_dir = shutil.copytree(archive_dir, tmp_path / "copy")
    findings = audit(
        build_merkle_trees(spark, str(archive_dir)),
        build_merkle_trees(spark, str(replica_dir)),
    )
    assert set(to_sorted_tuples(findings, "status")) == {("intact",)}
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir), CRAWLED_AT)


def test_corrupted_byte_affects_only_its_own_record(members):
    rng = random.Random(2)
    archive_bytes = b"".join(
        gzip.compress(gzip.decompress(member)) for member in members[:6]
    )
    original_segments = list(scan_segments(io.BytesIO(archive_bytes)))
    for position in [
        *range(12),
        len(archive_bytes) - 1,
        *rng.sample(range(len(archive_bytes)), 200),
    ]:
        corrupted = bytearray(archive_bytes)
        corrupted[position] ^= 0x55
        segments = list(scan_segments(io.BytesIO(corrupted)))
        assert [segment[:2] for segment in segments] == [
            segment[:2] for segment in original_segments
        ]
        [(offset, length, *_)] = set(segments) - set(original_segments)
        assert offset <= position < offset + length


def test_audit_locates_each_fault_type(spark, tmp_path, members):
    record_size = len(members[0])
    records = members[:3]
    corrupted = members[250][:5000] + b"?" + members[250][5001:]
    large_archive = [
        *members[:7],
        make_archive_record(7, "x" * 9000),
        *members[8:250],
        corrupted,
        *members[251:],
    ]
    original = write_archive_folder(
        tmp_path / "original",
        same=members,
        large=members,
        cut=records,
        gap=records,
        twice=records,
        lost=records[:1],
    )
    small_archives = {
        "cut": [records[0], records[1][:99]],
        "gap": records[::2],
        "twice": records + records[:1],
        "new": [b"?"],
    }
    replica = write_archive_folder(
        tmp_path / "replica", same=members, large=large_archive, **small_archives
    )
    findings = audit(
        build_merkle_trees(spark, original), build_merkle_trees(spark, replica)
    )
    assert to_sorted_tuples(
        findings, "archive", "offset", "status", "replica_offset"
    ) == [
        ("cut.warc.gz", record_size, "unreadable", record_size),
        ("cut.warc.gz", 2 * record_size, "missing", None),
        ("gap.warc.gz", record_size, "missing", None),
        ("gap.warc.gz", 2 * record_size, "moved", record_size),
        ("large.warc.gz", 7 * record_size, "altered", 7 * record_size),
        ("large.warc.gz", 250 * record_size, "unreadable", 250 * record_size),
        ("lost.warc.gz", 0, "missing", None),
        ("new.warc.gz", 0, "unexpected", 0),
        ("same.warc.gz", None, "intact", None),
        ("twice.warc.gz", 3 * record_size, "unexpected", 3 * record_size),
    ]
    assert to_sorted_tuples(findings.filter("root = replica_root"), "archive") == [
        ("same.warc.gz",)
    ]
    assert to_sorted_tuples(findings.filter("status = 'altered'"), "url") == [
        ("http://a.example/007",)
    ]


def test_audit_skips_subtrees_with_matching_digests(spark, tmp_path, members):
    original = build_merkle_trees(
        spark, write_archive_folder(tmp_path / "original", one=members)
    )
    replica = build_merkle_trees(
        spark,
        write_archive_folder(
            tmp_path / "replica", one=[make_archive_record(0, "x" * 9000), *members[1:]]
        ),
    )
    is_leaf_after_first_range = (F.col("level") == 0) & (F.col("offset") > 100_000)
    assert to_sorted_tuples(
        audit(original, replica.filter(~is_leaf_after_first_range)), "offset", "status"
    ) == [(0, "altered")]


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    assert (
        write_archives(
            from_records(spark, [], PAGES_DDL), str(tmp_path / "none"), CRAWLED_AT
        )
        == 0
    )
    trees = build_merkle_trees(spark, str(tmp_path / "none"))
    assert audit(trees, trees).isEmpty()
