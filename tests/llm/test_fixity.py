import gzip
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabletwin.llm.fixity import MerkleForest, audit_replica
from tabletwin.llm.tables import SCHEMAS
from tabletwin.llm.warc import (
    read_record_digests,
    build_response_records,
    write_archives,
)
from tabletwin.sources.tables import create_literal_table
from tests.llm.made_up import prose


def record(number: int, body: bytes | None = None) -> bytes:
    """Build a synthetic WARC record. Tests intentionally corrupt copies of these records."""
    body = prose(number, 300).encode() if body is None else body
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:test:{number}>\r\nContent-Length: {len(body)}"
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


RECORDS = [record(number) for number in range(200)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
ARCHIVE = b"".join(RECORDS)


def store(directory, archives: dict[str, bytes]) -> str:
    directory.mkdir()
    for name, content in archives.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def corrupt_archive_at(position: int) -> bytes:
    return ARCHIVE[:position] + b"\xff" + ARCHIVE[position + 1 :]


def test_written_pages_round_trip_using_content_length(spark, tmp_path):
    pages = [
        (1, "http://example.org/a", "<p>é😀</p>\r\n\r\n"),
        (1, "http://example.org/a", "<p>é😀</p>\r\n\r\n"),
        (None, None, None),
        (2, "http://example.org/b\r\nX: y", "x" * 1_000_000),
    ]
    pages_df = create_literal_table(spark, pages, SCHEMAS["pages"]).withColumn(
        "record", F.lit("clash")
    )
    write_archives(
        build_response_records(pages_df.coalesce(1), "2024-01-31T12:00:00Z"),
        f"{tmp_path}/out",
    )
    remaining = gzip.decompress((tmp_path / "out/00000.warc.gz").read_bytes())
    for _, _, html in pages:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\n") == 6
        assert remaining[:length].split(b"\r\n\r\n", 1)[1].decode() == (html or "")
        remaining = remaining[length:].removeprefix(b"\r\n\r\n")
    assert remaining == b""


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [*RECORDS[:3], record(900, b"x" * 2**24), RECORDS[3]]
    texts = [None, *(content.removesuffix(b"\r\n\r\n").decode() for content in records)]
    write_archives(
        create_literal_table(spark, zip(texts), "record string").coalesce(1),
        f"{tmp_path}/out",
    )
    remaining = (tmp_path / "out/00000.warc.gz").read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records
    actual = read_record_digests(spark, f"{tmp_path}/out").orderBy("offset").collect()
    assert [row.sha256 for row in actual] == [
        sha256(content).hexdigest() for content in records
    ]


def test_records_are_located_across_splits_and_gzip_members(spark, tmp_path):
    archives = {
        "a/plain.warc": ARCHIVE,
        "packed.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", OFFSETS[20] - 2)
    digests_df = read_record_digests(
        session, store(tmp_path / "a copy", archives | {"notes": b"x"})
    )
    expected = [
        (
            name,
            OFFSETS[number],
            len(content),
            f"<urn:test:{number}>",
            sha256(content).hexdigest(),
        )
        for name in archives
        for number, content in enumerate(RECORDS)
    ]
    assert sorted(map(tuple, digests_df.collect())) == expected


def test_digest_of_record_with_trailing_blank_line_is_independent_of_position(
    spark, tmp_path
):
    request = record(0, b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n")
    records = [request, record(1, b""), request, request]
    digests_df = read_record_digests(
        spark, store(tmp_path / "copy", {"a.warc": b"".join(records)})
    )
    digests = [row.sha256 for row in digests_df.orderBy("offset").collect()]
    assert digests == [sha256(content).hexdigest() for content in records]


def test_nested_records_are_treated_as_part_of_enclosing_record(spark, tmp_path):
    def build_records(nested_body: bytes) -> list[bytes]:
        return [
            record(900, b"see\r\n\r\nWARC/1.1"),
            record(901, record(902, nested_body)),
            RECORDS[0],
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    primary, replica = (
        store(tmp_path / name, {"a.warc": b"".join(build_records(nested_body))})
        for name, nested_body in (
            ("primary", ARCHIVE),
            ("replica", corrupt_archive_at(OFFSETS[150] + 100)),
        )
    )
    lengths = list(map(len, build_records(ARCHIVE)))
    records_df = read_record_digests(session, primary).select(
        "offset", "length", "record_id"
    )
    ids = (f"<urn:test:{number}>" for number in (900, 901, 0))
    assert sorted(records_df.collect()) == list(
        zip(accumulate(lengths, initial=0), lengths, ids)
    )
    (finding,) = audit_replica(session, primary, replica).collect()
    assert finding[1:5] == ("altered", "<urn:test:901>", 1, lengths[0])


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    compressed = gzip.compress(ARCHIVE)
    replica = {
        "intact.warc": ARCHIVE,
        "flipped.warc": corrupt_archive_at(OFFSETS[70] + 100),
        "cut.warc": ARCHIVE[: OFFSETS[199] - 10],
        "lost.warc": b"".join(RECORDS[:50] + RECORDS[51:]),
        "doubled.warc": ARCHIVE + RECORDS[-1],
        "empty.warc": b"",
        "broken.warc.gz": compressed[: len(compressed) // 2],
    }
    primary = dict.fromkeys(replica, ARCHIVE) | {
        "empty.warc": b"",
        "broken.warc.gz": compressed,
    }
    primary["gone.warc"] = b"no header at all"
    directories = store(tmp_path / "primary", primary), store(
        tmp_path / "replica", replica
    )
    findings = audit_replica(spark, *directories).collect()
    actual = {
        (*row[:5], row.replica_offset)
        for row in findings
        if row.archive.endswith(".warc")
    }
    assert actual == {
        ("flipped.warc", "altered", "<urn:test:70>", 1, OFFSETS[70], OFFSETS[70]),
        ("cut.warc", "altered", "<urn:test:198>", 1, OFFSETS[198], OFFSETS[198]),
        ("cut.warc", "missing", "<urn:test:199>", 1, OFFSETS[199], None),
        ("lost.warc", "missing", "<urn:test:50>", 1, OFFSETS[50], None),
        ("lost.warc", "moved", "<urn:test:51>", 149, OFFSETS[51], OFFSETS[50]),
        ("doubled.warc", "extra", "<urn:test:199>", 1, None, OFFSETS[200]),
        ("gone.warc", "missing", None, 1, 0, None),
    }
    unreadable_ids = {
        row.record_id for row in findings if row.archive == "broken.warc.gz"
    }
    assert "<urn:test:199>" in unreadable_ids and "<urn:test:0>" not in unreadable_ids


def invert_byte(content: bytes, position: int) -> bytes:
    corrupted = bytearray(content)
    corrupted[position] ^= 0xFF
    return bytes(corrupted)


def test_reading_resumes_after_corrupt_gzip_member(spark, tmp_path):
    members = [gzip.compress(content, mtime=0) for content in RECORDS]
    # These gzip members are synthetic and intentionally corrupted.
    corrupt_members = {
        "magic.warc.gz": invert_byte(members[50], 0),
        "data.warc.gz": invert_byte(members[50], -40),
        "checksum.warc.gz": invert_byte(members[50], -6),
        "short.warc.gz": members[50][:-200],
        "false-starts.warc.gz": b"\x1f\x8b\x08\r\n" * 10_000,
    }
    archives = {
        name: b"".join([*members[:50], member, *members[51:]])
        for name, member in corrupt_members.items()
    }
    actual = (
        read_record_digests(spark, store(tmp_path / "copy", archives))
        .sort("offset")
        .collect()
    )
    for name, member in corrupt_members.items():
        chunks = [*RECORDS[:50], member, *RECORDS[51:]]
        offsets = accumulate(map(len, chunks), initial=0)
        expected = [
            (offset, len(chunk), sha256(chunk).hexdigest())
            for offset, chunk in zip(offsets, chunks)
        ]
        assert [
            (*row[1:3], row.sha256) for row in actual if row.archive == name
        ] == expected


def test_audit_detects_differences_after_member_corrupted_in_both_copies(
    spark, tmp_path
):
    # These gzip members are synthetic and intentionally corrupted.
    members = [gzip.compress(content, mtime=0) for content in RECORDS]
    members[0] = invert_byte(members[0], 30)
    primary = store(tmp_path / "primary", {"a.warc.gz": b"".join(members)})
    members[150] = gzip.compress(invert_byte(RECORDS[150], 100))
    replica = store(tmp_path / "replica", {"a.warc.gz": b"".join(members) + b"junk\n"})
    altered, extra = audit_replica(spark, primary, replica).sort("finding").collect()
    assert altered[1:4] == ("altered", "<urn:test:150>", 1)
    assert (extra.finding, extra.record_id, extra.replica_length) == ("extra", None, 5)


@pytest.mark.parametrize("compress", [True, False])
def test_corrupt_byte_in_written_archive_affects_only_one_record(
    spark, tmp_path, compress
):
    texts = [content.removesuffix(b"\r\n\r\n").decode() for content in RECORDS]
    output_dir = f"{tmp_path}/out"
    write_archives(
        create_literal_table(spark, zip(texts), "record string").coalesce(1),
        output_dir,
        compress,
    )
    forest = MerkleForest.build(read_record_digests(spark, output_dir))
    (archive,) = tmp_path.glob("out/00000.*")
    # Intentionally corrupt the first synthetic record.
    archive.write_bytes(invert_byte(archive.read_bytes(), 300))
    findings = forest.audit(output_dir).filter("finding != 'moved'").collect()
    assert [row[1:4] for row in findings] == [("altered", "<urn:test:0>", 1)]


def test_diff_skips_subtrees_with_matching_hashes(spark, tmp_path):
    primary, replica = (
        MerkleForest.build(
            read_record_digests(spark, store(tmp_path / name, {"a.warc": content}))
        )
        for name, content in (
            ("primary", ARCHIVE),
            ("replica", corrupt_archive_at(100)),
        )
    )
    assert primary.roots.collect() != replica.roots.collect()
    corrupt_leaves_df = replica.levels[0].withColumn("node_hash", F.lit("wrong"))
    tampered = MerkleForest(
        (corrupt_leaves_df, *replica.levels[1:]), replica.range_bytes
    )
    visited_offsets = {
        row.offset for row in primary.differing_records(tampered).collect()
    }
    assert visited_offsets == {
        offset for offset in OFFSETS if offset < replica.range_bytes[0]
    }


def test_audit_of_empty_directories_has_no_findings(spark, tmp_path):
    directories = store(tmp_path / "primary", {}), store(tmp_path / "replica", {})
    assert audit_replica(spark, *directories).collect() == []


def test_saved_forest_detects_later_corruption_without_replica(spark, tmp_path):
    archive_dir = store(tmp_path / "archives", {"a.warc": ARCHIVE})
    forest_dir = f"{tmp_path}/trees"
    with pytest.raises(FileNotFoundError):
        MerkleForest.load(spark, forest_dir)
    forest = MerkleForest.build(read_record_digests(spark, archive_dir), (2**14, 2**62))
    forest.save(forest_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        forest.save(forest_dir)

    (tmp_path / "archives/a.warc").write_bytes(corrupt_archive_at(OFFSETS[70] + 500))
    (finding,) = MerkleForest.load(spark, forest_dir).audit(archive_dir).collect()
    assert (finding.finding, finding.record_id) == ("altered", "<urn:test:70>")
    assert finding.primary_offset == finding.replica_offset == OFFSETS[70]
