import gzip
import io
import tracemalloc
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from claimlake.llm.queries import archived_pages
from claimlake.llm.warc import index_captures, read_archives, write_archives
from claimlake.llm.warc_records import encode_record, read_record
from tests.llm.corpus import make_df, generate_prose, with_conflicting_columns
from tests.results import DEFINITIONS, assert_matches_sql, sort_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block, record_type="resource"):
    return encode_record({"WARC-Type": record_type}, block, compressed=False)


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compressed):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    responses = [
        (1, "http://a.example/\r\nContent-Length: 0", html_100_bytes),
        (1, "http://a.example/", html_100_bytes),
        (2, None, html_99_bytes),
        (3, "", html_99_bytes),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", make_warc_record(b"quoted", "response").decode()),
        (7, "u", generate_prose(7, 100_000)),
        (None, "u", "no id"),
    ]
    revisits = [(10, "u", html_100_bytes), (None, "u", html_100_bytes)]
    archive_dir = str(tmp_path / "two words")
    write_archives(
        with_conflicting_columns(
            make_df(spark, revisits + responses, PAGE_SCHEMA), "digest", "size"
        ),
        archive_dir,
        compressed,
    )
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for pages, record_type, refers_to in (
            (responses, "response", None),
            (revisits, "revisit", 1),
        )
        for page_id, _, html in pages
    ]
    columns = (
        "int(page_id)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "int(refers_to)",
    )
    assert rows(
        index_captures(read_archives(spark, archive_dir)), *columns
    ) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, [], PAGE_SCHEMA), archive_dir)


def test_reads_only_records_reachable_from_file_start(spark, tmp_path):
    # Synthetic archives: payloads embed whole archives, and two files are deliberately truncated.
    embedded = make_warc_record(b"decoy")
    blocks = [
        b"first",
        embedded * 40,
        b"",
        gzip.compress(embedded) * 30,
        b"WARC/1.1\r\n",
        *[b"x" * 150] * 8,
        embedded[:-4],
    ]
    records = [make_warc_record(block) for block in blocks]
    gzip_members = [gzip.compress(record, compresslevel=0) for record in records]
    files = {
        "a.warc": b"".join(records),
        "b.warc.gz": b"".join(gzip_members),
        "c.warc": records[0] + records[1][:-900],
        "d.warc.gz": gzip_members[0] + gzip_members[1][:-9],
        "e.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    def expected_records(name, encoded_records):
        return [
            (name, len(b"".join(encoded_records[:n])), "resource", block)
            for n, block in enumerate(blocks)
        ]

    result_df = read_archives(spark, str(tmp_path), range_bytes=400)
    assert rows(
        result_df, "substring_index(path, '/', -1)", "offset", "record_type", "payload"
    ) == [
        *expected_records("a.warc", records),
        *expected_records("b.warc.gz", gzip_members),
        expected_records("c.warc", records)[0],
        ("c.warc", len(records[0]), "damaged", None),
        expected_records("d.warc.gz", gzip_members)[0],
        ("d.warc.gz", len(gzip_members[0]), "damaged", None),
    ]
    with pytest.raises(PythonException, match="is damaged at offset"):
        read_archives(spark, str(tmp_path), strict=True).collect()


@pytest.mark.parametrize(
    ("content", "is_record"),
    [
        (lambda: bytes(64 << 20), False),
        (lambda: make_warc_record(bytes(1 << 20)) * 64, False),
        (
            lambda: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 10**17
            + bytes(64 << 20),
            False,
        ),
        (lambda: make_warc_record(bytes(64 << 20)), True),
    ],
    ids=["no record", "many records", "false length", "large record"],
)
def test_compressed_candidate_is_validated_in_bounded_memory(content, is_record):
    gzip_member = gzip.compress(content(), compresslevel=1)
    tracemalloc.start()
    record = read_record(
        io.BytesIO(gzip_member), 0, len(gzip_member), compressed=True, with_block=False
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record is not None) == is_record and peak_bytes < 8 << 20


@given(st.binary(max_size=300), st.integers(0, 9000), st.integers(0, 9))
def test_read_record_consumes_exactly_one_complete_gzip_member(chunk, repeats, level):
    gzip_member = gzip.compress(make_warc_record(chunk * repeats), compresslevel=level)
    stream = io.BytesIO(gzip_member * 2)
    assert (
        read_record(stream, 0, 2 * len(gzip_member), compressed=True).block
        == chunk * repeats
    )
    assert stream.tell() == len(gzip_member)
    assert (
        read_record(
            io.BytesIO(gzip_member[:-1]), 0, len(gzip_member) - 1, compressed=True
        )
        is None
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert rows(index_captures(read_archives(spark, str(tmp_path)))) == []


def test_archived_pages_matches_sql_definition(spark, small_data):
    assert_matches_sql(
        archived_pages(spark, small_data),
        DEFINITIONS.query("archived_pages"),
        small_data,
        ["pages"],
    )
