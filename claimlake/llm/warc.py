"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a page's payload, so
tasks only report candidates, each with the offset of its successor. The real records are those reachable
from the start of the file, which pointer jumping finds in a logarithmic number of steps.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    encode_record,
    read_record,
)
from claimlake.llm.workers import prepare_workers
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.sources.folders import Folder
from claimlake.sources.scratch import materialize

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
}
_RECORD_SCHEMA = (
    f"path string, offset long, {', '.join(f'{name} string' for name in _COLUMN_FIELDS)}, "
    "fields map<string, string>, payload binary"
)
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 64 << 20


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = _resolve_path(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _encode_page(page: dict, date: str, compressed: bool) -> bytes:
    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"] and quote(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % page["size"] + (page["payload"] or b""), compressed
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to an empty folder, one archive per task.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the lowest ID is written as a response and the others as revisit records.
    Duplicate rows produce duplicate records, and null IDs sort last. Each file is renamed into place
    only when complete, under a name that is stable across task retries.
    """
    target = Folder(pages.sparkSession, folder).qualified()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    prepare_workers(pages.sparkSession)
    path = target.path
    suffix = ".warc.gz" if compressed else ".warc"
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_path(path)
        temp_path = f"{fs_path}/.{uuid4().hex}"
        stream = None
        for batch in batches:
            stream = stream or fs.open_output_stream(temp_path)
            stream.write(
                b"".join(
                    _encode_page(page, date, compressed) for page in batch.to_pylist()
                )
            )
        if stream:
            stream.close()
            fs.move(
                temp_path,
                f"{fs_path}/pages-{TaskContext.get().partitionId():06d}{suffix}",
            )
        yield from ()

    payloads = pages.selectExpr(
        "page_id", "binary(url) AS url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.selectExpr(
        "*", "sha2(payload, 256) AS digest", "length(payload) AS size"
    )
    large_payloads = hashed.where(f"size >= {min_revisit_bytes}")
    originals = aggregate(
        large_payloads, ["digest"], first_id="min(page_id)", n="count(*)"
    )
    records = lookup(
        hashed, materialize(originals.where("n > 1").drop("n")), "digest"
    ).selectExpr(
        "string(page_id) AS page_id",
        "string(first_id) AS first_id",
        "url",
        "digest",
        "size",
        "if(first_id IS NULL OR page_id = first_id, payload, NULL) AS payload",
    )
    records.mapInArrow(write_partition, "nothing int").write.save(
        format="noop", mode="append"
    )


def _map_ranges(
    ranges: DataFrame,
    read_range: Callable[..., Iterator[tuple]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Repartition the byte ranges, apply `read_range` to each and emit its rows in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in (
            range_row for batch in batches for range_row in batch.to_pylist()
        ):
            for row in read_range(**byte_range):
                rows.append(row)
                buffered_bytes += 256 + sum(
                    len(value) for value in row if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    return (
        ranges.select("path", "size", "start", "end")
        .repartition(num_partitions)
        .mapInArrow(process_partition, schema)
    )


def _candidates(path: str, size: int, start: int, end: int) -> Iterator[tuple]:
    """Yield each candidate record in a range, its successor and the offset where its chain exits the range."""
    compressed = path.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    exit_offsets = {}
    with _open(path) as stream:
        stream.seek(start)
        matches = re.finditer(
            re.escape(magic), stream.read(end - start + len(magic) - 1)
        )
        offsets = (start + match.start() for match in matches)
        links = [
            (offset, stream.tell())
            for offset in offsets
            if read_record(stream, offset, size, compressed, False)
        ]
    for offset, successor in reversed(links):
        exit_offsets[offset] = (
            successor if successor >= end else exit_offsets.get(successor)
        )
        yield path, offset, successor, exit_offsets[offset]


def _read_range_records(
    path: str, size: int, start: int, end: int, strict: bool
) -> Iterator[tuple]:
    """Read records sequentially from a verified `start` offset to the end of its range."""
    with _open(path) as stream:
        while start < end:
            record = read_record(stream, start, size, path.endswith(".gz"))
            if record is None:
                if strict:
                    raise ValueError(f"{path} is damaged at offset {start}")
                yield path, start, "damaged", None, None, None, None, None
                return
            payload = record.payload
            column_values = [
                record.fields.pop(field, None) for field in _COLUMN_FIELDS.values()
            ]
            yield path, start, *column_values, list(record.fields.items()), payload
            start = stream.tell()


def _find_verified_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the first offset in each range, if any, that is reachable from the start of its file.

    Uses pointer jumping: each iteration follows all pointers from the offsets reached so far and then
    doubles their stride.
    """
    join_keys = ["path", "offset"]
    reachable = files.selectExpr("path", "0L AS offset")
    entry_offsets = reachable.union(candidates.select("path", "exit").distinct())
    jumps = (
        candidates.join(entry_offsets, join_keys, "semi")
        .where("exit IS NOT NULL")
        .select(*join_keys, "exit")
    )
    for _ in range((max_ranges - 1).bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                jumps.join(reachable, join_keys, "semi").select("path", "exit")
            )
        )
        next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS farther")
        jumps = lookup(jumps, next_jumps, "path", "exit", how="inner").selectExpr(
            *join_keys, "farther AS exit"
        )
    return reachable


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20, strict: bool = False
) -> DataFrame:
    """Read the folder's `.warc` and `.warc.gz` files, returning one row per record.

    Each row has `path`, `offset`, `record_type`, `record_id`, `refers_to_record`, `url`, the remaining
    header `fields` and the `payload`. A corrupt record yields one row of type `damaged` at its offset,
    and the rest of that file is skipped; with `strict` the read fails instead. Compressed files must
    have one gzip member per record.
    """
    prepare_workers(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = listing.selectExpr("path", "length AS size").where("size > 0")
    total_bytes, max_file_bytes = files.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 1)"
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    range_end = f"least(size, (start DIV {range_bytes} + 1) * {range_bytes}) AS end"

    starts = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {range_bytes})) AS start"
    )
    ranges = starts.selectExpr("*", range_end)
    candidates = _map_ranges(
        ranges,
        _candidates,
        "path string, offset long, successor long, exit long",
        num_partitions,
    )
    entry_offsets = _find_verified_offsets(
        files, materialize(candidates), -(-max_file_bytes // range_bytes)
    )
    verified = (
        entry_offsets.withColumnRenamed("offset", "start")
        .join(files, "path")
        .where("start < size")
    )
    return _map_ranges(
        verified.selectExpr("*", range_end),
        partial(_read_range_records, strict=strict),
        _RECORD_SCHEMA,
        num_partitions,
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit with its string `page_id` and full payload size and digest.

    Size and digest are computed from the stored bytes. A revisit inherits them from the response it
    references, whose page ID is `refers_to`; they are null if that response is missing from `records`.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).selectExpr(
            "url_decode(fields['page-id']) AS page_id",
            "url",
            "record_type",
            "bigint(length(payload)) AS size",
            "sha2(payload, 256) AS digest",
            "if(record_type = 'revisit', refers_to_record, record_id) AS holder",
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").select(
        "page_id", "url", "record_type", "holder"
    )
    referenced_responses = responses.join(
        revisits.select("holder").distinct(), "holder", "semi"
    )
    originals = aggregate(
        referenced_responses, ["holder"], first="min(struct(page_id, size, digest))"
    )
    response_rows = responses.selectExpr(
        "page_id", "size", "digest", "record_type", "string(NULL)", "url"
    )
    revisit_rows = lookup(revisits, originals, "holder").select(
        "page_id", "first.size", "first.digest", "record_type", "first.page_id", "url"
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return response_rows.union(revisit_rows).toDF(*columns)
