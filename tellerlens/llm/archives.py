"""Read and write web pages as directories of Zstandard-compressed WARC files."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlens.llm import warc
from tellerlens.llm.common import broadcast_if_small
from tellerlens.operators.joins import join_skewed
from tellerlens.runtime import materialize

SUFFIX = ".warc.zst"
RECORD_COLUMNS = """file string, offset long, frame_bytes long, record_type string,
    record_id string, date string, target_uri string, refers_to string, payload_bytes long,
    payload_digest string, payload binary, error string"""

# WARC profile for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    payloads: bool = True,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the `*.warc.zst` files at `path` as one row per record, with schema `RECORD_COLUMNS`.

    A file's compression dictionary is read from its leading skippable frame, if present. Each data
    frame must contain exactly one record, whose version, required fields, length and SHA-1 digests
    are validated. A record that is invalid or exceeds `max_record_bytes` yields a row with only its
    location and an `error`, or fails the job if `strict` is set. Empty files and directories yield
    no rows.

    The payload is the HTTP body, or the entire block for non-HTTP records. A revisit record has no
    payload, but reports the length and digest of the original. If `payloads` is false, payloads are
    validated but omitted from the output.

    Files are read in parallel. Spark loads files of up to `max_loaded_bytes` from any filesystem.
    Larger files are streamed frame by frame and must be on a filesystem that Arrow supports.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file, content in _iter_rows(batches):
            with _open(file) if content is None else io.BytesIO(content) as stream:
                for record in warc.read_records(stream, max_record_bytes):
                    if strict and "error" in record:
                        raise warc.WarcError(
                            f"{file}, byte {record['offset']}: {record['error']}"
                        )
                    if not payloads:
                        record["payload"] = None
                    yield record | {"file": file}

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    is_small = col("length") <= max_loaded_bytes
    small_files = files.where(is_small)
    large_files = files.where(~is_small)
    return (
        small_files.select("path", "content")
        .unionByName(large_files.select("path"), allowMissingColumns=True)
        .mapInArrow(
            lambda batches: _to_record_batches(iter_records(batches), arrow_schema),
            schema,
        )
    )


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime
) -> DataFrame:
    """Write `page_id`, `url` and `html` as WARC files in a new directory.

    Returns one row per `file`, with its record count in `records`.

    Pages are deduplicated by html: the one with the largest id is written as a response record and
    the rest as revisit records that reference it. Each task writes one file with its own
    compression dictionary. The file has a hidden temporary name until it is complete, so a retried
    task overwrites its output instead of duplicating it.

    A null html becomes an empty payload and a null url becomes `about:blank`. Spaces, control
    characters and non-ASCII characters in urls are percent-encoded. Null ids sort lowest. Duplicate
    rows produce duplicate records, other columns are ignored, and empty input produces an empty
    directory.
    """
    filesystem, root = _resolve_filesystem(output_dir)
    if filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty.")
    filesystem.create_dir(root)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"{output_dir.rstrip('/')}/part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        if count := _write_file(
            file, (_encode_page_record(*page, date) for page in _iter_rows(batches))
        ):
            yield pa.record_batch({"file": [file], "records": [count]})

    return materialize(
        _with_revisit_target(pages).mapInArrow(
            write_partition, "file string, records long"
        )
    )


def page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _with_revisit_target(pages: DataFrame) -> DataFrame:
    """Add the `original` page id to duplicates, which are detected using only ids and hashes."""
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("hash", sha2("payload", 256))
    page_hashes = materialize(hashed.select("page_id", "hash"))
    originals = (
        page_hashes.groupBy("hash")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    join_key = struct("page_id", "hash").alias("page")
    revisits = broadcast_if_small(
        join_skewed(page_hashes, originals, "hash")
        .where(~col("page_id").eqNullSafe(col("original")))
        .select(join_key, "original")
        .distinct()
    )
    return (
        hashed.select(*payloads.columns, join_key)
        .join(revisits, "page", "left")
        .drop("page")
    )


def _encode_page_record(
    current_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = warc.digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{current_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return warc.encode_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
    }
    return warc.encode_record(fields | revisit_fields, http_headers)


def _write_file(file: str, records: Iterator[bytes]) -> int:
    samples, sample_bytes = [], 0
    while sample_bytes < _DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return 0
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        # Too few samples to train a dictionary; the format allows a file without one.
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    filesystem, path = _resolve_filesystem(file)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary is not None:
            stream.write(warc.encode_dictionary_frame(dictionary.as_bytes()))
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            count += 1
    filesystem.move(temp_path, path)
    return count


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute, unescaped Spark path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, '/:@')}"
    )


def _open(file: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(file)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
