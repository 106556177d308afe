"""WARC archive tests. Pages and records are synthetic, and some are intentionally corrupted."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tellerlens.llm import archives, queries, warc
from tellerlens.runtime import create_local_df
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, configured

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 4, 1, tzinfo=UTC)


def make_warc_record(record_id, text=None):
    """Build a raw WARC resource record without using the library's writer."""
    block = (text or generate_text(record_id, 80)).encode()
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\n"
        b"WARC-Date: 2024-04-01T00:00:00Z\r\nwarc-target-uri:\r\n http://example.org/%d\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
        % (record_id, record_id, len(block), block)
    )


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(*frames, max_bytes=1 << 24):
    return list(warc.read_records(io.BytesIO(b"".join(frames)), max_bytes))


ZSTD_DICTIONARY = zstandard.train_dictionary(
    4096, [make_warc_record(record_id) for record_id in range(200)]
)
DICTIONARY_FRAME = make_skippable_frame(0x184D2A5D, ZSTD_DICTIONARY.as_bytes())
compress_with_dictionary = zstandard.ZstdCompressor(
    dict_data=ZSTD_DICTIONARY, write_checksum=True
).compress


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary(stored):
    dictionary_frame = make_skippable_frame(
        0x184D2A5D, stored(ZSTD_DICTIONARY.as_bytes())
    )
    texts = [generate_text(1, 50), "a" * 400_000, generate_text(2, 100_000)]
    frames = [
        compress_with_dictionary(make_warc_record(record_id, text))
        for record_id, text in enumerate(texts)
    ]
    records = read(
        dictionary_frame,
        frames[0],
        make_skippable_frame(0x184D2A50, b"index"),
        *frames[1:],
    )
    assert [record["payload"].decode() for record in records] == texts
    assert records[0]["target_uri"] == "http://example.org/0"
    assert (records[0]["offset"], records[0]["frame_bytes"]) == (
        len(dictionary_frame),
        len(frames[0]),
    )


def test_dictionary_compressed_frames_require_dictionary():
    assert "error" in read(compress_with_dictionary(make_warc_record(1)))[0]
    assert "error" not in read(zstandard.compress(make_warc_record(1)))[0]


@pytest.mark.parametrize(
    ("frame", "complaint"),
    [
        (
            compress_with_dictionary(
                make_warc_record(1).replace(b"WARC/1.0", b"WARC/9.9")
            ),
            "version",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1).replace(b"WARC-Date", b"X-Date")
            ),
            "warc-date is missing",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1).replace(b"2024-04-01", b"yesterday")
            ),
            "not a time",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1).replace(b"WARC-Type:", b"WARC-Type")
            ),
            "malformed",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1, "abc").replace(b"Length: 3", b"Length: 4")
            ),
            "content-length",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1, "abc").replace(b"Length: 3", b"Length: -3")
            ),
            "content-length",
        ),
        (compress_with_dictionary(make_warc_record(1)[:-2]), "content-length"),
        (
            compress_with_dictionary(make_warc_record(1) + make_warc_record(2)),
            "content-length",
        ),
        (
            compress_with_dictionary(
                make_warc_record(1).replace(
                    b"\r\n", b"\r\nWARC-Block-Digest: sha1:%032d\r\n" % 0, 1
                )
            ),
            "warc-block-digest",
        ),
        (compress_with_dictionary(make_warc_record(1))[:-4] + b"\0\0\0\0", "checksum"),
        (
            compress_with_dictionary(make_warc_record(1, "a" * 2_000_000)),
            "unpacks to more",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_other_records(frame, complaint):
    records = read(
        DICTIONARY_FRAME,
        compress_with_dictionary(make_warc_record(0)),
        frame,
        compress_with_dictionary(make_warc_record(3)),
        max_bytes=1 << 20,
    )
    assert [record.get("record_id") for record in records] == [
        "<urn:test:0>",
        None,
        "<urn:test:3>",
    ]
    assert complaint in records[1]["error"]


@pytest.mark.parametrize(
    ("tail", "complaint"),
    [
        (compress_with_dictionary(make_warc_record(1))[:-9], "ends within"),
        (b"junk!", "no Zst"),
        (DICTIONARY_FRAME, "first frame"),
    ],
    ids=["cut", "junk", "late dictionary"],
)
def test_invalid_framing_ends_read_with_error_record(tail, complaint):
    valid_record, error_record = read(
        DICTIONARY_FRAME, compress_with_dictionary(make_warc_record(0)), tail
    )
    assert "error" not in valid_record and complaint in error_record["error"]


@pytest.mark.parametrize("max_loaded_bytes", [0, 1 << 20], ids=["streamed", "loaded"])
def test_write_read_round_trip_preserves_pages(spark, tmp_path, max_loaded_bytes):
    archive_dir = tmp_path / "a folder"
    pages = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(n, 100)}\r\n\r\n</p>")
        for n in range(300)
    ]
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA).repartition(2)
    files = archives.write_archives(
        pages_df, f"file://{archive_dir}", CAPTURED_AT
    ).collect()
    assert sum(file.records for file in files) == len(pages)
    assert {path.read_bytes()[:4] for path in archive_dir.iterdir()} == {
        DICTIONARY_FRAME[:4]
    }
    records_df = archives.read_archives(
        spark, str(archive_dir), max_loaded_bytes=max_loaded_bytes
    )
    assert_same_rows(
        records_df.selectExpr("target_uri", "STRING(payload)"),
        [page[1:] for page in pages],
    )
    with pytest.raises(FileExistsError):
        archives.write_archives(pages_df, str(archive_dir), CAPTURED_AT)


def test_strict_mode_error_includes_file_name(spark, tmp_path):
    (tmp_path / "bad.warc.zst").write_bytes(
        DICTIONARY_FRAME + compress_with_dictionary(make_warc_record(1)[:-2])
    )
    (tmp_path / "empty.warc.zst").touch()
    (row,) = archives.read_archives(spark, str(tmp_path)).collect()
    assert row.record_id is None and "content-length" in row.error
    with pytest.raises(PythonException, match="bad.warc.zst, byte"):
        archives.read_archives(spark, str(tmp_path), strict=True).collect()


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", "hot" if n % 3 else f"é{n}")
        for n in range(-5, 900)
    ]
    pages += [
        (1000, None, None),
        (1001, "a\r\nb: ü", ""),
        (1002, "", generate_text(1, 300_000)),
    ]
    pages += [(None, "x", "hot"), (1000, None, None), (1001, "a\r\nb: ü", "")]
    pages_df = with_extra_columns(
        create_local_df(spark, pages, PAGE_SCHEMA), "payload", "hash", "page"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            p for p, _, h in pages if (h or "") == (html or "") and p is not None
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    with configured(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            queries.archived_pages(spark, str(tmp_path)).drop("target_uri"), expected
        )
