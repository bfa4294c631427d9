"""Tests for WARC archive round trips, standard Zstandard compatibility and corruption detection."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from paysieve.llm.queries import archive_round_trip
from paysieve.llm.warc import read_archives, write_archives
from paysieve.llm.warc_format import ArchiveReader, format_record
from tests.llm.corpora import make_paragraph
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2031-01-01T00:00:00Z",
}


def read(content, max_bytes=1 << 20):
    return [
        error or record.payload
        for _, record, error in ArchiveReader(
            io.BytesIO(content), len(content), max_bytes
        )
    ]


def compress_zstd_frame(record, dictionary=None):
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        record
    )


@pytest.fixture(scope="module")
def pages():
    return [
        (page_id, f"https://a.example/{page_id}", f"<p>{make_paragraph(page_id)}</p>")
        for page_id in range(300)
    ]


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "two words"
    write_archives(
        make_df(pages, PAGES_SCHEMA).repartition(2),
        str(archive_dir),
        archive_bytes=30_000,
    )
    return archive_dir


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_pages_round_trip_with_in_memory_and_streaming_reads(
    spark, pages, folder, whole_file_bytes
):
    records = read_archives(
        spark, str(folder), whole_file_bytes=whole_file_bytes
    ).collect()
    assert (
        sorted(
            (int(row.headers["warc-page-id"]), row.url, row.payload.decode())
            for row in records
        )
        == pages
    )


def test_each_archive_starts_with_its_dictionary_and_has_one_frame_per_record(folder):
    archives = list(folder.glob("*.warc.zst"))
    records = []
    for content in (archive.read_bytes() for archive in archives):
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        remaining = content[8 + size :]
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        while remaining.startswith(zstandard.FRAME_HEADER):
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert (
        len(archives) > 2
        and [record.count(b"WARC/1.1\r\n") for record in records] == [1] * 300
    )


def test_duplicate_payloads_become_revisits_of_max_page_id_including_edge_cases(
    spark, tmp_path
):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = make_paragraph(1, 200_000)
    rows = [
        (1, "u\r\nWARC-Type: x", adversarial_html),
        (7, None, adversarial_html),
        (7, None, adversarial_html),
        (None, "", adversarial_html),
        (7, "u", "own"),
    ]
    rows += [
        (2, "u", None),
        (3, "u", ""),
        (-4, "ü", long_html),
        (None, "u", "nameless"),
        (None, "u", "nameless"),
    ]
    original_ids = [7, None, None, 7, None, 3, None, None, None, None]
    pages_df = make_df(
        [(*row, "x", 0) for row in rows],
        f"{PAGES_SCHEMA}, payload string, original_id int",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    expected = Counter()
    for (page_id, _, html), original_id in zip(rows, original_ids):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        ] += 1
    assert (
        Counter(map(tuple, archive_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )


def test_small_payloads_are_not_deduplicated_and_revisits_reference_their_response(
    spark, tmp_path
):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    write_archives(
        make_df(rows, PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=5
    )
    records = read_archives(spark, str(tmp_path)).orderBy("url").collect()
    assert [(row.record_type, row.payload) for row in records[1:3]] == [
        ("response", b"tiny"),
        ("revisit", b""),
    ]
    assert records[0].payload == b"tiny"
    assert records[2].headers["warc-refers-to"] == records[3].headers["warc-record-id"]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_reader_handles_uncompressed_dictionary_and_unknown_skippable_frames():
    records = [
        format_record(WARC_HEADERS, make_paragraph(seed).encode()) for seed in range(40)
    ]
    dictionary = zstandard.train_dictionary(2000, records)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    content = (
        dictionary_frame
        + compress_zstd_frame(records[0], dictionary)
        + struct.pack("<II", 0x184D2A51, 2)
        + b"hi"
    )
    assert read(content + compress_zstd_frame(records[1], dictionary)) == [
        make_paragraph(0).encode(),
        make_paragraph(1).encode(),
    ]


# The records and frames below are corrupted on purpose.
@pytest.mark.parametrize(
    ("right", "wrong", "error"),
    [
        (b"WARC/1.1", b"WARC/9.9", "not that of a WARC record"),
        (b"WARC-Type:", b"WARC-Type", "not that of a WARC record"),
        (b"WARC-Date", b"WARC-Time", "warc-date is missing"),
        (b"Length: 4", b"Length: 5", "content-length does not match"),
        (b"body\r\n\r\n", b"body", "content-length does not match"),
        (b"body", b"bodY", "warc-block-digest does not match"),
    ],
)
def test_reports_invalid_record_and_reads_adjacent_records(right, wrong, error):
    record = format_record(WARC_HEADERS, b"body")
    before, error_message, after = read(
        compress_zstd_frame(record)
        + compress_zstd_frame(record.replace(right, wrong))
        + compress_zstd_frame(record)
    )
    assert before == after == b"body" and error in error_message


def test_reports_any_flipped_byte_or_truncation_without_losing_other_records():
    valid_frame = compress_zstd_frame(format_record(WARC_HEADERS, b"body"))
    for offset in range(1, len(valid_frame)):
        corrupt_frame = (
            valid_frame[:offset]
            + bytes([valid_frame[offset] ^ 0xFF])
            + valid_frame[offset + 1 :]
        )
        assert [type(item) for item in read(corrupt_frame + valid_frame)] == [
            str,
            bytes,
        ]
        assert [type(item) for item in read(valid_frame + valid_frame[:offset])] == [
            bytes,
            str,
        ]


def test_rejects_record_exceeding_decompressed_size_limit():
    assert read(compress_zstd_frame(format_record(WARC_HEADERS, bytes(5_000_000)))) == [
        "the record is too large"
    ]
