"""Write web pages to Zstandard-compressed WARC archives and read those archives into a DataFrame."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.llm.frames import map_rows, checkpoint_and_clean_shuffle
from paysieve.llm.warc_format import (
    EMPTY_FRAME,
    ArchiveReader,
    build_dictionary_frame,
    digest,
    format_record,
)
from paysieve.operators.keyed import lookup_join
from paysieve.runtime import map_concurrently, ship_module_to_executors
from paysieve.sources import files

ship_module_to_executors(__name__)

ARCHIVE_BYTES = 16 << 20
WHOLE_FILE_BYTES = 32 << 20
MAX_RECORD_BYTES = 1 << 30

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20
_RECORD_SCHEMA = """
    path string, offset bigint, headers map<string, string>, http_headers map<string, string>, payload binary,
    error string"""


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest}')}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, payload_digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _build_archives(
    pages: Iterator[tuple], date: str, archive_bytes: int
) -> Iterator[tuple[bytes]]:
    """Pack a task's pages into archives that share a dictionary trained on its first records, given enough samples."""
    records = (_build_page_record(*page, date) for page in pages)
    samples, sampled_bytes = [], 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        dictionary = None
    dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = bytearray()
    for record in chain(samples, records):
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield (dictionary_frame + frames,)
            frames.clear()
    if frames:
        yield (dictionary_frame + frames,)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the
    response, and the rest become revisit records without a body. Rows sharing that ID are all written as
    responses, as are duplicate pages whose IDs are all null. Null HTML is treated as empty, a null URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no archives. Spark commits the files, so task retries leave no duplicates.
    """
    spark = pages.sparkSession
    payloads_df = pages.selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = with_sql_columns(payloads_df, content="unhex(sha2(payload, 256))")
    payload_groups = payloads_df.filter(
        f"length(payload) >= {min_revisit_bytes:d}"
    ).groupBy("content")
    originals_df = (
        payload_groups.agg(
            *to_named_columns(original_id="max(page_id)", pages="count(*)")
        )
        .filter("pages > 1")
        .drop("pages")
    )
    joined_df = lookup_join(
        payloads_df,
        checkpoint_and_clean_shuffle(originals_df),
        ["content"],
        spread_by="page_id",
        how="left",
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_archives = partial(_build_archives, date=date, archive_bytes=archive_bytes)
    archives = map_rows(
        joined_df.select("page_id", "url", "payload", "original_id"),
        build_archives,
        "archive binary",
    )
    # The text writer preserves raw bytes. Use an empty skippable frame as the line separator so readers ignore it.
    writer = archives.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1)
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    part_paths = [
        f"{output_dir}/{name}"
        for name in files.list_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    map_concurrently(
        lambda path: files.move(spark, path, path.removesuffix(".txt") + _SUFFIX),
        part_paths,
    )


def _read_records(archives: Iterator[tuple], max_record_bytes: int) -> Iterator[tuple]:
    for path, size, content in archives:
        if content is None:
            filesystem, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
        with (
            filesystem.open_input_file(fs_path)
            if content is None
            else io.BytesIO(content)
        ) as raw:
            for offset, record, error in ArchiveReader(
                io.BufferedReader(raw, _SAMPLE_BYTES), size, max_record_bytes
            ):
                yield path, offset, *(record or (None, None, None)), error


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read all ``.warc.zst`` files in ``input_dir`` as one row per record, without a shuffle.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, ``headers`` and ``http_headers`` (keyed by
    lowercase name), ``payload`` and ``error``. A frame or record that is corrupt, truncated or larger than
    ``max_record_bytes`` produces a row with only ``path``, ``offset`` and ``error``, and reading continues.

    Spark loads files of up to ``whole_file_bytes`` from any storage backend. Larger files are streamed
    through Arrow filesystems, so a task holds only one record in memory at a time.
    """
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    small_files_df = files_df.filter(f"length <= {whole_file_bytes:d}").select(
        "path", "length", "content"
    )
    large_files_df = files_df.filter(f"length > {whole_file_bytes:d}").selectExpr(
        "path", "length", "binary(NULL)"
    )
    records_df = map_rows(
        small_files_df.union(large_files_df),
        partial(_read_records, max_record_bytes=max_record_bytes),
        _RECORD_SCHEMA,
    )
    records_df = with_sql_columns(
        records_df, record_type="headers['warc-type']", url="headers['warc-target-uri']"
    )
    return records_df.select(
        "path",
        "offset",
        "record_type",
        "url",
        "headers",
        "http_headers",
        "payload",
        "error",
    )
