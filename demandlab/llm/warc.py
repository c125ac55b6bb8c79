"""Read and write WARC archives as DataFrames with one row per record chunk.

Payloads are streamed between Spark and the archive files in chunks, and digests are computed
incrementally, so task memory does not depend on record or file size. Executors access the files
through PyArrow, which supports local and mounted filesystems, HDFS, S3 and GCS.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from demandlab.errors import OutputConflictError
from demandlab.functions.sql import literal, to_named_columns
from demandlab.llm.frames import join_lookup, explode_byte_blocks, store
from demandlab.llm.warc_format import (
    CorruptArchiveError,
    decode_records,
    encode_records,
    repack_records,
)
from demandlab.sources import files

CHUNK_BYTES = 64 * 2**10
BATCH_BYTES = 4 * 2**20

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "url": pa.string(),
        "content_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "running_digest": pa.string(),
        "head": pa.binary(),
        "data": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    level: int = 1,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the number of files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id (nulls last) is written as a response, and the others as revisit records.
    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows that
    match on all three columns count as one capture and produce identical records with the same
    record id. Other columns are ignored. ``output_dir`` must be new or empty, and gets a
    ``_SUCCESS`` marker once all archives are complete. Empty input produces no archives.
    """
    _require_empty_folder(pages.sparkSession, output_dir)
    records = _build_records(pages, min_revisit_bytes, captured_at or datetime.now(UTC))
    return _write_files(
        _split_into_chunks(records, chunk_bytes),
        output_dir,
        partial(encode_records, level=level),
    )


def repack_archives(chunks: DataFrame, output_dir: str, level: int = 1) -> int:
    """Write records selected from ``read_archives`` to new archives and return the file count.

    Each record is streamed byte for byte, headers included, without loading it fully into memory.
    Rows may be in any order, and record ids may be null or duplicated. A missing, duplicated or
    modified chunk raises ``CorruptArchiveError``. A revisit record is copied even if the response
    it refers to is not. ``output_dir`` is handled as in ``write_archives``.
    """
    _require_empty_folder(chunks.sparkSession, output_dir)
    sort_keys = ["archive", "record_no", "chunk_no"]
    sorted_chunks = (
        chunks.select(
            *sort_keys, "record_id", "is_last", "running_digest", "head", "data"
        )
        .repartition("archive", "record_no")
        .sortWithinPartitions(*sort_keys)
    )
    return _write_files(sorted_chunks, output_dir, partial(repack_records, level=level))


def _require_empty_folder(spark: SparkSession, folder: str) -> None:
    if files.exists(spark, folder) and files.get_file_count_and_size(spark, folder)[0]:
        raise OutputConflictError(f"{folder} is not empty")


def _write_files(
    chunks_df: DataFrame,
    output_dir: str,
    encode: Callable[[Iterable[dict]], Iterable[bytes]],
) -> int:
    """Write one archive per non-empty partition of ``chunks_df``."""
    spark = chunks_df.sparkSession
    qualified_dir = files.qualify_path(spark, output_dir)

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in _iter_rows(batch))
        if first_chunk := next(chunks, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            _write_file(qualified_dir, file_name, encode(chain([first_chunk], chunks)))
            yield pa.record_batch({"archive": [file_name]})

    n_files = chunks_df.mapInArrow(write_archive, "archive string").count()
    files.write_text(spark, f"{output_dir}/_SUCCESS", "")
    return n_files


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    """Build each page's ``header`` and ``payload``. Only digests are shuffled to find revisits."""
    capture_hash_expr = "sha2(to_json(struct(page_id, url, content)), 256)"
    record_id_expr = f"""regexp_replace({capture_hash_expr},
        '(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>')"""
    hashed_pages = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
        .selectExpr("*", "unhex(sha2(payload, 256)) AS content")
        .selectExpr("*", f"{record_id_expr} AS record_id")
    )
    first_record_expr = "min(struct(page_id IS NULL AS unnamed, page_id, record_id))"
    originals = store(
        hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*to_named_columns(first=first_record_expr, n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    date_literal = literal(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header_expr = f"""struct(record_id, page_id, coalesce(nullif(url, ''), 'about:blank') AS url,
        {date_literal} AS date, length(payload) AS payload_bytes, unhex(sha1(payload)) AS payload_sha1,
        original)"""
    return (
        join_lookup(hashed_pages, originals, "content", "left")
        .selectExpr("*", "if(first.record_id != record_id, first, NULL) AS original")
        .selectExpr(
            f"{header_expr} AS header", "if(original IS NULL, payload, X'') AS payload"
        )
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    return records.selectExpr(
        "header", explode_byte_blocks("payload", chunk_bytes)
    ).selectExpr(
        "if(position = 0, header, NULL) AS header",
        "position = last AS is_last",
        "value AS data",
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    rows_per_slice = 1 + len(batch) * BATCH_BYTES // (1 + batch.nbytes)
    for start in range(0, len(batch), rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _write_file(output_dir: str, file_name: str, parts: Iterable[bytes]) -> None:
    """Write to a hidden temp file and rename it, so a failed task exposes no partial archive."""
    file_system, path = _resolve_filesystem(output_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(temp_path, f"{path}/{file_name}")


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files at ``path`` into ``CHUNK_SCHEMA`` rows.

    Each file is read by a single task. ``data`` is the payload without HTTP headers, in chunks of
    ``chunk_bytes``; a revisit or an empty payload has one empty chunk. ``running_digest`` is the
    base32 SHA-1 of the payload read so far, and ``payload_digest`` is the digest declared by the
    record. Chunk 0 holds the raw headers in ``head``. ``record_no`` is the record's index within
    its ``archive``, and identifies the record regardless of its id.
    Corrupt input raises ``CorruptArchiveError``.
    """
    files.require_path(spark, path)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            try:
                yield from _read_file(archive, chunk_bytes)
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise CorruptArchiveError(f"{archive}: {error}") from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(files.escape_glob(path)).select("path")
    return archives.mapInArrow(read_files, from_arrow_schema(CHUNK_SCHEMA))


def _read_file(archive: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        rows, n_bytes = [], 0
        for chunk in decode_records(stream, chunk_bytes):
            rows.append(chunk | {"archive": archive})
            n_bytes += (
                len(chunk["data"]) + len(chunk["head"] or chunk["url"] or "") + 2**10
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path, percent-encoding Spark's unescaped URI for PyArrow."""
    return FileSystem.from_uri(quote(location, safe="/:@"))


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with stored payloads' digests computed from the bytes read."""
    digest = expr("if(record_type = 'revisit', payload_digest, running_digest)")
    return (
        chunks.where("is_last")
        .withColumns({"payload_digest": digest, "n_chunks": expr("chunk_no + 1")})
        .drop("chunk_no", "is_last", "running_digest", "head", "data")
    )
