"""Write and scan WARC files (ISO 28500) in the standard layout of one gzip member per record.

Tasks stream the files through `pyarrow.fs`, so folders must be on a filesystem that it supports.
"""

import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chronomart.storage.folder import Folder

SUFFIX = ".warc.gz"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 8 << 10
MAX_HEADER_BYTES = 64 << 10
RECORD_BATCH_SIZE = 10_000
# Characters that do not need percent-encoding in a URI.
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

RECORDS_DDL = "archive string, offset long, length long, digest binary, readable boolean, record_id string, url string"


def write_archives(pages: DataFrame, output_dir: str, crawled_at: datetime) -> int:
    """Write `pages` (`page_id`, `url`, `html`) to a new folder, one file per partition; return the record count.

    Every row, including duplicates, becomes a response record dated `crawled_at` (UTC). Nulls are written as
    empty strings. Files are renamed into place only once complete, so task retries are safe.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.children(""):
        raise FileExistsError(target.path)
    target.make("")
    target_uri = quote(target.path, safe="/:")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(target_uri)
        temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for batch in batches:
                for page in zip(*batch.columns):
                    record = build_response_record(
                        *(value.as_py() for value in page), crawled_at
                    )
                    archive.write(zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS))
                record_count += len(batch)
        if record_count:
            fs.move(
                temp_path,
                f"{base_path}/part-{TaskContext.get().partitionId():05}{SUFFIX}",
            )
        else:
            fs.delete_file(temp_path)
        yield pa.record_batch({"records": [record_count]})

    partition_counts = pages.select("page_id", "url", "html").mapInArrow(
        write_partition, "records long"
    )
    return partition_counts.agg(F.sum("records")).first()[0] or 0


def build_response_record(
    page_id: object, url: str | None, html: str | None, crawled_at: datetime
) -> bytes:
    """Build a page's WARC response record. The id is deterministic, so identical pages give identical bytes."""
    body = (html or "").encode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    block = http_header.encode() + body
    warc_header = (
        "WARC/1.1\r\n"
        "WARC-Type: response\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {crawled_at}').urn}>\r\n"
        f"WARC-Date: {crawled_at:%Y-%m-%dT%H:%M:%SZ}\r\n"
        f"WARC-Target-URI: {quote(url or '', safe=URI_SAFE_CHARS)}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def scan_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per record in each `archive` under `input_dir`, with the SHA-256 `digest` of its stored bytes.

    The rows cover every byte of a file: a corrupt or truncated segment produces a row with `readable` set to
    false, and the scan resumes at the next record. Empty folders and files produce no rows.
    """
    prefix_length = len(Folder(spark, input_dir).path) + 1
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    archives = reader.load(input_dir).select(
        F.col("_metadata.file_path").alias("uri"), "path"
    )
    row_type = to_arrow_type(StructType.fromDDL(RECORDS_DDL))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_filesystem(archive["uri"])
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                rows = (
                    (archive["path"][prefix_length:], *segment)
                    for segment in scan_segments(file)
                )
                while batch_rows := list(itertools.islice(rows, RECORD_BATCH_SIZE)):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(batch_rows, row_type)
                    )

    return archives.mapInArrow(scan_partition, RECORDS_DDL)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark-style URI."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def scan_segments(file: BinaryIO) -> Iterator[tuple]:
    """Yield (offset, length, digest, readable, record id, URL) for each record or corrupt segment in a file."""
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        end, header = _read_record_at(file, offset) or (
            _find_next_record(file, offset + 1, file_size),
            b"",
        )
        digest = hashlib.sha256()
        file.seek(offset)
        while chunk := file.read(min(READ_BYTES, end - file.tell())):
            digest.update(chunk)
        header_fields = _get_header_field(header, b"WARC-Record-ID"), _get_header_field(
            header, b"WARC-Target-URI"
        )
        yield offset, end - offset, digest.digest(), bool(header), *header_fields
        offset = end


def _read_record_at(file: BinaryIO, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and header, or None if no complete record with a valid checksum starts at `offset`."""
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    header_buffer = b""
    try:
        while not decompressor.eof and (chunk := file.read(READ_BYTES)):
            header_buffer += decompressor.decompress(chunk)[
                : MAX_HEADER_BYTES - len(header_buffer)
            ]
    except zlib.error:
        return None
    if not decompressor.eof or not header_buffer.startswith(b"WARC/"):
        return None
    return (
        file.tell() - len(decompressor.unused_data),
        header_buffer.partition(b"\r\n\r\n")[0],
    )


def _find_next_record(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the first valid record at or after `offset`, or `file_size` if there is none."""
    while offset < file_size:
        file.seek(offset)
        magic_index = file.read(READ_BYTES + len(GZIP_MAGIC)).find(GZIP_MAGIC)
        if magic_index >= 0 and _read_record_at(file, offset + magic_index):
            return offset + magic_index
        offset += magic_index + 1 if magic_index >= 0 else READ_BYTES
    return file_size


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\n" + name + rb":[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].decode(errors="replace")
