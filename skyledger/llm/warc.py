"""Write and read web page archives as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, which allows random access by offset. A dictionary trained on the records
recovers the compression that separate frames lose on shared headers and markup. It is stored at the start of each file.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.frames import (
    bounded_sample,
    materialize_lookup,
    materialize,
    text_bytes,
)
from skyledger.llm.warc_format import (
    BLANK_LINE,
    Record,
    build_dictionary_frame,
    parse_record,
    read_frames,
    build_record_compressor,
)
from skyledger.sources.files import SharedPath

MANIFEST_SCHEMA = "file STRING, n_records BIGINT, raw_bytes BIGINT, stored_bytes BIGINT"
RECORD_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, page_id BIGINT, url STRING, "
    "payload_digest STRING, refers_to_record STRING, payload BINARY"
)
# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARACTERS = "%!#$&'()*+,/:;=?@[]"
PLACEHOLDER_URL = "about:blank"
MIN_TRAINING_RECORDS = 8
BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    The dictionary is trained on at most `sample_records` records with payloads of at most `sample_payload_bytes`.
    """

    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    min_revisit_bytes: int = 100
    file_bytes: int = 64 * 2**20
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 1000
    sample_payload_bytes: int = 2**15


def write_archives(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Write one WARC record per `page_id, url, html` row to a new directory and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response and the others as revisits of it. Rows tied for the lowest id are all responses, and null ids sort last.
    Duplicate rows are all written and share a record id. Null html becomes an empty payload, a null URL becomes
    `about:blank`, and invalid URL characters are percent-encoded. Other columns are ignored. No dictionary is trained
    for fewer than eight distinct records, and empty input produces no files.

    Each task attempt uses unique file names, and the manifest lists only files from attempts that Spark committed,
    so files orphaned by a lost executor are never read.
    """
    settings = settings or ArchiveSettings()
    files_dir = SharedPath(pages.sparkSession, f"{archive_dir}/files")
    files_dir.require_only(lambda name: False)
    files_dir.make_folder()

    df = pages.select(
        F.col("page_id").cast("long"), "url", text_bytes("html").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    df = df.withColumn("key", F.md5(F.concat_ws(" ", "digest", "page_id", "url")))
    dictionary = _train_dictionary(df, settings)

    first_page = F.min(
        F.struct(
            F.isnull("page_id"),
            F.col("page_id").alias("first_id"),
            F.col("key").alias("first_key"),
        )
    )
    by_digest = df.where(
        F.octet_length("payload") >= settings.min_revisit_bytes
    ).groupBy("digest")
    duplicates = by_digest.agg(
        first_page.alias("first"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    joined = df.join(
        materialize_lookup(
            duplicates.select("digest", "first.first_id", "first.first_key")
        ),
        "digest",
        "left",
    )
    revisit_key = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_key")
    ).alias("revisits")
    write_partition = partial(
        _write_files,
        address=files_dir.absolute(),
        dictionary=dictionary,
        settings=settings,
    )
    return materialize(
        joined.select(*df.columns, revisit_key).mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ),
        f"{archive_dir}/manifest",
    )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records from the files listed in the manifest, using RECORD_SCHEMA.

    Revisits have a null payload. The read fails if a payload does not match its digest.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(f"{archive_dir}/files")
    )
    files = files.select(F.substring_index("path", "/", -1).alias("file"), "content")
    manifest_files = materialize_lookup(
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{archive_dir}/manifest")
        .select("file")
    )
    read_partition = partial(
        _read_files, schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    return files.join(manifest_files, "file", "left_semi").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Add `refers_to`, the page id of the response each revisit references, and copy `inherited_cols` from it."""
    is_revisit = F.col("record_type") == "revisit"
    response = F.struct("page_id", *inherited_cols).alias("response")
    responses = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_record"), response
    )
    referenced = responses.join(
        records.where(is_revisit).select("refers_to_record").distinct(),
        "refers_to_record",
    )
    resolved = records.join(
        materialize_lookup(referenced.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    filled_cols = {
        name: F.when(is_revisit, F.col("response")[name]).otherwise(F.col(name))
        for name in inherited_cols
    }
    return resolved.withColumns(
        filled_cols | {"refers_to": F.col("response.page_id")}
    ).drop("response")


def _train_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    small_pages = pages.where(
        F.octet_length("payload") <= settings.sample_payload_bytes
    ).select("page_id", "url", "payload")
    records = []
    for page in bounded_sample(small_pages, settings.sample_records).collect():
        digest = hashlib.sha256(page.payload).hexdigest()
        records.append(
            _build_page_record(
                page.asDict() | {"digest": digest, "key": digest[::2]},
                _format_warc_date(settings),
            ).encode()
        )
    if len(records) < MIN_TRAINING_RECORDS:
        return b""
    dictionary_size = min(
        settings.dictionary_bytes, max(1024, sum(map(len, records)) // 10)
    )
    return zstandard.train_dictionary(
        dictionary_size, records, k=1024, d=8, split_point=1.0, level=settings.level
    ).as_bytes()


def _format_warc_date(settings: ArchiveSettings) -> str:
    return settings.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _format_record_id(key: str | None) -> str | None:
    return key and f"<urn:uuid:{uuid.UUID(key, version=3)}>"


def _build_page_record(page: Mapping, date: str) -> Record:
    payload = page["payload"]
    revisit_key = page.get("revisits")
    fields = {
        "WARC-Type": "revisit" if revisit_key else "response",
        "WARC-Record-ID": _format_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or PLACEHOLDER_URL, URL_SAFE_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": revisit_key and REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(revisit_key),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return Record(
        fields, http_headers.encode() + BLANK_LINE + (b"" if revisit_key else payload)
    )


def _build_warcinfo_record(file_name: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, file_name)}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: skyledger\r\nformat: WARC File Format 1.1\r\n")


def _write_files(
    batches: Iterator[pa.RecordBatch],
    address: str,
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    file_system, files_dir = FileSystem.from_uri(quote(address, "/:@"))
    compressor = build_record_compressor(dictionary, settings.level)
    date = _format_warc_date(settings)
    records = (
        _build_page_record(page, date).encode()
        for batch in batches
        for page in batch.to_pylist()
    )
    attempt_prefix = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    for file_idx in count():
        file_name = f"{attempt_prefix}-{file_idx:04d}.warc.zst"
        buffer = io.BytesIO()
        record_sizes = []
        buffer.write(
            build_dictionary_frame(dictionary)
            + compressor.compress(_build_warcinfo_record(file_name, date).encode())
        )
        for record in records:
            record_sizes.append(len(record))
            buffer.write(compressor.compress(record))
            if buffer.tell() >= settings.file_bytes:
                break
        if not record_sizes:
            return
        with file_system.open_output_stream(
            f"{files_dir}/{file_name}", compression=None
        ) as stream:
            stream.write(buffer.getbuffer())
        manifest_entry = {
            "file": file_name,
            "n_records": len(record_sizes),
            "raw_bytes": sum(record_sizes),
            "stored_bytes": buffer.tell(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
            for offset, length, raw in read_frames(content.as_py()):
                record = parse_record(raw)
                if record.fields["warc-type"] in ("response", "revisit"):
                    rows.append(
                        {"file": file_name, "offset": offset, "length": length}
                        | _record_to_row(record)
                    )
                if (buffered_bytes := buffered_bytes + len(raw)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    payload = (
        record.block.partition(BLANK_LINE)[2]
        if fields["warc-type"] == "response"
        else None
    )
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }
