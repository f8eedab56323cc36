"""WARC read and write tests. All pages and archive corruption are synthetic."""

import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from skyledger.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from skyledger.llm.warc_format import (
    Record,
    parse_record,
    read_frames,
    build_record_compressor,
)
from tests.llm.corpora import sort_rows, make_corpus_df, make_edge_case_rows, make_text


def make_html_page(seed):
    return f"<!DOCTYPE html><html><head><title>{make_text(60)}</title></head><body>{make_text(20, seed)}</body></html>"


def make_pages_df(spark, rows):
    url = F.concat(F.lit("https://example.org/é\r\n?page="), "page_id")
    return (
        make_corpus_df(spark, rows, id_name="page_id")
        .withColumnRenamed("text", "html")
        .withColumn("url", url)
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_payload = (
        f"WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n{make_html_page(1)}\r\n\r\n"
    )
    responses = [
        (3, make_html_page(3)),
        (3, make_html_page(3)),
        (4, warc_like_payload),
        (5, "é" * 50),
        (6, "y" * 99),
        (7, "y" * 99),
        *make_edge_case_rows(),
    ]
    responses += [(None, make_html_page(4)), (8, None)]
    revisits = {
        (20, make_html_page(3)): 3,
        (21, make_html_page(3)): 3,
        (None, make_html_page(3)): 3,
        (22, "é" * 50): 5,
    }
    archive_dir = str(tmp_path / "with space")
    write_archives(make_pages_df(spark, [*revisits, *responses]), archive_dir)
    records_df = read_archives(spark, archive_dir)
    assert records_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()

    resolved_df = resolve_revisits(records_df, "payload").select(
        "page_id", "payload", "record_type", "refers_to", "url"
    )
    actual = resolved_df.collect()
    expected = [
        (page_id, (html or "").encode(), "response", None)
        for page_id, html in responses
    ]
    expected += [
        (page_id, html.encode(), "revisit", original_id)
        for (page_id, html), original_id in revisits.items()
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert {"about:blank", "https://example.org/%C3%A9%0D%0A?page=3"} < {
        row.url for row in actual
    }


def test_files_start_with_a_dictionary_and_each_record_is_a_frame(spark, folder):
    pages_df = make_pages_df(spark, [(n, make_html_page(n)) for n in range(600)])
    manifest = write_archives(
        pages_df, folder, ArchiveSettings(file_bytes=30_000, dictionary_bytes=8000)
    ).collect()
    assert len(manifest) > 3
    assert sum(entry.n_records for entry in manifest) == 600

    files = {
        entry.file: Path(folder, "files", entry.file).read_bytes() for entry in manifest
    }
    Path(folder, "files", "left-by-a-lost-executor.warc.zst").write_bytes(
        files[manifest[0].file][:-9]
    )
    records = read_archives(spark, folder).collect()
    size_without_dictionary = 0
    assert sorted(row.page_id for row in records) == list(range(600))
    for row in records:
        magic, size = struct.unpack_from("<II", files[row.file])
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(files[row.file][8 : 8 + size])
        )
        frame = files[row.file][row.offset : row.offset + row.length]
        raw = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(
            make_html_page(row.page_id).encode() + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(raw))
    assert sum(map(len, files.values())) < 0.6 * size_without_dictionary
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder)


def test_single_page_round_trips_without_dictionary(spark, folder):
    write_archives(make_pages_df(spark, [(1, "alone")]), folder)
    assert [row.payload for row in read_archives(spark, folder).collect()] == [b"alone"]


def test_truncated_or_corrupt_records_raise():
    raw = Record({"WARC-Type": "resource"}, make_html_page(1).encode()).encode()
    frame = build_record_compressor(b"", 3).compress(raw)
    with pytest.raises(ValueError, match="ends within the record"):
        list(read_frames(frame + frame[:-1]))
    with pytest.raises(zstandard.ZstdError):
        list(read_frames(frame[:-1] + bytes([frame[-1] ^ 1])))
    with pytest.raises(ValueError, match="Not a whole WARC record"):
        parse_record(raw[:-5])
