"""Tests for WARC round trips and file layout. All pages, including malicious ones, are synthetic."""

from __future__ import annotations

import struct
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import zstandard

from tests.llm.corpora import collect_sorted_records
from tests.support import assert_same_rows
from threatsift.llm import corpus, queries, warc
from threatsift.runtime import create_literal_df

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (0, "http://a.test/", None),
    (1, None, ""),
    (2, "http://a.test/\r\nWARC-Type: forged", "é😀\x00\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "http://a.test/é", "<p>long</p>" * 500_000),
    (4, "", "<p>same</p>"),
    (5, "http://b.test/", "<p>same</p>"),
    (6, "http://c.test/", "<p>same</p>"),
]


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[4], (None, None, "<p>same</p>")]
    pages_df = create_literal_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 as payload", "2 as original"
    )
    records = collect_sorted_records(
        warc.read_archives(warc.write_archives(pages_df, str(tmp_path))), "page_id"
    )
    payloads = {row["record_id"]: row["payload"] for row in records}
    actual = [
        (row["page_id"], payloads[row["refers_to_record"] or row["record_id"]].decode())
        for row in records
    ]
    assert actual == [
        (page_id, html or "") for page_id, _, html in [*sorted(rows[:-1]), rows[-1]]
    ]
    assert [row["page_id"] for row in records if row["record_type"] == "revisit"] == [
        1,
        5,
        6,
        None,
    ]
    assert [row["url"] for row in records[1:5]] == [
        *(None, "http://a.test/%0D%0AWARC-Type:%20forged", "http://a.test/é", "")
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    settings = warc.WarcSettings(min_revisit_bytes=len("<p>same</p>"))
    index_df = warc.write_archives(
        create_literal_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), str(tmp_path), settings
    )
    records = collect_sorted_records(
        warc.read_archives(index_df).drop("payload"), "page_id"
    )
    assert [row["page_id"] for row in records if row["record_type"] == "revisit"] == [
        5,
        6,
    ]


def test_each_record_is_a_zstd_frame_using_the_header_dictionary(
    spark, medium_site, tmp_path
):
    pages_df = corpus.read_table(spark, medium_site, "pages")
    captured_at = datetime(2025, 3, 1, tzinfo=UTC)
    index = collect_sorted_records(
        warc.write_archives(pages_df, str(tmp_path), captured_at=captured_at), "offset"
    )
    content = Path(index[0]["file"]).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert (magic, index[0]["offset"]) == (0x184D2A5D, 8 + dictionary_size)

    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    frames = [content[row["offset"] :][: row["length"]] for row in index]
    assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
        dictionary.dict_id()
    }
    records = list(map(zstandard.ZstdDecompressor(dictionary).decompress, frames))
    assert all(b"WARC-Date: 2025-03-01T00:00:00Z\r\n" in record for record in records)
    assert len(b"".join(frames)) < 0.8 * len(b"".join(map(zstandard.compress, records)))
    assert next(warc.read_records(index[7]["file"], index[7]["offset"]))["page_id"] == 7


def test_archive_bytes_are_independent_of_input_order(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, (6, "http://c.test/", "<p>fetched again</p>")]

    def write_archive(name: str, pages: list[tuple]) -> bytes:
        output_dir = tmp_path / name
        captured_at = datetime(2025, 3, 1, tzinfo=UTC)
        create_literal_df(spark, pages, PAGE_SCHEMA).coalesce(1).write.parquet(
            f"{output_dir}/pages"
        )
        warc.write_archives(
            spark.read.parquet(f"{output_dir}/pages"),
            str(output_dir),
            captured_at=captured_at,
        )
        (archive_path,) = output_dir.glob("*.warc.zst")
        return archive_path.read_bytes()

    assert write_archive("first", rows) == write_archive("second", rows[::-1])


def test_empty_table_writes_no_files(spark, tmp_path):
    index_df = warc.write_archives(
        create_literal_df(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert (
        warc.read_archives(index_df).collect() == [] and list(tmp_path.iterdir()) == []
    )


def test_archived_pages_matches_reference_sql(spark, small_site, tmp_path):
    sample_df = corpus.read_table(spark, small_site, "pages").selectExpr(
        "page_id + 9", "url", "html"
    )
    create_literal_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).union(
        sample_df
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).toArrow(), expected)
