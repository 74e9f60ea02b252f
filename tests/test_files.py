"""Tests for raw file ingestion and exports. All file contents are synthetic."""

from __future__ import annotations

import csv
import gzip
import json

import pytest

from tests.logs import START_TIME, make_access_log_line, at, echo, make_packet
from tests.support import add_rows, read_output_lines, read_json_records, collect_rows
from threatsift.plans import datasets, structuring
from threatsift.runtime import create_literal_df
from threatsift.sources import broker, exports, files
from threatsift.sources.tables import LogTables

EDGE_CASE_TEXTS = [
    'say "hi", twice',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "a\r\nb\rc",
    "#é🙂",
]


def raw_file(tmp_path, name: str):
    path = tmp_path / name
    path.parent.mkdir(parents=True, exist_ok=True)
    return path


def test_line_order_is_preserved_across_splits_and_files(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    texts = [f"line {n}\r" if n % 9 else "" for n in range(600)]
    raw_file(tmp_path, "a.log").write_bytes("\n".join([*texts[:400], ""]).encode())
    raw_file(tmp_path, "b.log.gz").write_bytes(
        gzip.compress("\n".join(texts[400:]).encode())
    )
    lines_df = files.read_lines(spark, str(tmp_path))
    assert collect_rows(lines_df, "ingest_seq", "message") == list(enumerate(texts))


def test_jobs_accept_text_logs(spark, tmp_path):
    log_lines = [
        make_access_log_line(url="/first"),
        "junk",
        make_access_log_line(url="/second"),
    ]
    raw_file(tmp_path, "access_lines/edge-01.log").write_text("\n".join(log_lines))
    undated_line = echo().removeprefix("2025-03-01 ")
    raw_file(tmp_path, "icmp_lines/2025-03-02/gate.log").write_text(undated_line)
    requests_df = structuring.structure_access_log(spark, tmp_path)
    assert collect_rows(requests_df, "url") == ["/first", "/second"]
    assert collect_rows(
        structuring.structure_icmp_log(spark, tmp_path), "event_time"
    ) == [at(86_400)]


def test_jobs_accept_json_lines(spark, tmp_path):
    records = [
        json.dumps(make_packet(seconds=5)),
        '{"cut',
        json.dumps({"src_host": "gate", "label": 1}),
    ]
    raw_file(tmp_path, "packet_records/train.2025-03-01.jsonl").write_text(
        "\n".join(records)
    )
    packets_df = structuring.load_packet_records(spark, tmp_path)
    assert collect_rows(
        packets_df, "capture_set", "event_time", "src_ip", "src_host"
    ) == [
        ("train", at(5), "10.0.0.1", None),
        ("train", None, None, "gate"),
    ]


def test_jobs_accept_payload_csv(spark, tmp_path):
    path = raw_file(tmp_path, "payload_records/xss.csv")
    with path.open("w", newline="", encoding="utf-8") as file:
        valid_rows = [(text, 2) for text in EDGE_CASE_TEXTS]
        invalid_rows = [
            ("only text",),
            ("too", 1, "many"),
            ("", 1),
            ("worded", "unsure"),
        ]
        csv.writer(file, lineterminator="\n").writerows(
            [("Query", "Label"), *invalid_rows, *valid_rows, valid_rows[0]]
        )
    cleaned_df = structuring.clean_labelled_payloads(spark, tmp_path)
    assert collect_rows(cleaned_df, "query_text") == EDGE_CASE_TEXTS
    assert collect_rows(cleaned_df, "corpus", "copies")[:2] == [("xss", 2), ("xss", 1)]


def test_payload_csv_supports_crlf_line_endings(spark, tmp_path):
    raw_file(tmp_path, "payload_records/xss.csv").write_bytes(
        b'Query,Label\r\n"a,b",2\r\nc,0\r\n'
    )
    cleaned_df = structuring.clean_labelled_payloads(spark, tmp_path)
    assert collect_rows(cleaned_df, "query_text", "label") == [("a,b", 2), ("c", 0)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="access_lines"):
        LogTables(spark, str(tmp_path)).read("access_lines")


def test_labelled_requests_round_trip_through_csv(spark, tmp_path):
    rows = [(text, n, n % 4) for n, text in enumerate(EDGE_CASE_TEXTS)]
    labelled_df = create_literal_df(spark, rows, "logs string, count long, label int")
    exports.write_csv(labelled_df, str(tmp_path / "csv"))
    reloaded_df = exports.read_labelled_requests(spark, str(tmp_path / "csv"))
    assert collect_rows(reloaded_df, "logs", "count", "label") == rows


def test_labelled_export_matches_returned_rows(spark, small_site, tmp_path):
    result_df = datasets.label_requests_with_streaks(
        spark, small_site, output_dir=str(tmp_path)
    )
    assert read_output_lines(tmp_path / "labelled_requests")[0] == "logs,count,label"
    exported_df = exports.read_labelled_requests(
        spark, str(tmp_path / "labelled_requests")
    )
    assert sorted(exported_df.drop("ingest_seq").collect()) == sorted(
        result_df.drop("ingest_seq", "ip").collect()
    )


def test_log_without_valid_lines_is_reported(spark, tmp_path, caplog):
    add_rows(tmp_path, "access_lines", [{"ingest_seq": 1, "message": "junk"}])
    assert datasets.label_requests_without_bursts(spark, tmp_path).isEmpty()
    assert "no valid lines" in caplog.text


def test_merged_captures_are_sorted_by_time_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    packets = [
        {**make_packet(seconds=(n * 37) % 50), f"own_key_{n}": n, "label": n % 2}
        for n in range(100)
    ]
    rows = [
        {
            "ingest_seq": n,
            "capture_date": START_TIME.date(),
            "message": json.dumps(packet, indent=1),
        }
        for n, packet in enumerate(packets)
    ]
    add_rows(tmp_path, "packet_records", rows)
    datasets.merge_packet_captures(spark, tmp_path, output_dir=str(tmp_path / "out"))
    assert len(list((tmp_path / "out/packets").glob("part-*"))) > 1
    assert read_json_records(tmp_path / "out/packets") == sorted(
        packets, key=lambda packet: packet["timestamp"]
    )


def test_error_lines_are_either_written_or_skipped(spark, tmp_path):
    raw_file(tmp_path, "error_lines/edge-01.log").write_text("d t [warn]\nshort line\n")
    structuring.structure_error_log(spark, tmp_path, output_dir=str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out/canonical") == [
        '"d t [warn] N/A #1: N/A",'
    ]
    assert read_json_records(tmp_path / "out/skipped") == [
        {"ingest_seq": 1, "message": "short line"}
    ]


def test_consumed_records_preserve_partition_order(spark):
    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    rows = [
        ("t", 1, 1, START_TIME, b"c"),
        ("t", 0, 0, START_TIME, b"a"),
        ("t", 1, 0, START_TIME, b"b"),
    ]
    records_df = broker.as_topic_records(create_literal_df(spark, rows, schema))
    assert collect_rows(records_df, "payload") == [b"a", b"b", b"c"]
