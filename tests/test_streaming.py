"""Streaming jobs produce the same results regardless of batching, restarts or replays."""

from __future__ import annotations

import gzip
import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.logs import make_access_log_line, at, echo, lines
from tests.support import (
    add_rows,
    assert_same_rows,
    expected_table,
    read_output_lines,
)
from threatsift.plans import transport


def simulate_crash_before_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit marker to simulate a crash after the write but before the commit."""
    commits_dir = output_dir / "checkpoints/batches/commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def escaped(text: str) -> str:
    return text.replace("\n", r"\n").replace("\r", r"\r")


def make_log_entry(seq: int, ip: str, seconds: int) -> dict:
    message = f"nginx_log|{ip}|GET|/|200|64|-"
    return {"ingest_seq": seq, "received_at": at(seconds), "message": message}


@pytest.mark.parametrize(
    ("job", "inputs", "text_folders"),
    [
        (transport.route_shipper_events, ["shipper_events"], []),
        (transport.preprocess_log_streams, ["topic_records"], ["web", "database"]),
        (transport.forward_tagged_feed, ["spool_lines", "icmp_lines"], ["feed"]),
    ],
)
def test_transport_resumes_from_checkpoint(
    spark, small_site, tmp_path, job, inputs, text_folders
):
    for batch_slice in (slice(0, 40), slice(40, None)):
        for name in inputs:
            add_rows(
                tmp_path,
                name,
                pq.read_table(f"{small_site}/{name}.parquet")[batch_slice],
            )
        result = job(spark, tmp_path, output_dir=str(tmp_path / "out")).toArrow()

    assert_same_rows(result, expected_table(job.__name__, small_site))
    if text_folders:
        output_lines = [
            line
            for name in text_folders
            for line in read_output_lines(tmp_path / "out" / name)
        ]
        assert sorted(output_lines) == sorted(
            map(escaped, result.columns[-1].to_pylist())
        )


def test_newline_injection_cannot_forge_an_event(spark, tmp_path):
    malicious_line = make_access_log_line(
        referrer="x\nnginx_log|10.6.6.6|GET|/|200|1|-"
    )
    record = {
        "ingest_seq": 1,
        "topic": "nginx-logs",
        "payload": malicious_line.encode(),
    }
    statement = {
        "ingest_seq": 1,
        "feed": "mysql_log",
        "message": "2025-03-01T00:00:00Z a\r\nb|c",
    }
    tables = {"topic_records": [record], "spool_lines": [statement], "icmp_lines": []}
    for table_name, rows in tables.items():
        add_rows(tmp_path, table_name, rows)
    transport.preprocess_log_streams(spark, tmp_path, output_dir=str(tmp_path / "flat"))
    transport.forward_tagged_feed(spark, tmp_path, output_dir=str(tmp_path / "sent"))
    assert len(read_output_lines(tmp_path / "flat/web")) == 1
    assert read_output_lines(tmp_path / "sent/feed") == [r"mysql_log|a\r\nb|c"]
    assert (
        transport.forward_tagged_feed(
            spark, tmp_path, spool_dir=f"{tmp_path}/flat"
        ).count()
        == 1
    )
