"""Log line builders. All addresses, accounts and attacks in the tests are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from threatsift.runtime import create_literal_df

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
LOGIN_PATH = "/vulnerable_login"


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_access_log_line(
    ip="10.0.0.1", url="/", status=200, seconds=0, referrer="https://a.example/"
) -> str:
    timestamp = at(seconds).strftime("%d/%b/%Y:%H:%M:%S %z")
    return f'{ip} - - [{timestamp}] "GET {url} HTTP/1.1" {status} 64 "{referrer}" "agent/1.0"'


def query(statement: str, seconds=0) -> str:
    return f"{at(seconds):%Y-%m-%dT%H:%M:%S.%f}Z\t    9 Query\t{statement}"


def echo(source="10.0.0.1", seconds=0, kind="request", target="10.9.9.9") -> str:
    timestamp = f"{at(seconds):%Y-%m-%d %H:%M:%S.%f}"
    return (
        f"{timestamp} IP {source} > {target}: ICMP echo {kind}, id 1, seq 2, length 64"
    )


def make_packet(source="10.0.0.1", seconds=0, kind="request") -> dict:
    return {"timestamp": f"{at(seconds):%H:%M:%S.%f}", "type": kind, "src_ip": source}


def lines(spark: SparkSession, *messages: str | None) -> DataFrame:
    """Build a log DataFrame from the messages, assigning `ingest_seq` in argument order."""
    rows = [
        (seq, START_TIME, date(2025, 3, 2), text) for seq, text in enumerate(messages)
    ]
    schema = (
        "ingest_seq bigint, received_at timestamp, capture_date date, message string"
    )
    return create_literal_df(spark, rows, schema)


def generate_edge_case_feeds(
    num_rows: int = 240, seed: int = 7
) -> dict[str, list[dict]]:
    """Generate streaming input rows that exercise state across any micro-batch boundary.

    The data has one hot client, mostly failed logins, duplicate and out-of-order timestamps,
    and some malformed lines.
    """
    rng = random.Random(seed)

    def random_ip() -> str:
        return rng.choice(["10.0.0.1"] * 3 + ["10.0.0.2", "10.0.0.3"])

    def random_event_seconds(seq: int) -> float:
        return (
            3_600
            + seq // 2 * 3
            - rng.choice([0] * 8 + [0.000001, 3, 60, 600, 600.000001, 900])
        )

    def random_url() -> str:
        return rng.choice([LOGIN_PATH] * 12 + ["/", "/profile?user_id=1"])

    def random_icmp_type() -> str:
        return rng.choice(["request"] * 4 + ["reply"])

    def make_relay_line(seq: int) -> str:
        packets = [
            make_packet(random_ip(), random_event_seconds(seq), random_icmp_type())
            for _ in range(rng.randrange(4))
        ]
        nginx_line = f"nginx_log|{random_ip()}|GET|{random_url()}|200|64|-|agent"
        return rng.choice(
            [
                nginx_line,
                nginx_line,
                f"firewall_log|{json.dumps(packets)}",
                "mysql_log|SELECT 1",
            ]
        )

    statements = ["SELECT 1", "SELECT 1 OR 1=1", "INSERT '<script>x</script>'", "BEGIN"]
    line_builders = {
        "access_lines": lambda seq: make_access_log_line(
            random_ip(), random_url(), 200, random_event_seconds(seq) // 4, "-"
        ),
        "query_lines": lambda seq: query(
            rng.choice(statements), random_event_seconds(seq)
        ),
        "icmp_lines": lambda seq: echo(
            random_ip(), random_event_seconds(seq), random_icmp_type()
        ),
        "relay_lines": make_relay_line,
    }
    tables = {}
    for table, build_line in line_builders.items():
        received_seconds, tables[table] = 4_000, []
        for seq in range(num_rows):
            received_seconds += rng.choice([1] * 60 + [3_600, 3_601])
            message = rng.choice([build_line(seq)] * 20 + [None, "junk"])
            row = {
                "ingest_seq": 7 * seq - 50,
                "received_at": at(received_seconds),
                "message": message,
            }
            tables[table].append(row)
    return tables
