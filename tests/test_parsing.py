"""Synthetic edge-case and malformed lines must not fail a job or be misclassified as valid."""

from __future__ import annotations

import json

from tests.logs import make_access_log_line, at, echo, lines, query
from tests.support import add_rows, collect_rows
from threatsift.operators import (
    database_logs,
    packet_logs,
    payloads,
    relay,
    shipping,
    web_logs,
)
from threatsift.plans import statements
from threatsift.runtime import create_literal_df


def test_strict_access_parser_drops_malformed_lines(spark):
    valid_line = make_access_log_line()
    invalid_lines = [
        None,
        "",
        f"edge-01 {valid_line}",
        valid_line.replace("10.0.0.1", "2001:db8::1"),
        valid_line.replace("- -", "- alex"),
        valid_line.replace(" 64 ", " - "),
        valid_line.replace("GET", "get"),
        valid_line.replace("01/Mar", "31/Feb"),
        valid_line.replace("2025", "0000"),
        valid_line.replace(":00:00:00", ":24:00:00"),
        valid_line.replace(":00:00:00", ":00:00:60"),
        valid_line.replace("+0000", "+1801"),
        valid_line.replace(" +0000", ""),
        valid_line.replace("agent/1.0", ""),
    ]
    assert web_logs.extract_requests(lines(spark, *invalid_lines)).isEmpty()


def test_strict_access_parser_preserves_raw_text(spark):
    overflow_size = "9" * 20
    requests_df = web_logs.extract_requests(
        lines(
            spark,
            make_access_log_line(referrer="")
            .replace("Mar", "mAR")
            .replace("+0000", "+0530")
            + " trailing\r",
            make_access_log_line(status="007").replace(" 64 ", f" {overflow_size} "),
            make_access_log_line(url="/a\x1fb$1\\\n"),
        )
    )
    assert collect_rows(requests_df, "event_time", "size", "logs") == [
        (at(-19_800), 64, "10.0.0.1 GET / 200 64 "),
        (at(0), None, f"10.0.0.1 GET / 7 {overflow_size} https://a.example/"),
        (at(0), 64, "10.0.0.1 GET /a\x1fb$1\\\n 200 64 https://a.example/"),
    ]


def test_lenient_access_parser_uses_first_match_and_keeps_unmatched_lines(spark):
    two_request_line = (
        f"edge-01 {make_access_log_line()} {make_access_log_line(ip='10.0.0.2')}"
    )
    flattened_df = web_logs.flatten_access_lines(
        lines(spark, two_request_line, "junk", "\x1fjunk\x1f", None)
    )
    assert collect_rows(flattened_df, "log_entry") == [
        "10.0.0.1 01/Mar/2025:00:00:00 +0000 GET / HTTP/1.1 200 64 https://a.example/ agent/1.0",
        " " * 7,
        " " * 7,
        "",
    ]


def test_flattened_lines_round_trip(spark):
    web_df = web_logs.flatten_access_lines(
        lines(spark, make_access_log_line(status=404), "junk")
    )
    events_df = web_logs.normalize_flat_lines(
        web_df.selectExpr("ingest_seq", "log_entry as message")
    )
    assert collect_rows(events_df, "parsed", "event_time", "status_code") == [
        (True, at(0), 404),
        (False, None, None),
    ]
    database_df = database_logs.flatten_statement_lines(
        lines(spark, query("SELECT 1 ", 1.5))
    )
    flattened_df = database_df.selectExpr("ingest_seq", "log_entry as message")
    events_df = database_logs.normalize_flat_lines(flattened_df)
    assert collect_rows(events_df, "event_time", "sql_query") == [
        (at(1.5), "SELECT 1 ")
    ]


def test_parse_error_lines(spark):
    entries_df = web_logs.parse_error_lines(
        lines(
            spark,
            "d t [notice] 1#1:  start  worker #1: more",
            "d\u00a0t\t[error] 29#29:  *3   timed out",
            "d t [warn]",
            "d t [warn] 1#1:",
            "d t",
            "d t 1#1: too early",
            None,
        )
    )
    assert collect_rows(entries_df.filter("parsed"), "canonical") == [
        '"d t [notice] 1 #1: start  worker",',
        '"d t [error] 29#29: #1: *3 timed out",',
        '"d t [warn] N/A #1: N/A",',
        '"d t [warn] 1 #1: ",',
    ]
    assert collect_rows(entries_df.filter("not parsed"), "ingest_seq") == [4, 5, 6]


def test_extract_commands_nulls_invalid_timestamps_and_drops_continuation_lines(spark):
    commands_df = database_logs.extract_commands(
        lines(
            spark,
            f"store-01 {query('SELECT 1')}\nFROM t",
            query("").replace("03-01", "02-30"),
            query("x").replace("Query", "query"),
            "  WHERE id = 1",
        )
    )
    assert collect_rows(
        commands_df, "event_time", "query_or_message", "is_statement"
    ) == [
        (at(0), "SELECT 1", True),
        (None, "", True),
        (at(0), "x", False),
    ]


def test_parse_capture_lines(spark):
    packets_df = packet_logs.parse_capture_lines(
        lines(
            spark,
            echo(seconds=0.5),
            echo().removeprefix("2025-03-01 "),
            echo().replace("03-01", "02-30"),
            echo(source="gate-01", kind="reply"),
            echo(source="gate-01"),
            echo(source="10.0.0.256"),
            "ICMP time exceeded",
        )
    )
    assert collect_rows(packets_df, "icmp_type", "parsed", "event_time", "src_ip") == [
        ("request", True, at(0.5), "10.0.0.1"),
        ("request", True, at(86_400), "10.0.0.1"),
        ("request", True, None, "10.0.0.1"),
        ("reply", True, at(0), "gate-01"),
        ("request", False, None, None),
        ("request", False, None, None),
        (None, False, None, None),
    ]


def test_packet_records_must_be_exactly_one_json_object(spark):
    invalid_records = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{",
        "{'a': 1}",
        '{"a": NaN}',
        "{} x",
        "{},{}",
        "{}]",
    ]
    assert packet_logs.parse_packet_records(lines(spark, *invalid_records)).isEmpty()


def test_packet_records_distinguish_strings_from_numbers(spark):
    records_df = packet_logs.parse_packet_records(
        lines(
            spark,
            ' {"src_ip": "7", "id": 7, "seq": "007", "length": 1.0} ',
            '{"src_ip": 7, "id": -7, "seq": "n/a", "length": 1234567890}',
            '{"src_ip": "old", "src_ip": "new", "ID": 1, "seq": [1]}',
            "{}",
        )
    )
    assert collect_rows(records_df, "src_ip", "icmp_id", "icmp_seq", "length") == [
        ("7", 7, 7, None),
        (None, None, None, None),
        ("new", None, None, None),
        (None, None, None, None),
    ]


def test_relayed_packet_lists_preserve_positions_and_infer_dates(spark):
    def make_packet(time_of_day: str) -> dict:
        return {"src_ip": "a", "timestamp": time_of_day}

    payload = [
        7,
        json.dumps(make_packet("00:00:01")),
        make_packet("12:00:00"),
        None,
        make_packet("12:00:00.1"),
        make_packet("25:00:00"),
    ]
    relay_df = lines(
        spark, f"firewall_log|{json.dumps(payload)}", 'firewall_log|[{"src_ip":"a"}] x'
    )
    assert collect_rows(relay.packets(relay_df), "pos", "event_time") == [
        (2, at(43_200)),
        (4, at(-43_199.9)),
        (5, None),
    ]


def test_triage_relay_lines(spark):
    parse_failure = relay.PARSE_FAILURE
    missing_data = relay.MISSING_PACKET_DATA
    cases = {
        None: (parse_failure, False),
        "%{unfilled_template}": (parse_failure, False),
        "nginx_log|": (parse_failure, False),
        "nginx_log|a|b|c|d|e": (parse_failure, True),
        "nginx_log|a b c d e ": (None, True),
        "firewall_log|": (missing_data, False),
        "firewall_log|null": (missing_data, True),
        "firewall_log|[]": (None, True),
        "audit_log|x|y": (None, True),
        "|": (None, False),
    }
    assert collect_rows(
        relay.triage_relay_lines(lines(spark, *cases)), "tag", "stored"
    ) == list(cases.values())


def test_unwrap_envelopes(spark):
    log_metadata = {"file": {"path": "/p"}}
    valid_event = {
        "@timestamp": "2025-03-01T07:00:00+07:00",
        "message": 'a"b',
        "log": log_metadata,
    }
    mistyped_event = {"@timestamp": "2025-03-01 07:00:00", "message": 7, "log": "flat"}
    events_df = lines(
        spark,
        json.dumps(valid_event),
        json.dumps(mistyped_event),
        json.dumps(valid_event)[:-1],
    )
    unwrapped_df = shipping.unwrap_envelopes(
        events_df.withColumnRenamed("message", "envelope")
    )
    assert collect_rows(
        unwrapped_df, "is_valid", "shipped_at", "message", "file_path"
    ) == [
        (True, at(0), 'a"b', "/p"),
        (True, None, None, None),
        (False, None, None, None),
    ]


def test_invalid_bytes_from_the_broker_are_replaced(spark):
    records_df = create_literal_df(
        spark, [(1, "t", b"a\xffb")], "ingest_seq long, topic string, payload binary"
    )
    assert collect_rows(shipping.decode_topic_lines(records_df, "t"), "message") == [
        "a\ufffdb"
    ]


def test_clean_payloads_drops_invalid_records_and_deduplicates(spark):
    long_text = 'a"' * 20_000
    long_record = '"' + long_text.replace('"', '""') + '",2'
    valid_records = ['"a,""b""\nc",1', "x\\,0", '"x\\",00', "x\\,2", long_record]
    invalid_records = [
        None,
        "Query,Label",
        ",1",
        '"",1',
        "x",
        "x,1,2",
        '"x,1',
        'x"y,1',
        "x,1\n",
        "x,one",
    ]
    records_df = lines(spark, *valid_records, *invalid_records).selectExpr(
        "*", "'xss' as corpus"
    )
    assert collect_rows(
        payloads.clean_payloads(records_df), "query_text", "label", "copies"
    ) == [
        ('a,"b"\nc', 1, 1),
        ("x\\", 0, 2),
        ("x\\", 2, 1),
        (long_text, 2, 1),
    ]


def test_duplicate_json_key_uses_last_value_in_single_packets_and_lists(spark):
    packet_json = '{"src_ip": "10.0.0.1", "src_ip": "10.0.0.2"}'
    array_json = f"[7, {json.dumps(packet_json)}, [{packet_json}], null, {packet_json}]"
    packets_df = relay.packets(
        lines(spark, f"firewall_log|{packet_json}", f"firewall_log|{array_json}")
    )
    assert collect_rows(packets_df, "pos", "src_ip") == [
        (0, "10.0.0.2"),
        (4, "10.0.0.2"),
    ]


def test_attacks_are_attributed_to_the_active_connection(
    spark, either_layout, tmp_path
):
    def make_command_line(
        command: str, seconds: int, text: str = "SELECT 1 OR 1=1"
    ) -> str:
        return query(text, seconds).replace("Query", command)

    log_lines = [
        *(make_command_line("Query", 0), make_command_line("Query", 1)),
        *(
            make_command_line("Connect", 1, "app@web-1 on shop"),
            make_command_line("Connect", 1, "tie@web-2"),
        ),
        *(
            make_command_line("Quit", 1),
            make_command_line("Quit", 5),
            make_command_line("Query", 5),
            make_command_line("Query", 6),
        ),
        *(
            make_command_line("Query", 8),
            make_command_line("Connect", 7, "Access denied"),
        ),
    ]
    rows = [
        {"ingest_seq": seq, "log_host": "db", "message": line}
        for seq, line in enumerate(log_lines)
    ]
    rows += [{"ingest_seq": 10 + seq, "message": log_lines[seq]} for seq in (1, 2)]
    add_rows(
        tmp_path,
        "query_lines",
        [*rows, *({"ingest_seq": seq} for seq in range(20, 90))],
    )
    traced_df = statements.trace_statement_attacks(spark, tmp_path)
    unmatched = (None, None, None)
    app_connection = (2, "app", "web-1")
    assert collect_rows(traced_df, "connect_seq", "account", "client_host") == [
        *(
            unmatched,
            app_connection,
            app_connection,
            unmatched,
            (9, None, None),
            unmatched,
        )
    ]
