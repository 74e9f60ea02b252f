"""Edge cases for each detection rule, using synthetic requests and statements."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.logs import LOGIN_PATH, make_access_log_line, lines, query
from tests.support import collect_rows
from threatsift import Rules
from threatsift.operators import database_logs, episodes, web_counters
from threatsift.operators.detections import Detector
from threatsift.operators.techniques import attach_techniques
from threatsift.operators.web_logs import extract_requests
from threatsift.rules import WEB_CLASSES, class_name

RULES = Rules()


def test_burst_requires_more_than_ten_logins_and_covers_the_whole_minute(spark):
    at_threshold = [make_access_log_line("10.0.0.1", LOGIN_PATH)] * 10
    above_threshold = [make_access_log_line("10.0.0.2", LOGIN_PATH, 302)] * 11
    non_login_lines = [
        make_access_log_line("10.0.0.2", seconds=59),
        make_access_log_line("10.0.0.2", seconds=60),
    ]
    requests_df = extract_requests(
        lines(spark, *at_threshold, *above_threshold, *non_login_lines)
    )
    bursts_df = web_counters.login_bursts(requests_df, RULES)
    non_burst_df = web_counters.label_without_bursts(requests_df, bursts_df, RULES)
    assert collect_rows(non_burst_df, "ingest_seq") == [*range(10), 22]


def test_failed_login_streak_is_reset_only_by_the_same_client(spark):
    failure = make_access_log_line(url=LOGIN_PATH)
    success = make_access_log_line(url=LOGIN_PATH, status=302)
    lines_df = lines(
        spark,
        *[failure] * 9,
        make_access_log_line("10.0.0.2"),
        "junk",
        failure,
        success,
        failure,
    )
    labelled_df = web_counters.label_with_streaks(extract_requests(lines_df), RULES)
    assert collect_rows(labelled_df, "count", "label")[8:] == [
        (9, 0),
        (0, 0),
        (10, 3),
        (0, 0),
        (1, 0),
    ]
    (episode,) = episodes.find_brute_force_episodes(
        extract_requests(lines_df), RULES
    ).collect()
    assert (episode.first_seq, episode.last_seq, episode.attempts) == (0, 11, 10)
    assert episode.succeeded


def test_three_and_four_class_labels_differ_in_bypass_precedence_and_matching(spark):
    not_found_line = make_access_log_line(
        url="/profile?user_id=9", status=404, referrer="-"
    )
    requests_df = extract_requests(
        lines(spark, not_found_line, make_access_log_line(url="/profile", referrer="-"))
    )
    labels = {
        "three": RULES.three_class_label(),
        "four": RULES.four_class_label(F.lit(0)),
    }
    assert collect_rows(requests_df.withColumns(labels), "three", "four") == [
        (2, 1),
        (0, 2),
    ]


def test_route_statements(spark):
    allowlisted = "SELECT * FROM users WHERE id =\u00a0٣"
    cases = {
        allowlisted: "Allowlisted",
        f"{allowlisted}\n": "SQLi",
        f"{allowlisted} OR 1=1": "SQLi",
        "SELECT a < 5": "XSS",
        "REINSERTED": "SQLi",
        "select 1": "Unknown",
        "DROP TABLE t": "Unknown",
    }
    statements_df = lines(spark, *cases).withColumnRenamed("message", "statement")
    assert collect_rows(
        database_logs.route_statements(statements_df, RULES), "route"
    ) == [*cases.values()]
    custom_routes_df = database_logs.route_statements(
        statements_df, Rules(allowlist=("select 1|x", "DROP"))
    )
    assert collect_rows(
        custom_routes_df.filter("route = 'Allowlisted'"), "statement"
    ) == ["select 1"]


def test_explode_statement_lists_drops_blank_entries(spark):
    lists_df = lines(spark, "a,\u2003b c ,,\t,a", " , ").withColumnRenamed(
        "message", "statement"
    )
    exploded_df = database_logs.explode_statement_lists(lists_df)
    assert collect_rows(exploded_df, "pos", "statement") == [
        (0, "a"),
        (1, "b c"),
        (2, "a"),
    ]


def test_detector_classifies_typical_events(spark):
    detector = Detector(RULES)
    login_query_prefix = "SELECT * FROM users WHERE name = 'sam' AND secret = "
    profile_url = "/profile?user_id=2"
    web_df = detector.web(
        lines(
            spark,
            make_access_log_line(url=profile_url),
            make_access_log_line(url=profile_url, referrer="-"),
        )
    )
    assert collect_rows(web_df, "prediction") == ["normal", "bypass"]
    statements = [
        f"{login_query_prefix}'x'",
        f"{login_query_prefix}'' OR '1'='1'",
        "INSERT '<IMG ONERROR=f()>'",
    ]
    database_df = detector.database(lines(spark, *map(query, statements)))
    assert collect_rows(database_df, "prediction") == [
        "Normal",
        "SQL Injection",
        "Cross-Site Scripting",
    ]


def test_attach_techniques_requires_exact_match_and_skips_benign_predictions(spark):
    predictions_df = lines(
        spark, "bypass", "normal", "Normal", "Bypass", "suspicious status", None
    )
    enriched_df = attach_techniques(
        predictions_df.withColumnRenamed("message", "prediction")
    )
    assert collect_rows(enriched_df, "mitre_id", "mitre_url") == [
        ("T1078", "https://attack.mitre.org/techniques/T1078/"),
        *[(None, None)] * 2,
        *[("Unknown", "N/A")] * 3,
    ]


def test_flood_threshold_and_unknown_classes(spark):
    labels = [RULES.flood_label(F.lit(99)), RULES.flood_label(F.lit(100))]
    unknown_class = class_name(F.lit(4), WEB_CLASSES)
    assert spark.range(1).select(*labels, unknown_class).first() == (0, 1, "unknown")
