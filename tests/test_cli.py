from __future__ import annotations

import pytest

from tests.logs import LOGIN_PATH, make_access_log_line
from tests.support import add_rows, read_json_records
from threatsift import cli


def test_flags_configure_rules_and_result_is_saved(spark, tmp_path):
    messages = [
        make_access_log_line(url=LOGIN_PATH),
        make_access_log_line(url=LOGIN_PATH),
        make_access_log_line(status=418),
        make_access_log_line(status=404),
    ]
    add_rows(
        tmp_path,
        "access_lines",
        [{"ingest_seq": n, "message": m} for n, m in enumerate(messages)],
    )
    flags = "--streak-threshold 2 --suspicious-statuses 418 500 --save-as json".split()
    cli.main(
        [
            "label_requests_with_streaks",
            str(tmp_path),
            "--output-dir",
            str(tmp_path),
            *flags,
        ]
    )
    labels = {
        row["ingest_seq"]: row["label"]
        for row in read_json_records(tmp_path / "result")
    }
    assert labels == {0: 0, 1: 3, 2: 1, 3: 0}


def test_missing_models_exit_with_clear_error(spark, small_site, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_web_entries", small_site, "--models-dir", str(tmp_path)])
    assert "no saved model" in capsys.readouterr().err


def test_scoring_job_requires_models_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_web_entries", "in"])
    assert "--models-dir" in capsys.readouterr().err
