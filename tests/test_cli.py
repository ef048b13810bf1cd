"""End-to-end CLI tests, from a synthetic CSV export to query results."""

from pathlib import Path

import pytest

from starloom.cli import main
from starloom.jobs import JOBS, STREAMS
from starloom.sources.warehouse import open_tables
from tests.support import make_line, rows_of, write_csv, write_feed


@pytest.fixture
def starloom(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    lines = [
        make_line(1, 1, discount_percent="12,5%"),
        make_line(2, 2, sale_date="2025-06-17", quantity="3"),
        make_line(3, 2, sale_date="2025-06-17", quantity="many"),
    ]
    monkeypatch.setenv(
        "STARLOOM_SOURCE", write_csv(tmp_path / "sales export.csv", lines)
    )
    monkeypatch.setenv("STARLOOM_TARGET", f"{tmp_path}/warehouse")

    def run_cli(*args: str) -> tuple[int, str]:
        return main(args), capsys.readouterr().out.strip()

    return run_cli


def test_daily_workflow(spark, starloom, tmp_path):
    assert starloom("init") == (0, "")
    assert starloom("load", "20250616") == (0, "OK:1")
    assert starloom("scheduled", "--schedule-date", "20250618") == (0, "NO_DATA")
    assert starloom("scheduled", "--run-date", "20250617") == (
        3,
        "FAILED; bad lines: 1",
    )
    assert starloom("load", "20250617", "--mode", "quarantine") == (
        0,
        "OK:2; bad lines: 1",
    )
    assert starloom("refresh-star")[0] == starloom("compact")[0] == 0
    assert (
        "38.750000" in starloom("sql", "SELECT sum(item_total) FROM vw_sales_star")[1]
    )
    assert starloom("history")[1].splitlines()[1].endswith("loaded 2025-06-16: OK:1")
    assert "|fact_sale|1|0|0|2|" in starloom("changes", "2", "3")[1].replace(" ", "")

    starloom("restore", "2")
    starloom("run", "sales_star_view", "--output", f"{tmp_path}/star")
    assert rows_of(spark.read.parquet(f"{tmp_path}/star"), "item_id", "item_total") == [
        (1, 8.75)
    ]


def test_profiles_lands_and_loads_full_export(starloom, tmp_path):
    assert starloom("import-feed")[0] == starloom("import-feed")[0] == 0
    exit_code, stdout = starloom("run", "profile_frequent_values", "--set", "count=1")
    assert exit_code == 0 and "2025-06-17" in stdout and "2025-06-16" not in stdout
    assert starloom("land", f"{tmp_path}/landed")[0] == 0
    source_args = ("--source", f"{tmp_path}/landed", "--format", "landed")
    assert starloom("load-all", *source_args) == (0, "OK:3; bad lines: 1")


def test_dry_run_does_not_modify_warehouse(starloom, tmp_path):
    starloom("init")
    exit_code, stdout = starloom(
        "run", "ingest_day", "--set", f"export={tmp_path}/sales export.csv"
    )
    assert exit_code == 0 and "8.750000" in stdout and "OK:1" in stdout
    assert len(starloom("history")[1].splitlines()) == 1


def test_reloads_dates_with_late_arriving_lines(starloom, tmp_path):
    lines = [make_line(1, 1), make_line(2, 2, sale_date="2025-06-10")]
    source_args = (
        "--source",
        write_feed(tmp_path / "feed.parquet", lines),
        "--format",
        "parquet",
    )
    exit_code, stdout = starloom("reload-late", "20250616", "20250616", *source_args)
    assert exit_code == 0 and "2025-06-10" in stdout and "2025-06-16" not in stdout


def test_streams_files_from_input_directory(spark, starloom, tmp_path):
    for n in (1, 2):
        write_feed(tmp_path / "inbox" / f"{n}.parquet", [make_line(n, 1)], n)
    assert (
        starloom(
            "stream", "first_items", f"{tmp_path}/inbox", "--files-per-batch", "1"
        )[0]
        == 0
    )
    snapshot = open_tables(spark, f"{tmp_path}/warehouse")
    assert snapshot.version == snapshot["first_items"].count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["load", "20250617", "--through", "20250616"], "after its end"),
        (["load", "20250616", "--source", "/no/such/export"], "There is no export"),
        (["run", "customer_rfm"], "has no fact_sale"),
        (["run", "profile_anomalies"], "There is no feed"),
        (["run", "customer_rfm", "--set", "depth=3"], "has no option depth"),
        (["restore", "7"], "has no version 7"),
        (["sql", "SELECT * FROM nothing"], "cannot be found"),
    ],
)
def test_user_errors_log_descriptive_message(starloom, caplog, arguments, message):
    assert starloom(*arguments) == (2, "")
    assert message in caplog.text


def test_invalid_date_fails_fast(starloom, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        starloom("load", "20250230")
    assert not (tmp_path / "warehouse").exists()


def test_all_jobs_are_listed_and_documented(starloom):
    descriptions = dict(
        entry.split(": ", 1) for entry in starloom("jobs")[1].splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in [*JOBS, *STREAMS] if f"`{name}`" not in job_docs] == []
