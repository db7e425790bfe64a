"""End-to-end tests for the CSV analysis pipeline, through the Python API and the CLI."""

import csv
import re
from pathlib import Path

import pytest

from liftwise import cli
from liftwise.operators import summary
from liftwise.operators.sql_reports import split_statements
from liftwise.plans.analysis import (
    CHARTS,
    RESULT_KEYS,
    read_published_measures,
    run_analysis,
)
from liftwise.plans.single_analysis import ANALYSES, run_single_analysis
from liftwise.plans.sql_script import publish_script
from liftwise.queries.loading_sql import PUBLISHED_MEASURES
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.versioned import Version, VersionedFolder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    plans_run,
    rows,
    run_duckdb,
    get_reference_sql,
)


@pytest.fixture
def csv_folder(small_folder, tmp_path) -> Path:
    """Export the small dataset as three plain CSV files, using DuckDB as an independent writer."""
    folder = tmp_path / "input"
    folder.mkdir()
    for name, schema in ANALYSIS_INPUTS.items():
        query = f"SELECT {', '.join(schema.names)} FROM app_{name}"
        run_duckdb(small_folder, f"COPY ({query}) TO '{folder}/{name}.csv'")
    return folder


def read_csv_records(version: Version, name: str) -> list[dict]:
    """Read a published CSV table without Spark, in part file order."""
    part_files = sorted(Path(version.paths(name)[0]).glob("part-*"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_analysis_publishes_all_outputs_once_after_failed_run(
    spark, small_folder, csv_folder, tmp_path, monkeypatch
):
    output = VersionedFolder(spark, f"{tmp_path}/output")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary, "findings_text", lambda metrics: 1 / 0)
        run_analysis(spark, str(csv_folder), output.root)
    assert output.current().tables == {}

    with plans_run(spark) as plans:
        run_analysis(spark, str(csv_folder), output.root)
    assert len(re.findall(r"Scan csv \nOutput.*event_name", "".join(plans))) == 1
    version = output.current()
    assert len(version.tables) == 2 * len(RESULT_KEYS) + len(CHARTS) + 2
    assert_matches_sql(
        read_published_measures(version), small_folder, PUBLISHED_MEASURES
    )
    for name in RESULT_KEYS:
        assert_rows_equal(
            version.read(f"bundle/{name}"), rows(version.read(f"csv/{name}"))
        )
    query_by_table = {
        "charts/funnel_stages": "funnel_stages_long",
        "charts/top_segments": "top_segments",
        "charts/retention_matrix": "retention_matrix",
        "summary": "experiment_summary",
    }
    for name, query in query_by_table.items():
        assert_matches_sql(version.read(name), small_folder, get_reference_sql(query))
    revenues = [
        float(row["revenue"]) for row in read_csv_records(version, "csv/segments")
    ]
    assert revenues == sorted(revenues, reverse=True)


def test_missing_input_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="users.csv"):
        run_analysis(spark, str(tmp_path), f"{tmp_path}/output")


def test_missing_column_raises(spark, csv_folder, tmp_path):
    (csv_folder / "payments.csv").write_text("transaction_id,user_id,amount\n1,2,3\n")
    with pytest.raises(ValueError, match="payment_date, product_type"):
        run_analysis(spark, str(csv_folder), f"{tmp_path}/output")


def test_generate_then_analyse_with_and_without_validation(spark, tmp_path, capsys):
    data, unvalidated, validated = (
        VersionedFolder(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    cli.main(["generate", data.root, "--users", "500"])
    sort_keys = [
        (row["user_id"], row["event_time"])
        for row in read_csv_records(data.current(), "events")
    ]
    assert sort_keys == sorted(sort_keys)

    cli.main(["analyse", data.root, unvalidated.root])
    assert "# Experiment findings" in capsys.readouterr().out
    cli.main(["analyse", data.root, validated.root, "--validate"])
    assert_rows_equal(
        read_published_measures(validated.current()),
        rows(read_published_measures(unvalidated.current())),
    )
    assert (
        sum(
            int(row["users"])
            for row in read_csv_records(unvalidated.current(), "csv/funnel")
        )
        == 500
    )


def test_list_query_and_sql_commands(spark, small_folder, csv_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "cohort_sizes" in capsys.readouterr().out

    output = VersionedFolder(spark, f"{tmp_path}/sizes")
    cli.main(["query", "cohort_sizes", small_folder, "--output", output.root])
    assert_matches_sql(
        output.current().read("result"), small_folder, get_reference_sql("cohort_sizes")
    )

    superseded_paths = output.current().paths("result")
    cli.main(["query", "users_preview", small_folder, "--output", output.root])
    capsys.readouterr()
    cli.main(["superseded", output.root])
    assert capsys.readouterr().out.splitlines() == superseded_paths

    sql_file = tmp_path / "count.sql"
    sql_file.write_text("SELECT concat('users: ', count(*)) FROM users;")
    cli.main(["sql", str(sql_file), str(csv_folder)])
    ((user_count,),) = run_duckdb(
        small_folder, "SELECT count(*) FROM app_users"
    ).fetchall()
    assert f"users: {user_count}" in capsys.readouterr().out


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "record", ["2,1,2026-01-02,1,250.00,basic", "2,1,2026-01-02,12"]
)
def test_record_with_extra_or_missing_fields_fails_without_publishing(
    spark, csv_folder, tmp_path, record, multiline
):
    with open(csv_folder / "payments.csv", "a") as payments_file:
        payments_file.write(record)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        run_analysis(spark, str(csv_folder), f"{tmp_path}/output", multiline)
    assert VersionedFolder(spark, f"{tmp_path}/output").current().tables == {}


@pytest.mark.parametrize(
    "multiline, channel", [(False, "a, b"), (True, "two\r\nlines")]
)
def test_mixed_line_endings_do_not_drop_events(spark, tmp_path, multiline, channel):
    records = {
        "users": f'1,2026-01-01,test,"{channel}",web,,\r\n',
        "events": "1,1,,visit\n2,1,,purchase\r\n",
        "payments": "",
    }
    for name, schema in ANALYSIS_INPUTS.items():
        text = f"{','.join(schema.names)}\n{records[name]}"
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    version = run_analysis(spark, str(tmp_path), f"{tmp_path}/output", multiline)
    assert rows(version.read("csv/funnel"), "visited", "buyers") == [(1, 1)]
    assert rows(version.read("csv/segments"), "channel") == [(channel,)]


@pytest.mark.parametrize("name", [name for name in ANALYSES if name != "table_profile"])
def test_query_command_runs_on_csv(spark, small_folder, csv_folder, tmp_path, name):
    output = VersionedFolder(spark, f"{tmp_path}/output")
    cli.main(["query", name, str(csv_folder), "--output", output.root])
    assert_matches_sql(
        output.current().read("result"), small_folder, get_reference_sql(name)
    )


def test_single_analysis_requires_only_its_own_inputs(spark, csv_folder):
    profile = run_single_analysis(spark, str(csv_folder), "table_profile")
    assert rows(profile, "column_count") == [(7,), (4,), (5,)]
    (csv_folder / "events.csv").write_text("event_id\n")
    assert run_single_analysis(spark, str(csv_folder), "ab_test").count() == 2
    for name, message in (
        ("funnel_by_group", "lacks the columns"),
        ("funel", "not one of"),
    ):
        with pytest.raises(ValueError, match=message):
            run_single_analysis(spark, str(csv_folder), name)


def test_printed_report_sql_runs_unmodified_on_parquet(
    spark, small_folder, tmp_path, capsys
):
    script = tmp_path / "reports.sql"
    output = VersionedFolder(spark, f"{tmp_path}/output")
    cli.main(["reports"])
    script.write_text(capsys.readouterr().out)
    cli.main(["sql", str(script), small_folder, "--output", output.root])
    for index, name in enumerate(["funnel_by_group", "segment_metrics_rounded"], 1):
        result = output.current().read(f"statement_{index}")
        assert_matches_sql(result, small_folder, get_reference_sql(name))


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "-- it's; one\nSELECT 'a;\\';', `b;`",
        " SELECT /* x; /* y; */ z; */ \"c;\", r'\\' ",
        "\nSELECT 4/2*1 -- the end;",
    ]
    script = f"{statements[0]};; /* nothing */ ;{statements[1]};{statements[2]}"
    assert split_statements(script) == statements


@pytest.mark.parametrize("failing", ["SELEC 2", "SELECT raise_error('no') || '' AS x"])
def test_script_aborts_on_failing_statement(spark, tmp_path, failing):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="statement 2 failed"):
        publish_script(f"SELECT 1 AS x; {failing}; SELECT 3 AS x", {}, output)
    assert output.current().tables == {}
