"""Tests for scratch space, versioned folders and CSV I/O."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from liftwise.session import scoped_settings
from liftwise.sources import scratch
from liftwise.sources.csv_files import read_csv, read_csv_by_header, write_csv
from liftwise.sources.positions import read_raw_lines
from liftwise.sources.schemas import EVENTS
from liftwise.sources.versioned import Draft, VersionedFolder
from tests.support import assert_rows_equal, plans_run, rows, table


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folder_uses_shared_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert scratch.scratch_folder(session, "ranks").startswith(
        "hdfs://shared/work/ranks-"
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert scratch.get_shared_root(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_stub_session("yarn", {}))


def test_interrupted_write_preserves_previous_version(spark, folder):
    with folder.next_version() as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", spark.range(2), "csv")
    with pytest.raises(KeyboardInterrupt), folder.next_version() as draft:
        draft.replace("a", spark.range(9))
        raise KeyboardInterrupt
    assert folder.current().read("a").count() == 1
    with folder.next_version() as draft:
        draft.replace("a", spark.range(3))
    current = folder.current()
    assert (current.number, current.read("a").count(), current.read("b").count()) == (
        2,
        3,
        2,
    )
    superseded_paths = folder.superseded()
    assert [path.rsplit("/")[-1] for path in superseded_paths] == ["a", "a"]
    assert not set(superseded_paths) & set(current.paths("a"))


def test_second_concurrent_writer_fails(folder):
    first = Draft(folder.current())
    second = Draft(folder.current())
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_apply_once_is_idempotent(spark, folder):
    applied = [
        folder.apply_once(batch_id, lambda draft: draft.append("log", spark.range(2)))
        for batch_id in ("monday", "tuesday", "monday")
    ]
    assert applied == [True, True, False]
    assert folder.current().read("log").count() == 4


def test_read_since_skips_older_folders(spark, folder):
    for day in (1, 2, 3):
        with folder.next_version() as draft:
            draft.append("log", spark.range(day, day + 1), until=datetime(2026, 1, day))
    assert_rows_equal(
        folder.current().read("log", since=datetime(2026, 1, 2)), [(2,), (3,)]
    )
    assert_rows_equal(folder.current().read("log", since=datetime(2026, 1, 4)), [])
    with folder.next_version() as draft:
        draft.expire("log", datetime(2026, 1, 3))
    assert (
        rows(folder.current().read("log")) == [(3,)] and len(folder.superseded()) == 2
    )


def test_split_replaces_some_tables_and_appends_to_others(spark, folder):
    for batch_df in (spark.range(2), spark.range(2, 3)):
        with folder.next_version() as draft:
            target_table = when(col("id") % 2 == 0, "even").otherwise("odd")
            draft.split(
                batch_df,
                target_table,
                {"even": ["id"], "odd": ["id"]},
                append_to=["even"],
            )
    assert_rows_equal(folder.current().read("even"), [(0,), (2,)])
    assert_rows_equal(folder.current().read("odd"), [])


def test_reading_unpublished_table_raises(folder):
    with pytest.raises(FileNotFoundError, match="funnel"):
        folder.current().read("funnel")


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    strings = [
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        '"',
        'a\\"b',
        "\\",
        "a,b",
        "#",
        "\ufeff",
        "\0",
    ]
    timestamps = [
        "2026-03-08 02:30:00",
        "1969-12-31 23:59:59.000001",
        "1500-03-01",
        None,
    ]
    values = [
        (timestamps[i % 4], text)
        for i, text in enumerate([*strings, "x" * 50_000, None, ""])
    ]
    events = table(spark, "app_events", "event_time event_name", *values).select(
        *EVENTS.names
    )
    write_csv(events, f"{tmp_path}/events")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/events", EVENTS), rows(events.replace("", None))
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "events.csv"
    lines = [
        "note,event_name,user_id,event_id,event_time",
        "hi,visit,5,1,2026-01-02 03:04:00",
        "",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    expected = [(1, 5, datetime(2026, 1, 2, 3, 4), "visit")]
    for multiline in (True, False):
        assert rows(read_csv_by_header(spark, str(path), EVENTS, multiline)) == expected


@pytest.mark.parametrize(
    "name, multiline",
    [('say ""hi""', False), ('say ""hi""', True), ('a\n\n"",\r\nb\r', True)],
)
def test_large_csv_is_split_across_partitions(spark, tmp_path, name, multiline):
    path = tmp_path / "events.csv"
    line_endings = ["\n", "\r\n", "\r\n\r\n"]
    records = "".join(
        f'{event_id},5,,"{name}"{line_endings[event_id % 3]}' for event_id in range(200)
    )
    path.write_bytes(f"{','.join(EVENTS.names)}\n{records}200,5,, end \r\n".encode())
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, small_partition_conf):
        events = read_csv_by_header(spark, str(path), EVENTS, multiline)
        expected = [
            (event_id, 5, None, name.replace('""', '"')) for event_id in range(200)
        ]
        assert_rows_equal(events, [*expected, (200, 5, None, " end ")])
        assert events.select(spark_partition_id()).distinct().count() > 2


def test_multiline_record_detection_scans_once_and_prunes_text_column(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(f'{",".join(EVENTS.names)}\n1,5,,visit\n2,5,,"two\nlines"\n')
    with plans_run(spark) as plans:
        read_csv_by_header(spark, str(path), EVENTS, multiline=True)
    (detection_plan,) = (plan for plan in plans if "spanned-lines" in plan)
    assert not re.search("ReadSchema:.*value", detection_plan)
    assert re.search("PushedFilters:.*is_turn", detection_plan)
    # One scan reads the lines; the other reads the block sizes.
    assert detection_plan.split("== Initial Plan ==")[0].count("Scan parquet") == 2


def test_multiline_csv_preserves_null_and_duplicate_rows_with_empty_part_file(
    spark, tmp_path
):
    header = ",".join(EVENTS.names)
    duplicated_records = '1,5,,"a\r\n\nb"\r\n,,,\n\n2,,,""""\n' * 2
    (tmp_path / "a.csv").write_bytes(f"{header}\n{duplicated_records}".encode())
    (tmp_path / "b.csv").write_text(f"{header}\n")
    expected = [
        (1, 5, None, "a\r\n\nb"),
        (None, None, None, None),
        (2, None, None, '"'),
    ] * 2
    assert_rows_equal(
        read_csv_by_header(spark, str(tmp_path), EVENTS, multiline=True), expected
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("record", ["2,5,,other,extra", "2,5", '2,5,,"open\nmore'])
def test_malformed_record_raises_regardless_of_filter(
    spark, tmp_path, record, multiline
):
    # The records are intentionally malformed.
    path = tmp_path / "events.csv"
    path.write_text(f"{','.join(EVENTS.names)}\n1,5,,visit\n{record}\n")
    for condition in ("true", "event_name = 'visit'"):
        with pytest.raises(
            Exception, match="MALFORMED|FAILED_READ_FILE|unclosed quote"
        ):
            read_csv_by_header(spark, str(path), EVENTS, multiline).filter(
                condition
            ).count()


@pytest.mark.parametrize("multiline", [False, True])
def test_mismatched_headers_across_files_are_rejected(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text(
        "event_id,user_id,event_time,event_name\n1,5,,visit\n"
    )
    (tmp_path / "b.csv").write_text(
        "user_id,event_id,event_time,event_name\n5,2,,visit\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv_by_header(spark, str(tmp_path), EVENTS, multiline).collect()


def test_long_running_writer_bounds_file_count_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def append_and_compact(draft: Draft) -> None:
        draft.append(
            "log", spark.range(draft.number, draft.number + 1, numPartitions=1)
        )
        draft.compact("log")

    VersionedFolder(spark, str(tmp_path)).apply_in_order(0, append_and_compact)
    (tmp_path / "notes.txt").write_text("not from the library")
    preexisting_paths = set(tmp_path.rglob("*"))
    folder = VersionedFolder(spark, str(tmp_path), keep_versions=3)
    for batch_id in range(1, 70):
        assert folder.apply_in_order(batch_id, append_and_compact)
        manifests = list(tmp_path.glob("_versions/*.json"))
        assert (
            len(manifests) <= 4
            and max(path.stat().st_size for path in manifests) < 1000
        )
        assert (
            len(folder.current().paths("log")) <= 14
            and len(list(tmp_path.iterdir())) <= 19
        )
    assert not folder.apply_in_order(69, append_and_compact)
    assert_rows_equal(
        folder.current().read("log"), [(number,) for number in range(1, 71)]
    )
    assert preexisting_paths <= set(tmp_path.rglob("*"))


def test_raw_lines_are_numbered_across_blocks_and_files(spark, tmp_path):
    files = {
        "a.csv": [f"line {i}" for i in range(500)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        raw_lines = sorted(rows(read_raw_lines(spark, str(tmp_path))))
    assert [line_id for line_id, *_ in raw_lines] == list(range(1, 504))
    assert [
        (path.rsplit("/")[-1], line_no, text) for _, path, line_no, text in raw_lines
    ] == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
