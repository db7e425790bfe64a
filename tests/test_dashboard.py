"""Tests that the dashboard's fixed output paths hold complete results even if a refresh fails."""

import csv
from pathlib import Path

import pytest

from liftwise import cli
from liftwise.plans.dashboard import ARCHIVE, FILE_NAMES, Dashboard
from liftwise.sources.files import Folder
from liftwise.sources.warehouse import Warehouse


def buyers(path: Path) -> int:
    parts = (part.read_text().splitlines() for part in path.glob("part-*"))
    return sum(int(row["buyers"]) for lines in parts for row in csv.DictReader(lines))


def test_refresh_recovers_from_interrupted_run(
    spark, small_folder, tmp_path, monkeypatch
):
    data = Warehouse(spark, small_folder)
    dashboard = Dashboard(spark, str(tmp_path))
    original_move = Folder.move
    (tmp_path / "notes.txt").write_text("not from the library")
    dashboard.refresh(data.users, data.events.limit(0), data.payments.limit(0))

    def fail_on_segments_move(folder: Folder, name: str, new_name: str) -> None:
        assert name != FILE_NAMES["segments"], "power cut"
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="power cut"
    ):
        patch.setattr(Folder, "move", fail_on_segments_move)
        dashboard.refresh(data.users, data.events, data.payments)
    assert (
        buyers(tmp_path / "segment_metrics.csv")
        == 0
        < buyers(tmp_path / "funnel_by_group.csv")
    )

    cli.main(["dashboard", small_folder, str(tmp_path)])
    entries = {path.name for path in tmp_path.iterdir()}
    assert entries == {*FILE_NAMES.values(), ARCHIVE, "notes.txt"}
    assert buyers(tmp_path / "segment_metrics.csv") > 0


def test_refresh_does_not_overwrite_unmanaged_file(spark, small_folder, tmp_path):
    data = Warehouse(spark, small_folder)
    unmanaged_file = tmp_path / "ab_test_results.csv"
    unmanaged_file.write_text("theirs")
    with pytest.raises(FileExistsError, match=unmanaged_file.name):
        Dashboard(spark, str(tmp_path)).refresh(data.users, data.events, data.payments)
    assert (
        list(tmp_path.iterdir()) == [unmanaged_file]
        and unmanaged_file.read_text() == "theirs"
    )
