"""Tests for streaming job failure recovery, state expiration and output timing."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from liftwise import cli
from liftwise.session import scoped_settings
from liftwise.sources import versioned
from liftwise.sources.arrivals import build_period_filters
from liftwise.sources.versioned import Draft
from liftwise.sources.warehouse import Warehouse
from liftwise.streaming import deliveries
from liftwise.streaming.catalog import JOBS, read_input_history, open_job
from liftwise.streaming.checkout import CheckoutAbandonment, PurchasePaymentMatch
from liftwise.streaming.hourly import HourlyStageCounts
from liftwise.streaming.ingest import EventIngest
from liftwise.streaming.reports import StreamingGroupMetrics
from liftwise.streaming.sessions import UserSessions
from tests.awkward_tables import DST_GAP_START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    plans_run,
    rows,
    get_reference_sql,
    table,
)


def events(spark, *values):
    return table(
        spark,
        "app_events",
        "event_id user_id event_name event_time received_at",
        *values,
    )


def payments(spark, *values):
    return table(
        spark, "app_payments", "user_id amount payment_date received_at", *values
    )


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_with_failures_before_and_after_publish(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    warehouse = Warehouse(spark, awkward_folder)
    original_publish = Draft.publish

    def fail_before_publish(draft):
        raise RuntimeError("power cut")

    def fail_after_publish(draft):
        original_publish(draft)
        fail_before_publish(draft)

    def reopen_job():
        return open_job(name, warehouse, str(tmp_path))

    def deliver_period(period):
        job = reopen_job()
        job.deliver(*(df.filter(period) for df in read_input_history(job, warehouse)))

    first, second, third = build_period_filters(
        [DST_GAP_START, DST_GAP_START + timedelta(hours=71)]
    )
    deliver_period(first)
    for period, failing_publish in (
        (second, fail_after_publish),
        (third, fail_before_publish),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            deliver_period(period)
        reopen_job().start().awaitTermination()
    assert reopen_job().tables.current().number == 3
    assert_matches_sql(
        reopen_job().result(), awkward_folder, get_reference_sql(f"stream_{name}")
    )


@pytest.mark.parametrize(
    "name, memory",
    [
        ("hourly_stage_counts", "counted"),
        ("user_sessions", "events"),
        ("purchase_payment_match", "charges"),
    ],
)
def test_old_state_expires_without_changing_the_result(
    spark, awkward_folder, tmp_path, name, memory
):
    warehouse = Warehouse(spark, awkward_folder)
    job = open_job(name, warehouse, str(tmp_path))
    job.disorder = timedelta(0)
    boundaries = [
        DST_GAP_START + timedelta(hours=hours) for hours in (-24, 0, 71, 72, 1500)
    ]
    for period in build_period_filters(boundaries):
        job.deliver(*(df.filter(period) for df in read_input_history(job, warehouse)))
    assert len(job.tables.current().paths(memory)) <= 2
    assert_matches_sql(
        job.result(), awkward_folder, get_reference_sql(f"stream_{name}")
    )


def test_stream_command_backfills_then_processes_new_files(
    spark, small_folder, tmp_path
):
    command = ["stream", "group_metrics", small_folder, str(tmp_path), "--batches", "1"]
    warehouse = Warehouse(spark, small_folder)
    job = open_job("group_metrics", warehouse, str(tmp_path))
    cli.main(command)
    before = rows(job.result(), "ab_group", "revenue")
    warehouse.payments.write.mode("append").parquet(job.landing("payments"))
    cli.main(command)
    assert rows(job.result(), "ab_group", "revenue") == [
        (g, 2 * revenue) for g, revenue in before
    ]


def test_backfill_resumes_after_failure(spark, awkward_folder, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, awkward_folder)
    original_publish = Draft.publish

    def fail_after_second_batch(draft):
        original_publish(draft)
        assert draft.number < 2, "power cut"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", fail_after_second_batch)
        StreamingGroupMetrics(warehouse.users, str(tmp_path)).backfill(
            warehouse.payments, batches=4
        )
    job = StreamingGroupMetrics(warehouse.users, str(tmp_path))
    assert_matches_sql(
        job.backfill(warehouse.payments),
        awkward_folder,
        get_reference_sql("group_metrics"),
    )
    assert job.tables.current().number == 4


def test_start_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    job.tables.apply_once("0", lambda draft: None)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.start()


def test_full_refund_reverts_buyer_status(spark, tmp_path):
    job = StreamingGroupMetrics(
        table(spark, "app_users", "ab_group", ["test"]), str(tmp_path)
    )
    results = []
    for amount in (99, -99, 5):
        job.deliver(payments(spark, (1, amount, None, "2026-01-01")))
        results += rows(job.result(), "buyers", "revenue")
    assert results == [(1, 99.0), (0, 0.0), (1, 5.0)]


@pytest.mark.parametrize("disorder", [timedelta(0), timedelta(hours=1)], ids=str)
def test_event_at_max_lateness_merges_two_sessions(spark, tmp_path, disorder):
    job = UserSessions(spark, str(tmp_path), disorder)
    arrival_deadline = datetime(2026, 1, 4, 10, 30)
    job.deliver(
        events(
            spark,
            (1, 1, "visit", "2026-01-01 10:00", "2026-01-01 10:00"),
            (2, 1, "visit", "2026-01-01 11:00", "2026-01-01 11:00"),
            (3, None, "visit", None, arrival_deadline + disorder),
        )
    )
    assert job.result().count() == 2
    job.deliver(events(spark, (1, 1, "purchase", "2026-01-01 10:30", arrival_deadline)))
    merged_session = (1, datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 11), 2, True)
    assert rows(job.result()) == [merged_session]
    job.deliver(
        events(spark, (4, None, "visit", None, datetime(2026, 1, 4, 11, 31) + disorder))
    )
    assert rows(job.tables.current().read("closed")) == [merged_session]


def test_future_timestamp_is_quarantined_without_dropping_on_time_rows(spark, tmp_path):
    job = HourlyStageCounts(
        table(spark, "app_users", "ab_group", ["test"]), str(tmp_path)
    )
    job.deliver(events(spark, (1, 1, "visit", "2031-01-01 00:00", "2026-01-01 10:00")))
    job.deliver(events(spark, (2, 1, "visit", "2026-01-01 09:59", "2026-01-01 11:00")))
    assert rows(job.result()) == [(datetime(2026, 1, 1, 9), "test", "visit", 1)]
    assert rows(job.set_aside(), "event_id") == [(1,)]


def test_purchase_is_matched_when_payment_stream_lags(spark, tmp_path):
    job = PurchasePaymentMatch(spark, str(tmp_path))
    days = ("2026-01-01", "2026-03-01")
    purchases = (
        (event_id, 1, "purchase", day, day) for event_id, day in enumerate(days)
    )
    job.deliver(events(spark, *purchases), payments(spark))
    job.deliver(
        events(spark), payments(spark, *[(1, 99, "2026-01-01", "2026-01-04")] * 2)
    )
    matched = sorted(rows(job.result(), "event_id", "payments", "amount"))
    assert matched == [(0, 2, 198.0), (1, 0, 0.0)]


def test_alert_is_emitted_once_after_deadline_and_never_retracted(spark, tmp_path):
    job = CheckoutAbandonment(spark, str(tmp_path))
    checkout_events = [
        (user, user, "add_payment_method", None, "2026-01-01") for user in (1, 2)
    ]
    job.deliver(events(spark, *checkout_events, (3, None, "visit", None, "2026-01-08")))
    assert rows(job.result()) == []
    on_time_purchase = (4, 2, "purchase", None, "2026-01-08")
    watermark_event = (5, 9, None, None, "2026-01-08 00:01")
    job.deliver(events(spark, on_time_purchase, watermark_event))
    expected_alerts = [(1, datetime(2026, 1, 1), datetime(2026, 1, 8))]
    assert rows(job.result()) == expected_alerts
    job.deliver(events(spark, (6, 1, "purchase", None, "2026-01-09")))
    assert rows(job.result()) == expected_alerts
    with pytest.raises(StreamingQueryException, match="received_at order"):
        job.deliver(events(spark, (7, 1, "purchase", None, "2026-01-02")))


def test_small_batches_are_compacted_and_old_versions_removed(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("liftwise.streaming.job.KEPT_VERSIONS", 2)
    monkeypatch.setattr(versioned, "COMPACTION_SPANS", (3, 9))
    monkeypatch.setattr(deliveries, "_RANGE_BITS", 0)
    monkeypatch.setattr(deliveries, "MAX_ID_RANGES", 20)
    job = EventIngest(spark, str(tmp_path))
    result = job.backfill(Warehouse(spark, awkward_folder).events, batches=13)
    assert_matches_sql(result, awkward_folder, get_reference_sql("stream_event_ingest"))
    version = job.tables.current()
    assert version.batches == [] and [
        len(version.paths(name)) for name in version.tables
    ] == [3, 3]
    assert len(list(tmp_path.glob("tables/_versions/*.json"))) == 2
    assert job.tables.superseded() == []


def test_long_running_session_retains_only_its_own_event_ids(spark, tmp_path):
    times = [datetime(2026, 1, 1) + timedelta(minutes=30 * i) for i in range(720)]
    continuous_visits = [(i, 1, "visit", time, time) for i, time in enumerate(times)]
    daily_visits = [
        (-i - 1, 2, "visit", time, time) for i, time in enumerate(times[::48])
    ]
    job = UserSessions(spark, str(tmp_path))
    result = job.backfill(events(spark, *continuous_visits, *daily_visits), batches=5)
    assert sorted(rows(result, "user_id", "events")) == [(1, 720)] + [(2, 1)] * 15
    version = job.tables.current()
    assert min(rows(version.read("events"), "event_time")) > (datetime(2026, 1, 9),)
    assert set(rows(version.read("long_running"), "user_id")) == {(1,)}


def visit(event_id, user_id, time):
    """Return a visit event row whose received_at equals its event_time."""
    return event_id, user_id, "visit", time, time


def test_month_long_batch_retains_only_recent_events_and_skips_skew_detection(
    spark, tmp_path
):
    days = [datetime(2026, 1, day) for day in range(1, 31)]
    job = UserSessions(spark, str(tmp_path))
    with plans_run(spark) as plans:
        job.deliver(
            events(
                spark, *(visit(event_id, 1, day) for day in days for event_id in (1, 2))
            )
        )
    assert_rows_equal(job.result(), [(1, day, day, 2, False) for day in days])
    assert min(rows(job.tables.current().read("events"), "event_time")) == (
        datetime(2026, 1, 26),
    )
    assert "approx_top_k_accumulate" not in "".join(plans)


def test_sessions_count_distinct_non_null_ids_across_empty_batches(spark, tmp_path):
    first = datetime(2026, 1, 1)
    last = datetime(2026, 2, 1)
    ids_by_user = {
        1: [1],
        2: [2, 2],
        3: [None],
        4: [None, None],
        5: [None, 3],
        6: [4, 5, 5],
        None: [6],
    }
    job = UserSessions(spark, str(tmp_path))
    job.deliver(events(spark))
    visits = (
        visit(i, user, time)
        for user in ids_by_user
        for i in ids_by_user[user]
        for time in (first, last)
    )
    job.deliver(events(spark, *visits))
    job.deliver(events(spark))
    counts = {1: 1, 2: 1, 3: 0, 4: 0, 5: 1, 6: 2}
    expected = [
        (user, time, time, n, False)
        for user, n in counts.items()
        for time in (first, last)
    ]
    assert_rows_equal(job.result(), expected)


def test_skew_detection_runs_while_any_closing_session_overlaps_event_burst(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("liftwise.streaming.sessions.ROWS_PER_SALT", 5)
    job = UserSessions(spark, str(tmp_path), timedelta(0))

    def triggers_skew_detection(*values) -> bool:
        with plans_run(spark) as plans:
            job.deliver(events(spark, *values))
        return "approx_top_k_accumulate" in "".join(plans)

    burst_visits = [visit(event_id, 1, "2026-01-01 10:10") for event_id in range(10)]
    surrounding_visits = [
        visit(10, 2, "2026-01-01 10:00"),
        visit(11, 2, "2026-01-01 10:30"),
    ]
    assert triggers_skew_detection(
        *burst_visits, *surrounding_visits, visit(12, 3, "2026-01-04 10:50")
    )
    assert triggers_skew_detection(visit(13, 3, "2026-01-04 11:10"))
    assert not triggers_skew_detection(visit(14, 3, "2026-01-08 00:00"))
    assert_rows_equal(
        rows(job.result(), "user_id", "events"), [(1, 10), (2, 2), (3, 2), (3, 1)]
    )


def test_sessions_resume_from_legacy_state_without_delivery_counts(spark, tmp_path):
    class LegacyUserSessions(UserSessions):
        def merge(self, batch, draft):
            super().merge(batch, draft)
            draft.replace("sizeless", draft.read("open").drop("deliveries"))
            draft.tables["open"] = draft.tables.pop("sizeless")

    visits = [visit(i, 1, f"2026-01-01 10:0{i}") for i in range(3)]
    LegacyUserSessions(spark, str(tmp_path)).deliver(events(spark, *visits[:2]))
    job = UserSessions(spark, str(tmp_path))
    assert rows(job.result(), "events") == [(2,)]
    job.deliver(events(spark, visits[2]))
    assert rows(job.result(), "events") == [(3,)]


def test_ingest_shuffles_once_and_skips_id_lookup_on_first_batch(spark, tmp_path):
    job = EventIngest(spark, str(tmp_path))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with plans_run(spark) as first_batch_plans:
            job.deliver(events(spark, visit(1, 1, "2026-01-01")))
        with plans_run(spark) as second_batch_plans:
            job.deliver(
                events(spark, visit(1, 1, "2026-01-02"), visit(2, 1, "2026-01-02"))
            )
    assert not re.search(
        r"hashpartitioning\(shiftright\(event_id", "".join(second_batch_plans)
    )
    assert not re.search("ReadSchema: struct<block", "".join(first_batch_plans))
    assert_rows_equal(rows(job.result(), "event_id"), [(1,), (2,)])


def test_ingest_deduplicates_across_full_id_range_and_preserves_nulls(spark, tmp_path):
    early = datetime(2026, 1, 1)
    late = datetime(2026, 6, 1)
    seen_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    new_ids = [-64, -2, 1, 62, 127, 2**63 - 2]
    job = EventIngest(spark, str(tmp_path))
    job.deliver(events(spark))
    job.deliver(
        events(
            spark, *((event_id, None, None, None, early) for event_id in seen_ids * 2)
        )
    )
    job.deliver(
        events(
            spark,
            *(visit(event_id, 1, late) for event_id in [*seen_ids, *new_ids, None] * 2),
        )
    )
    expected = [(i, None, None, early) for i in seen_ids] + [
        (i, 1, late, late) for i in [*new_ids, None]
    ]
    assert_rows_equal(
        rows(job.result(), "event_id", "user_id", "event_time", "received_at"), expected
    )
