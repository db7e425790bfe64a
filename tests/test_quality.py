import unicodedata
from collections import Counter

from liftwise.operators.anomalies import daily_volumes, flag_anomalies
from liftwise.operators.quality import find_label_variants
from liftwise.sources.warehouse import Warehouse
from liftwise.vocabulary import ATTRIBUTE_COLUMNS, GROUP
from tests.support import assert_rows_equal, rows, table


def test_label_variants_differ_only_in_case_spaces_or_unicode_form(
    spark, awkward_folder
):
    users = Warehouse(spark, awkward_folder).users
    expected = []
    for attribute in GROUP + ATTRIBUTE_COLUMNS:
        counts = Counter(
            label for (label,) in rows(users, attribute) if label is not None
        )
        canonical_labels = {}
        for label in sorted(counts, key=lambda label: (-counts[label], label)):
            normalised = unicodedata.normalize("NFKC", label).strip(" ").casefold()
            if canonical_labels.setdefault(normalised, label) != label:
                expected.append(
                    (attribute, label, counts[label], canonical_labels[normalised])
                )
    assert len(expected) == 5
    assert_rows_equal(find_label_variants(users), expected)


def test_label_matching_trims_whitespace_but_keeps_zero_width_characters(spark):
    variants = ["email\t", "\u00a0Email"]
    non_variants = ["em\u200bail", "e mail", "\u00e9mail"]
    users = table(
        spark, "app_users", "channel", *zip(["email"] * 2 + variants + non_variants)
    )
    actual = rows(find_label_variants(users), "label", "usual_label")
    assert_rows_equal(actual, [(label, "email") for label in variants])


def test_flags_volume_drops_and_spikes_but_not_normal_days(spark):
    volumes = [20, 22] * 7 + [0, 25, 60]
    dates = [
        f"2026-01-{day:02}"
        for day, count in enumerate(volumes, 1)
        for _ in range(count)
    ]
    users = table(spark, "app_users", "platform", ["ios"])
    columns = "user_id event_name received_at"
    events = table(spark, "app_events", columns, *((1, "visit", day) for day in dates))
    daily_rows = sorted(flag_anomalies(daily_volumes(users, events)).collect())
    assert [row.events for row in daily_rows] == volumes
    assert [row.alert for row in daily_rows] == [None] * 14 + ["drop", "none", "spike"]
    assert (daily_rows[14].expected, daily_rows[14].spread) == (21, 1)
