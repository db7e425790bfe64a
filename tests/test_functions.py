import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from liftwise.functions import calendar, labels, numbers, significance


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_rounded_ratio_is_exact_near_rounding_boundaries(evaluate):
    cases = [
        (Decimal("2.01"), 2, 2, 1.01),
        (Decimal("-2.01"), 2, 2, -1.01),
        (Decimal("499999999.99"), 10**11, 2, 0.0),
        (1, 32, 4, 0.0313),
        (10**12 - 1, 32 * 10**12, 4, 0.0312),
        (2218, 3012, 4, 0.7364),
        (1, 0, 4, None),
    ]
    actual = evaluate(
        *(numbers.rounded_ratio(lit(a), lit(b), n) for a, b, n, _ in cases)
    )
    assert actual == [expected for *_, expected in cases]


def test_percent_text_rounds_half_away_from_zero(evaluate):
    cases = {
        1.07125 - 1: "7.13%",
        -0.00405: "-0.41%",
        -1e-9: "0.00%",
        12345.0: "1234500.00%",
    }
    assert evaluate(*(numbers.percent_text(lit(x)) for x in cases)) == list(
        cases.values()
    )


def test_null_or_invalid_input_returns_null(evaluate):
    null_double = lit(None).cast("double")
    expressions = [
        numbers.clamp(null_double, 0, 5),
        numbers.percent_text(null_double),
        numbers.ratio(lit(1), lit(0)),
        significance.two_sided_p_value(null_double),
        labels.map_labels(lit("Web"), {"web": 1}),
    ]
    assert evaluate(*expressions) == [None] * len(expressions)


def test_p_values_are_accurate_for_extreme_z_scores(evaluate):
    z_scores = [1e-9, 0.3, 1.959964, 6.0, 20.0, 37.0]
    actual = evaluate(
        *(significance.two_sided_p_value(lit(z)) for z in [*z_scores, -1.0, 37.1, 1e9])
    )
    expected = [*(math.erfc(z / math.sqrt(2)) for z in z_scores), 1.0, 0.0, 0.0]
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


def test_chi_square_is_accurate_for_billions_of_users(evaluate):
    a = 10**9
    b = 9 * 10**9
    c = 10**9 + 10**5
    d = 9 * 10**9 - 10**5
    total = a + b + c + d
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    expected = total * (abs(a * d - b * c) - total // 2) ** 2 / marginal_product
    statistic = significance.yates_chi_square(*map(lit, (a, a + b, c, c + d)))
    assert evaluate(statistic) == [pytest.approx(expected, rel=1e-9)]


def test_calendar_ignores_daylight_saving_gap(evaluate):
    before_gap, in_gap = (
        calendar.time_literal(datetime(2026, 3, 8, hour, 45)) for hour in (1, 2)
    )
    assert evaluate(
        calendar.hour_start(in_gap),
        calendar.week_start(in_gap),
        calendar.seconds_between(before_gap, in_gap),
        calendar.time_bucket(in_gap, 1800) - calendar.time_bucket(before_gap, 1800),
    ) == [datetime(2026, 3, 8, 2), date(2026, 3, 2), 3600, 2]
