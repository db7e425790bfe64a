from datetime import date
from decimal import Decimal

from liftwise.plans.raw_export import load_export
from liftwise.sources.versioned import VersionedFolder
from tests.support import assert_rows_equal, rows, table

# Synthetic payment lines, most deliberately invalid, and their rejection reasons (None if valid).
CSV_LINE_CASES = [
    ("1,5,2026-01-31,9.5,basic", None),
    ('"2","","2024-02-29","-0.01","a ""b"", c"', None),
    ("3,,,, padded ", None),
    ("4,5,2026-02-30,1,basic", "bad_time"),
    ("04,5,2026-02-28,1,basic", None),
    ("001,5,2026-01-31,9.5,plus", "repeated_id"),
    ("", "bad_shape"),
    ("5,5,2026-01-31,1", "bad_shape"),
    ("5,5,2026-01-31,1,basic,", "bad_shape"),
    ('5,5,2026-01-31,1,"basic', "bad_shape"),
    ('5,5,2026-01-31,1,ba"sic', "bad_shape"),
    (",5,2026-01-31,1,basic", "bad_id"),
    ("5, 5,31.01.2026,x,basic", "bad_id"),
    ("5,5,2026-1-31,x,basic", "bad_time"),
    ('5,5,2026-01-31,"1,50",basic', "bad_amount"),
    ("5,5,2026-01-31,1.505,basic", "bad_amount"),
]


def test_every_line_is_loaded_or_quarantined_with_first_validation_error(
    spark, tmp_path
):
    csv_lines = ["any header", *(text for text, _ in CSV_LINE_CASES)]
    line_rows = (
        ("payments.csv", line_no, text) for line_no, text in enumerate(csv_lines, 1)
    )
    lines_df = table(
        spark, "payments_csv_lines", "file_name line_no line_text", *line_rows
    )
    output = VersionedFolder(spark, str(tmp_path))
    load_export({"payments": lines_df.limit(3)}, output)
    load_export({"payments": lines_df}, output)
    assert_rows_equal(
        output.current().read("payments"),
        [
            (1, 5, date(2026, 1, 31), Decimal("9.50"), "basic", 2),
            (2, None, date(2024, 2, 29), Decimal("-0.01"), 'a "b", c', 3),
            (3, None, None, None, " padded ", 4),
            (4, 5, date(2026, 2, 28), Decimal("1.00"), "basic", 6),
        ],
    )
    quarantined_rows = rows(
        output.current().read("payments_quarantine"), "line_text", "reason"
    )
    assert_rows_equal(quarantined_rows, [line for line in CSV_LINE_CASES if line[1]])
