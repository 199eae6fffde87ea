"""Tests for column expressions against Python's string, date and number handling."""

from __future__ import annotations

import sys
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourbook.functions import dates, ids, terms, text
from hourbook.operators.rollups import monthly_average
from hourbook.settings import Settings
from tests import model
from tests.support import assert_rows


def test_strip_matches_python_whitespace_handling(spark):
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    samples = [
        f"{chr(code)}a{chr(code)}b{chr(code)}" for code in [*range(0x3100), 0xFEFF]
    ]
    df = spark.createDataFrame([(sample,) for sample in samples], "value string")
    assert_rows(
        df.select("value", text.strip("value")),
        [(sample, sample.strip()) for sample in samples],
    )


def test_normalize_text(spark):
    samples = ["  ÑANDÚ\t\xa0Sur\n", "n\N{COMBINING TILDE}", "\x1f", ""]
    samples += ["ΟΔΟΣ Ά", "İß", "한글", "Øæ ﬁ"]
    df = spark.createDataFrame(
        [(sample,) for sample in [*samples, None]], "value string"
    )
    expected = [(sample, model.fold(sample)) for sample in samples]
    assert_rows(
        df.select("value", text.normalize_text("value")), [*expected, (None, None)]
    )


def test_monthly_average_matches_python_rounding(spark):
    hundredths_df = spark.range(-3_000, 60_000)
    totals_df = hundredths_df.selectExpr(
        "CAST(id / 100 AS DECIMAL(22,2)) AS total_hours"
    )
    for total_hours, average in monthly_average(totals_df, months=3).collect():
        assert average == round(float(total_hours) / 3, 1)


def test_strict_and_lenient_id_parsing(spark):
    expected = [
        *((client_id, 7, 7) for client_id in ("c7", "c007", "c 7", "c+7", "c7\xa0\n")),
        *(
            (client_id, None, None)
            for client_id in ("c", "x9", "C4", " c4", "", None, f"c{2**63}")
        ),
        *(("c12b3", None, 123), ("c1.5", None, 15), ("c-5", -5, 5), ("c1_0", None, 10)),
        *(("crm:4", None, 4), ("c1L", None, 1), ("c" + "0" * 30 + "3", 3, 3)),
        (f"c-{2**63}", -(2**63), None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "client_id string")
    assert_rows(df.select("*", ids.strict_number(), ids.lenient_number()), expected)


def test_inferred_type(spark):
    expected = [
        (" MANTENCION\t", "Paquete", "monthly"),
        ("mantención", None, "other"),
        ("mantencion anual", None, "other"),
        ("Proyecto\xa0", "Gran\nPAQUETE", "package"),
        ("proyecto", None, "other"),
        (None, "paquete", "other"),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "kind string, modality string"
    )
    assert_rows(df.select("*", terms.inferred_type()), expected)


def test_only_calendar_dates_are_valid_date_keys(spark):
    def parse_date_key(key: int) -> date | None:
        return model.iso_date(f"{key // 10000}-{key // 100 % 100:02}-{key % 100:02}")

    years = (-2026, 0, 999, 1000, 1582, 1900, 2000, 2024, 2026, 9999, 10000)
    keys = [year * 10000 + month_day for year in years for month_day in range(1400)] + [
        2**31 - 1,
        -(2**31),
    ]
    df = spark.createDataFrame([(key,) for key in [*keys, None]], "date_key int")
    expected = [
        (key, parse_date_key(key) is not None, parse_date_key(key)) for key in keys
    ]
    actual_df = df.select("*", dates.is_valid_date_key(), dates.to_date())
    assert_rows(actual_df, [*expected, (None, False, None)])


def test_working_days_between(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(25)]
    pairs = [(start, end) for start in days for end in days if start < end]
    df = spark.createDataFrame(pairs, "early date, late date")
    expected = [
        (a, b, int(np.busday_count(a + timedelta(days=1), b))) for a, b in pairs
    ]
    working_days = dates.working_days_between(F.col("early"), F.col("late"))
    assert_rows(df.select("*", working_days), expected)


@pytest.mark.parametrize(
    "run_date, trailing, current",
    [
        ("2026-05-01", "2026-02-01 to 2026-04-30", "2026-05-01 to 2026-05-31"),
        ("2024-05-31", "2024-02-01 to 2024-04-30", "2024-05-01 to 2024-05-31"),
        ("2026-01-15", "2025-10-01 to 2025-12-31", "2026-01-01 to 2026-01-31"),
        ("2025-12-31", "2025-09-01 to 2025-11-30", "2025-12-01 to 2025-12-31"),
        ("2024-03-01", "2023-12-01 to 2024-02-29", "2024-03-01 to 2024-03-31"),
    ],
)
def test_periods_are_derived_from_run_date(run_date, trailing, current):
    settings = Settings(date.fromisoformat(run_date))
    assert (str(settings.trailing_months), str(settings.current_month)) == (
        trailing,
        current,
    )
