from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, struct

from tallyhouse.functions import cells, epochs, periods
from tallyhouse.functions.columns import string_array
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.periods import Lookback
from tallyhouse.functions.wording import wording_of
from tallyhouse.settings import Calendar


def results(session, build_expr, inputs, sql_type="string") -> dict:
    df = session.createDataFrame([(value,) for value in inputs], f"value {sql_type}")
    return dict(df.select("value", build_expr("value")).collect())


CELL_CASES = {
    cells.parse_grouped_amount: {
        "1.234.567": 1234567,
        "1500.5": 15005,
        " -12.500 ": -12500,
        "9" * 16: int("9" * 16),
        **dict.fromkeys(
            ["9" * 17, "1,5", "+5", "1e3", "-", ".", "5\n", "\t5", "٥", "", None]
        ),
    },
    cells.parse_decimal_amount: {
        "1500.5": Decimal("1500.50"),
        " -0.01": Decimal("-0.01"),
        **dict.fromkeys(["1.234", "1.", ".5", "1.234.567", "9" * 17]),
    },
    cells.parse_quantity: {
        " 3 ": 3,
        "-" + "9" * 18: -int("9" * 18),
        **dict.fromkeys(["1.0", "1" * 19, "- 3", "N/A"]),
    },
    cells.parse_time: {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        **dict.fromkeys(
            ["2025-02-29", "2024-01-02 24:00", "2024-01-02 23:59:60", "2024-1-2", "-"]
        ),
        **dict.fromkeys(
            ["2024-01-02T03:04", " 2024-01-02", "2024-01-02\n", "0000-01-01"]
        ),
    },
    cells.parse_text: {
        " NA": " NA",
        "-": "-",
        "NONE": "NONE",
        "#N/A": None,
        "": None,
        "nan": None,
    },
}


@pytest.mark.parametrize("parse", CELL_CASES, ids=lambda parse: parse.__name__)
def test_cell_parsers_accept_only_exact_formats(strained, parse):
    expected = CELL_CASES[parse]
    assert results(strained, lambda name: parse(col(name)), expected) == expected


def test_epoch_unit_is_inferred_from_length(strained):
    expected = {
        1700000000: "2023-11-14 22:13:20",
        1700000000999: "2023-11-14 22:13:20",
        -999999999999: "1938-04-24 22:13:20",
        123: None,
        None: None,
    }
    assert results(strained, epochs.epoch_to_text, expected, "bigint") == expected


def test_text_to_epoch_requires_full_timestamp_and_handles_dst_gap(strained):
    expected = {
        "2024-03-10 02:30:00": 1710037800000,
        "2024-03-10 02:30": None,
        "soon": None,
    }
    assert results(strained, epochs.text_to_epoch, expected) == expected
    with pytest.raises(ValueError):
        epochs.text_to_epoch("value", "minutes")


def test_safe_division(spark):
    expected = {
        ("6", "3"): 2.0,
        ("0", "0"): 0.0,
        **dict.fromkeys(
            [("1", "0"), ("inf", "2"), ("2", "-inf"), ("NaN", "1"), ("x", "1")]
        ),
        **dict.fromkeys([("1e308", "1e-308"), (None, "1")]),
    }
    df = spark.createDataFrame(list(expected), "top string, bottom string")
    ratios_df = df.select(struct("*"), safe_divide("top", "bottom"))
    assert dict(ratios_df.collect()) == expected


def test_wording_strips_numbers_and_collapses_only_plain_spaces(spark):
    expected = {
        " Biaya  LABEL a1b 22 ": "biaya label",
        "a\tb c\t1": "a\tb",
        "7": "",
        None: None,
    }
    assert results(spark, wording_of, expected) == expected


def test_string_array_preserves_special_characters(spark):
    texts = ["plain (W)", "it's", "back\\slash", "${env:HOME}", "é🙂\n", ""]
    assert spark.range(1).select(string_array(texts)).first()[0] == texts


def test_month_ranges():
    assert periods.month_range("202411", "202502") == (
        "202411",
        "202412",
        "202501",
        "202502",
    )
    assert periods.month_range("2024-12", "2025-01", "%Y-%m") == ("2024-12", "2025-01")
    assert periods.month_range("202502", "202411") == ()
    assert periods.month_date_bounds(["202402", "202312"]) == (
        date(2023, 12, 1),
        date(2024, 2, 29),
    )


def get_covered_months(spark, lookback: Lookback, report_month: str) -> set[str]:
    months = string_array(periods.month_range("202201", "202612"))
    df = spark.range(1).withColumns(
        {"m": explode(months), "report_month": lit(report_month)}
    )
    return {row.m for row in df.filter(lookback.covers("m")).collect()}


def test_lookback_covers_twelve_calendar_months(spark):
    expected = set(periods.month_range("202303", "202402"))
    assert get_covered_months(spark, Lookback(), "202403") == expected


@pytest.mark.parametrize(
    "report_month", ["202401", "202403", "202404", "202503", "202505"]
)
def test_lookback_with_step_days_covers_the_month_of_each_offset(spark, report_month):
    first_day, _ = periods.month_date_bounds([report_month])
    expected = {
        f"{first_day - timedelta(days=30 * step):%Y%m}" for step in range(1, 13)
    }
    assert get_covered_months(spark, Lookback(step_days=30), report_month) == expected


@pytest.mark.parametrize(
    "day, months", [(1, ()), (1, ("202401", "202401")), (3, ("202401",))]
)
def test_rejects_calendar_that_would_duplicate_or_drop_rows(day, months):
    with pytest.raises(ValueError):
        Calendar(date(2024, 1, day), date(2024, 1, 2), months)
