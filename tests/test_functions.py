from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aerocohort.functions import geo, instants
from aerocohort.functions.lists import list_contains_any
from aerocohort.functions.numbers import parse_number
from aerocohort.sources.workspace import create_small_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, expected, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in expected], f"given {data_type}"
        )
        assert (
            dict(collect_rows(input_df.select("given", column_fn(F.col("given")))))
            == expected
        )

    return assert_outputs


def test_parse_number_accepts_only_finite_decimal_strings(check):
    valid = {"17.5": 17.5, " -2 ": -2.0, "+.5": 0.5, "7.": 7.0, "1.25E1": 12.5}
    invalid = ["", " ", "NA", "NaN", "Infinity", "1e999", "17,5", "<2"]
    invalid += ["1d", "0x1p3", "1 2", "e", "\t1"]
    check(parse_number, valid | dict.fromkeys([*invalid, "1\n", "--1", ".", None]))


def test_parse_instant_requires_valid_date_and_z_suffix(check):
    valid = {
        "2023-04-05T06:00:00Z": datetime(2023, 4, 5, 6),
        "2024-02-29T23:59:59.1234567Z": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    invalid = ["2023-02-29T00:00:00Z", "2023-04-05T24:00:00Z"]
    invalid += ["2023-04-05T06:00:00+00:00", "2023-04-05"]
    check(instants.parse_instant, valid | dict.fromkeys(invalid))
    check(
        instants.is_instant, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_local_timestamps_are_formatted_in_utc(check):
    check(
        lambda col: instants.format_with_offset(instants.parse_local_instant(col)),
        {
            "2023-04-05T01:30:00+05:30": "2023-04-04T20:00:00+0000",
            "2022-03-13T02:30:00.9Z": "2022-03-13T02:30:00+0000",
            "1969-12-31T16:29:59.5-07:30": "1969-12-31T23:59:59+0000",
            "2023-04-05T01:30:00+0530": None,
        },
    )


def test_utc_timestamps_are_formatted_with_microsecond_precision(check):
    check(
        instants.format_utc,
        {
            "2023-04-05T06:00:00Z": "2023-04-05T06:00:00.000000Z",
            "2023-04-05T06:00:00.5Z": "2023-04-05T06:00:00.500000Z",
            "2023-04-05T06:00:00.123456789Z": "2023-04-05T06:00:00.123456Z",
        },
    )


def test_epoch_milliseconds_round_down_and_never_overflow(check):
    days = {-1: date(1969, 12, 31), 86_399_999: date(1970, 1, 1), 2**62: None}
    check(instants.day_of_epoch_millis, days, "bigint")
    timestamps = {1500: datetime(1970, 1, 1, 0, 0, 1, 500_000), 2**62: None}
    check(instants.from_epoch_millis, timestamps, "bigint")


def test_list_contains_any_requires_exact_match_without_trimming(check):
    matching = dict.fromkeys(["[XA]", "[XB,XA]", "(XC)", "[XA,XC]"], True)
    non_matching = dict.fromkeys(
        ["[XZ, XA]", "[xa]", "XA", "[XAB]", "[]", "[", ""], False
    )
    check(
        lambda col: list_contains_any(col, ["XA", "XC"]),
        matching | non_matching | {None: None},
    )


def test_point_to_cell_floors_positive_and_negative_coordinates(spark):
    points_df = create_small_df(
        spark, [(0.001, -0.001), (-180.0, 90.0)], "x double, y double"
    )
    cells_df = points_df.withColumns(geo.point_to_cell(1000)).select(*geo.CELL_COLUMNS)
    assert_same_rows(cells_df, [(0, -1), (-20038, 10018)])
