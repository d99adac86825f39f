from datetime import date, datetime

from pyspark.sql.functions import col, struct, when

from aerocohort.functions import instants
from aerocohort.functions.geo import point_to_cell, is_finite_point
from aerocohort.functions.in_sql import register_functions
from aerocohort.functions.lists import list_entries
from aerocohort.functions.numbers import is_finite, parse_number
from aerocohort.functions.printed import parse_coordinates, parse_date
from aerocohort.plans.analysts import sql_text_report
from aerocohort.settings import AOD
from aerocohort.sources.inputs import Inputs
from tests.builders import make_pixel, make_text_reading
from tests.comparison import assert_same_rows, collect_rows


def test_sql_functions_match_column_functions(spark, awkward_dir, capsys):
    register_functions(spark)
    date_fields = parse_date(col("date"))
    point = parse_coordinates(col("coordinates"))
    texts_df = Inputs(spark, awkward_dir).reading_texts()
    texts_df = texts_df.withColumns({"x": point["longitude"], "y": point["latitude"]})
    text_exprs = {
        "parse_number(value)": parse_number(col("value")),
        "printed_instant(date)": instants.parse_instant(date_fields["utc"]),
        "printed_local_instant(date)": instants.parse_local_instant(
            date_fields["local"]
        ),
        "printed_place(coordinates)": when(is_finite_point(), struct("x", "y")),
        "list_entries(city)": list_entries(col("city")),
    }
    cell = point_to_cell(463.83, "longitude")["cell_x"]
    pixel_exprs = {
        "from_epoch_millis(time)": instants.from_epoch_millis(col("time")),
        "utc_day(from_epoch_millis(time))": instants.day_of_epoch_millis(col("time")),
        "grid_cell(longitude, 463.83)": when(is_finite(col("longitude")), cell),
    }
    for df, exprs in (
        (texts_df, text_exprs),
        (Inputs(spark, awkward_dir).pixels(AOD), pixel_exprs),
    ):
        assert collect_rows(df.selectExpr(*exprs)) == collect_rows(
            df.select(*exprs.values())
        )
        df.selectExpr(*exprs).explain()
    assert "Python" not in capsys.readouterr().out


def test_monthly_report_matches_hand_computed_values(spark, tables):
    text_readings = [
        make_text_reading(
            1, date="{utc=2023-04-01T00:00:00Z, local=null}", value=" 1.0E1 "
        ),
        make_text_reading(2, date="{utc=2023-04-30T23:59:59Z, local=x}", value="-999"),
        make_text_reading(
            3, value="NaN", coordinates="{latitude=20.5, longitude=null}"
        ),
        make_text_reading(
            4, date="{utc=2023-02-30T00:00:00Z, local=x}", value="{}", coordinates="{}"
        ),
    ]
    april_bounds = datetime(2023, 4, 1), datetime(2023, 4, 30, 23, 59, 59)
    assert_same_rows(
        sql_text_report(spark, tables(reading_texts=text_readings)),
        [
            ("pm25", date(2023, 4, 1), 3, 2, 1, -494.5, *april_bounds),
            ("pm25", None, 1, 0, 0, *[None] * 3),
        ],
    )


def test_custom_query_supports_joins_and_literal_braces(spark, tables):
    input_dir = tables(
        reading_texts=[
            make_text_reading(1),
            make_text_reading(2),
            make_text_reading(3, coordinates="{}"),
        ],
        aod_pixels=[make_pixel(AOD, "2023-04-05T23:00", "1e2", x=10.25, y=20.5)],
    )
    query = """
        SELECT unique_id, parse_number(optical_depth_047) AS aod
        FROM Reading_Texts JOIN aod_pixels
            ON grid_cell(printed_longitude(coordinates), 1000) = grid_cell(longitude, 1000)
            AND utc_day(printed_instant(date)) = utc_day(from_epoch_millis(time))
        WHERE coordinates != '{}' -- readings without a place
        ORDER BY unique_id DESC;
    """
    assert collect_rows(sql_text_report(spark, input_dir, query)) == [
        (2, 100.0),
        (1, 100.0),
    ]
    assert not spark.catalog.tableExists("reading_texts")
