"""Ad hoc SQL queries over the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from aerocohort.functions.in_sql import register_functions
from aerocohort.settings import COLLECTIONS
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.schemas import SCHEMAS, pixel_table_name

MONTHLY_REPORT_SQL = """
    WITH parsed AS (
        SELECT parameter, printed_instant(date) AS instant, parse_number(value) AS number,
               printed_place(coordinates) AS place
        FROM reading_texts
    )
    SELECT parameter, trunc(utc_day(instant), 'month') AS month_start,
           count(*) AS row_count, count(number) AS numbers, count(DISTINCT place) AS places,
           avg(number) AS mean_value, min(instant) AS first_at, max(instant) AS last_at
    FROM parsed
    GROUP BY parameter, month_start
"""


def sql_text_report(
    spark: SparkSession, data_dir: str, query: str = MONTHLY_REPORT_SQL
) -> DataFrame:
    """Run a SQL query over the raw input tables. Defaults to a monthly report.

    The query references tables by their names in the data directory, and may use the functions in
    ``aerocohort.functions.in_sql``. Existing views in the session are left unchanged.
    """
    register_functions(spark)
    inputs = Inputs(spark, data_dir)
    query_tokens = set(re.findall(r"\w+", query.lower()))
    collections = {
        pixel_table_name(collection): collection for collection in COLLECTIONS
    }
    tables = {
        name: (
            inputs.pixels(collections[name])
            if name in collections
            else inputs.table(name)
        )
        for name in (*SCHEMAS, *collections)
        if name in query_tokens and inputs.stored_types(name)
    }
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = re.sub(r"[{}]", r"\g<0>\g<0>", query.rstrip().removesuffix(";"))
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
