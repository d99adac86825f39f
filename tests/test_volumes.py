"""Compare approximate quantiles and distinct counts with exact results."""

import math
from collections import defaultdict

import numpy as np

from aerocohort.plans.volumes import approx_lookup_counts, approx_value_quantiles
from aerocohort.sources.stored import StoredTable
from tests.builders import reading
from tests.comparison import collect_rows, run_sql


def test_approx_quantiles_are_within_rank_error_bound(spark, awkward_dir):
    values_by_group = defaultdict(list)
    readings = (
        run_sql("dated_readings", awkward_dir)
        .select(["parameter", "unit", "value"])
        .drop_null()
    )
    for parameter, unit, value in collect_rows(readings):
        if 0 <= value < math.inf:
            values_by_group[parameter, unit].append(value)
    estimates = collect_rows(approx_value_quantiles(spark, awkward_dir))
    assert len(estimates) == 6 * len(values_by_group)
    for parameter, unit, percentile, count, estimate in estimates:
        values = np.array(values_by_group[parameter, unit])
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_lookup_counts_are_within_tolerance_for_every_period(
    spark, tables, awkward_dir, output
):
    high_cardinality_readings = [reading(10**6 + i, x=i / 1000) for i in range(20_000)]
    input_dir = tables(awkward_dir, readings=high_cardinality_readings)
    lookups_by_period = defaultdict(set)
    for x, y, day in collect_rows(
        run_sql("clean_readings", input_dir).select(["x", "y", "day"])
    ):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            lookups_by_period[period].add((x, y, day))
    estimates = collect_rows(approx_lookup_counts(spark, input_dir, output))
    assert sorted(row[0] for row in estimates) == sorted(lookups_by_period)
    for period, first_day, last_day, place_count, place_day_count in estimates:
        days = [day for _, _, day in lookups_by_period[period]]
        assert (first_day, last_day) == (min(days), max(days))
        distinct_places = {place_day[:2] for place_day in lookups_by_period[period]}
        for estimate, exact in (
            (place_count, len(distinct_places)),
            (place_day_count, len(days)),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
    max_sketch_size_df = (
        StoredTable(spark, f"{output}/monthly_lookups")
        .read()
        .selectExpr("max(length(places))")
    )
    assert max_sketch_size_df.first()[0] < 40_000
