"""Tests that a step drops only its own intermediate scratch tables when it finishes."""

import pytest

from aerocohort.sources.workspace import materialise, releases_scratch, temporary_tables
from tests.comparison import assert_same_rows


@releases_scratch
def add_two(numbers):
    intermediate_df = materialise(numbers.selectExpr("id + 1 AS id"))
    return materialise(intermediate_df.selectExpr("id + 1 AS id"))


def test_step_retains_only_input_and_result_tables(spark, count_scratch):
    input_df = materialise(spark.range(2))
    result_df = add_two(input_df)
    assert count_scratch() == 2
    assert_same_rows(input_df.union(result_df), [(0,), (1,), (2,), (3,)])


def test_outer_step_drops_nested_step_results(spark, count_scratch):
    result_df = releases_scratch(lambda: add_two(add_two(spark.range(1))))()
    assert count_scratch() == 1
    assert_same_rows(result_df, [(4,)])


def test_unmaterialised_result_raises_and_skips_cleanup(spark, count_scratch):
    with pytest.raises(ValueError, match="must return a table that it materialised"):
        releases_scratch(lambda: materialise(spark.range(1)).distinct())()
    assert count_scratch() == 1


def test_failed_step_retains_only_input_table(spark, count_scratch):
    @releases_scratch
    def fail_with_timeout(numbers):
        add_two(numbers)
        raise TimeoutError

    input_df = materialise(spark.range(1))
    with pytest.raises(TimeoutError):
        fail_with_timeout(input_df)
    assert count_scratch() == 1
    assert_same_rows(input_df, [(0,)])


def test_temporary_tables_context_drops_only_its_own_tables_on_exit(
    spark, count_scratch
):
    with temporary_tables():
        outer_df = materialise(spark.range(3))
        with temporary_tables():
            assert materialise(outer_df.filter("id > 0")).count() == 2
        assert (count_scratch(), outer_df.count()) == (1, 3)
    assert count_scratch() == 0
