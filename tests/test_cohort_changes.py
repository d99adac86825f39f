import re

from aerocohort.operators.cohorts import count_cohort_changes
from aerocohort.sources.workspace import materialise, create_small_df
from tests.comparison import assert_same_rows

SCHEMA = "unique_id bigint, train_validation_set int, cohort_type string, value double"


def test_rows_are_partitioned_by_reading_id_and_compared_per_cohort(spark, capsys):
    def make_version(*rows):
        unchanged_df = spark.range(100, 30_100).selectExpr(
            "id", "2", "'training'", "1D"
        )
        rows = create_small_df(spark, rows, SCHEMA).union(unchanged_df)
        return materialise(
            rows.selectExpr("*", "'noon' AS timestamp_utc", "1D AS x", "2D AS y")
        )

    old_df = make_version(
        (1, 0, "training", 5.0), (1, 1, "training", 5.0), (2, 0, "training", None)
    )
    new_df = make_version(
        (1, 0, "training", 6.0), (1, 1, "validation", 6.0), (2, 0, "training", None)
    )
    changes_df = count_cohort_changes(old_df, new_df)
    changes_df.explain()
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+_id#.*), \d+\)", capsys.readouterr().out
    )
    assert len(shuffle_keys) == 2 and not any("," in key for key in shuffle_keys)
    expected = [
        (0, "training", 0, 0, 1, 1, 2),
        (1, "training", 0, 1, 0, 0, 0),
        (1, "validation", 1, 0, 0, 0, 1),
        (2, "training", 0, 0, 0, 30_000, 30_000),
    ]
    assert_same_rows(changes_df, expected)
