import pytest
from aerocohort.operators import joins
from aerocohort.plans.stages import run_all_stages
from aerocohort.settings import AOD, DEFAULTS
from tests.builders import make_pixel, reading
from tests.comparison import assert_same_rows

SINGLE_SPLIT_SETTINGS = DEFAULTS.with_split(window_count=1).with_bands(AOD.bands)


@pytest.fixture
def mostly_fixed(tables):
    """Create 200 training readings at a fixed station and 60 at distinct mobile locations."""
    longitudes = [10.0] * 200 + [11.0 + offset for offset in range(60)]
    readings = [
        reading(n, "2023-01-01T00:00:00Z", x=x) for n, x in enumerate(longitudes)
    ]
    latest_reading = reading(999, "2023-06-15T00:00:00Z")
    return tables(
        readings=[*readings, latest_reading],
        aod_pixels=[make_pixel(AOD, "2023-01-01", "100")],
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record how many cohort rows each join shuffles when not all locations can be broadcast."""
    original_join, row_counts = joins.shuffle_join, []

    def count_then_join(left_df, *args):
        if "unique_id" in left_df.columns:
            row_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "shuffle_join", count_then_join)
    return row_counts


def test_band_means_join_shuffles_only_infrequent_locations(
    spark, mostly_fixed, shuffled
):
    summary_df = run_all_stages(spark, mostly_fixed, SINGLE_SPLIT_SETTINGS).filter(
        "cohort_type = 'training'"
    )
    stats_df = summary_df.select(
        "cohort_rows", "feature_rows", "places", "complete_rows", "mean_aod"
    )
    assert_same_rows(stats_df, [(260, 260, 61, 200, 100.0)])
    assert shuffled == [60]
