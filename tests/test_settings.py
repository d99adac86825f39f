from datetime import date

import pytest

from aerocohort.settings import (
    AOD,
    DEFAULTS,
    Collection,
    FeatureSettings,
    FilterSettings,
    Settings,
    SplitSettings,
)


def test_settings_round_trip_through_json():
    settings = (
        DEFAULTS.for_pollutant("no2")
        .with_split(as_of=date(2022, 2, 3))
        .with_bands(["b3"])
    )
    assert Settings.from_json(settings.to_json()) == settings


def test_from_json_uses_defaults_for_omitted_fields():
    settings = Settings.from_json(
        '{"filters": {"enabled": ["cities"], "cities": ["Town"]}}'
    )
    assert settings == Settings(
        filters=FilterSettings(enabled=("cities",), cities=("Town",))
    )


def test_for_pollutant_updates_split_and_filter_settings():
    settings = DEFAULTS.for_pollutant("o3")
    assert (settings.split.pollutant, settings.filters.pollutant) == ("o3", "o3")


def test_with_bands_keeps_all_bands_of_matching_collections():
    assert DEFAULTS.with_bands(["b3", *AOD.bands]).band_means == [
        "optical_depth_047_mean",
        "b4_mean",
        "b3_mean",
        "b2_mean",
    ]


def test_feature_columns_are_deduplicated():
    features = FeatureSettings(core=("x", "city"), categorical=("city", "unit"))
    assert features.columns == ["value", "x", "city", "unit"]


@pytest.mark.parametrize(
    ("make", "error", "mentions"),
    [
        (lambda: FilterSettings(enabled=("pollutant", "colour")), ValueError, "colour"),
        (lambda: FilterSettings(enabled=("countries",)), ValueError, "no countries"),
        (lambda: FeatureSettings(core=("x", 7)), TypeError, "7"),
        (lambda: SplitSettings(window_count=0), ValueError, "window_count"),
        (lambda: Collection("haze", (), 100), ValueError, "haze"),
        (lambda: Collection("haze", ("a",), 100, period_days=0), ValueError, "period"),
    ],
)
def test_rejects_invalid_settings(make, error, mentions):
    with pytest.raises(error, match=mentions):
        make()
