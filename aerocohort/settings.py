"""Study configuration: time windows, filters, imagery and model columns."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any, Self

TARGET_POLLUTANT = "pm25"
POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co", "bc")

# Concentrations in µg/m³: the maximum plausible reading and the daily mean limit.
EXTREME_VALUE_THRESHOLD = 500.0
DAILY_LIMIT = 35.0

# The archive's start date and the date of the cutover to the live feed. Using the latter as the
# default as-of date keeps reruns reproducible.
ARCHIVE_START_DATE = date(2021, 1, 1)
ARCHIVE_END_DATE = date(2024, 6, 1)

# All filters, in the order in which they are applied and reported.
FILTER_NAMES = (
    "pollutant",
    "coordinates",
    "extreme",
    "non_negative",
    "countries",
    "cities",
)


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting a pollutant's date range into training and validation windows.

    Validation windows are ``sampled_months`` long and ``window_months`` apart, counting back from
    the latest reading up to ``as_of``. Each training window covers all data before its validation
    window.
    """

    pollutant: str = TARGET_POLLUTANT
    as_of: date = ARCHIVE_END_DATE
    window_months: int = 12
    sampled_months: int = 3
    window_count: int = 3

    def __post_init__(self) -> None:
        for name in ("window_months", "sampled_months", "window_count"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )


@dataclass(frozen=True)
class FilterSettings:
    """The names of the enabled filters and their parameters."""

    enabled: tuple[str, ...] = ("pollutant", "coordinates", "extreme", "non_negative")
    pollutant: str = TARGET_POLLUTANT
    countries: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    extreme_value: float = EXTREME_VALUE_THRESHOLD

    def __post_init__(self) -> None:
        unknown = [name for name in self.enabled if name not in FILTER_NAMES]
        if unknown:
            raise ValueError(
                f"Unknown filters {unknown}; choose from {list(FILTER_NAMES)}"
            )
        for name in ("countries", "cities"):
            if name in self.enabled and not getattr(self, name):
                raise ValueError(f"The {name} filter is on, but no {name} are given")


@dataclass(frozen=True)
class FeatureSettings:
    """The cohort columns included in the model table. Categorical columns are also encoded."""

    target: str = "value"
    core: tuple[str, ...] = ("x", "y", "city", "country", "sourcetype", "mobile")
    categorical: tuple[str, ...] = ("city", "country", "sourcetype")

    def __post_init__(self) -> None:
        names = (self.target, *self.core, *self.categorical)
        invalid_names = [name for name in names if not isinstance(name, str)]
        if invalid_names:
            raise TypeError(f"Feature names must be text, unlike {invalid_names}")

    @property
    def columns(self) -> list[str]:
        """The target and feature column names, without duplicates."""
        return list(dict.fromkeys((self.target, *self.core, *self.categorical)))


@dataclass(frozen=True)
class Collection:
    """A raster collection, treated as static (time-invariant) when ``period_days`` is None."""

    name: str
    bands: tuple[str, ...]
    resolution_m: float
    period_days: int | None = None
    holds_classes: bool = False

    def __post_init__(self) -> None:
        if not self.bands or self.resolution_m <= 0:
            raise ValueError(
                f"Collection {self.name} needs bands and a positive resolution"
            )
        if self.period_days is not None and self.period_days < 1:
            raise ValueError(
                f"The period of collection {self.name} must be at least a day"
            )


# The standard collections with their bands, resolutions and sampling periods.
AOD = Collection("aod", ("optical_depth_047",), resolution_m=1000, period_days=2)
SURFACE = Collection("surface", ("b4", "b3", "b2"), resolution_m=30, period_days=8)
NIGHTLIGHT = Collection("nightlight", ("avg_rad",), resolution_m=463.83, period_days=30)
WEATHER = Collection(
    "weather",
    (
        "temperature_2m_above_ground",
        "relative_humidity_2m_above_ground",
        "total_precipitation_surface",
        "total_cloud_cover_entire_atmosphere",
        "u_component_of_wind_10m_above_ground",
        "v_component_of_wind_10m_above_ground",
    ),
    resolution_m=27830,
    period_days=1,
)
POPULATION = Collection(
    "population", ("basic_demographic_characteristics",), resolution_m=1000
)
LANDCOVER = Collection(
    "landcover", ("discrete_classification",), resolution_m=100, holds_classes=True
)
COLLECTIONS = (AOD, SURFACE, NIGHTLIGHT, WEATHER, POPULATION, LANDCOVER)


def get_standard_collection(name: str) -> Collection:
    """Look up a collection in ``COLLECTIONS`` by name."""
    collections_by_name = {collection.name: collection for collection in COLLECTIONS}
    if name not in collections_by_name:
        raise ValueError(
            f"Unknown collection {name!r}; choose from {list(collections_by_name)}"
        )
    return collections_by_name[name]


@dataclass(frozen=True)
class Settings:
    """The full configuration for a study's windows, cohorts and model table."""

    split: SplitSettings = SplitSettings()
    filters: FilterSettings = FilterSettings()
    features: FeatureSettings = FeatureSettings()
    collections: tuple[Collection, ...] = COLLECTIONS

    @property
    def band_means(self) -> list[str]:
        """The ``<band>_mean`` column names for all bands."""
        return [
            f"{band}_mean"
            for collection in self.collections
            for band in collection.bands
        ]

    def with_bands(self, bands: Sequence[str]) -> Self:
        """Return a copy with only the collections that contain any of the given bands."""
        matching = (
            collection
            for collection in self.collections
            if set(collection.bands) & set(bands)
        )
        return replace(self, collections=tuple(matching))

    def for_pollutant(self, pollutant: str) -> Self:
        """Return a copy configured for the given pollutant."""
        return replace(
            self.with_split(pollutant=pollutant),
            filters=replace(self.filters, pollutant=pollutant),
        )

    def with_split(self, **overrides: Any) -> Self:
        """Return a copy with the given split settings overridden."""
        return replace(self, split=replace(self.split, **overrides))

    def to_json(self) -> str:
        """Serialise the settings to JSON that :meth:`from_json` can load."""
        return json.dumps(asdict(self), indent=2, default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse settings from JSON, using defaults for omitted fields."""
        config = json.loads(text, object_hook=_coerce_fields)
        section_types = {
            "split": SplitSettings,
            "filters": FilterSettings,
            "features": FeatureSettings,
        }
        for name in section_types.keys() & config.keys():
            config[name] = section_types[name](**config[name])
        if "collections" in config:
            config["collections"] = tuple(
                Collection(**item) for item in config["collections"]
            )
        return cls(**config)


def _coerce_fields(fields: dict[str, Any]) -> dict[str, Any]:
    coerced = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
    if "as_of" in coerced:
        coerced["as_of"] = date.fromisoformat(coerced["as_of"])
    return coerced


DEFAULTS = Settings()
