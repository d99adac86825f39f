from datetime import date

import pytest

from aerocohort.cli import main
from aerocohort.jobs import discover_jobs
from aerocohort.settings import AOD, DEFAULTS, Settings
from tests.builders import make_pixel, reading, make_text_reading
from tests.comparison import collect_rows


@pytest.fixture
def data(tables):
    """Create input tables with training up to 2023-03-15 and validation up to 2023-06-15."""
    timestamps = [
        "2023-01-01T00:00:00Z",
        "2023-03-14T23:59:59.999Z",
        "2023-06-15T00:00:00Z",
    ]
    return tables(
        readings=[reading(unique_id, utc) for unique_id, utc in enumerate(timestamps)],
        reading_texts=[make_text_reading(1), make_text_reading(2, parameter="pm10")],
        aod_pixels=[make_pixel(AOD, "2023-01-02", "100")],
    )


@pytest.fixture
def run_job(spark, data, tmp_path):
    """Return a helper that runs a job with the given parameters and reads back its output."""

    def run(name, *parameters):
        options = [arg for parameter in parameters for arg in ("--set", parameter)]
        main(["job", name, "--data", data, "--result", str(tmp_path / name), *options])
        return spark.read.parquet(str(tmp_path / name))

    return run


def test_job_reads_stage_output(data, output, run_job, capsys):
    main(["run", "cohorts", "--data", data, "--output", output, "--window-count", "1"])
    assert "Stages run: windows, cohorts" in capsys.readouterr().out
    bounds_df = run_job(
        "cohort_date_bounds", f"cohort_table={output}/cohorts", "date_column=day"
    )
    assert collect_rows(bounds_df) == [(date(2023, 1, 1), date(2023, 3, 14))]


def test_job_parameters_are_parsed_as_declared_types(run_job):
    assert run_job("source_quality_profile", "as_of=2023-02-01").first().future == 2
    assert run_job("filter_cities", "cities=Town").count() == 3
    assert run_job("filter_countries", 'countries=["XB", "XC"]').count() == 0
    assert run_job("filter_pollutant", "pollutant=25").count() == 1
    aod_json = '{"name": "aod", "bands": ["optical_depth_047"], "resolution_m": 1000}'
    assert (
        run_job("normalise_samples", f"collection={aod_json}").first().optical_depth_047
        == 100
    )
    assert run_job("sample_variable", "collection=aod").first().optical_depth_047 == 100


@pytest.mark.parametrize(
    ("job", "parameter", "mentions"),
    [
        ("filter_cities", "colour=red", "colour"),
        ("nearest_monitors", "count=few", "count"),
        ("normalise_samples", "collection=ozone", "ozone"),
    ],
)
def test_error_message_identifies_invalid_parameter(run_job, job, parameter, mentions):
    with pytest.raises(SystemExit, match=mentions):
        run_job(job, parameter)


def test_cli_options_override_settings_file(tmp_path, capsys):
    settings = DEFAULTS.with_split(window_count=1).with_bands(AOD.bands)
    (tmp_path / "study.json").write_text(settings.to_json())
    main(["settings", "--settings", str(tmp_path / "study.json"), "--pollutant", "o3"])
    assert Settings.from_json(capsys.readouterr().out) == settings.for_pollutant("o3")


def test_jobs_are_listed_and_described(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["jobs", "nearest_monitors"])
    assert "radius_m = 50000" in capsys.readouterr().out
