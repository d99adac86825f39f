import logging
from datetime import date, datetime, timedelta

import numpy as np

from aerocohort.plans.forecasts import next_day_forecast
from aerocohort.settings import AOD
from tests.builders import format_iso_timestamp, make_pixel, reading
from tests.comparison import assert_same_rows, collect_rows


def test_forecast_outperforms_training_mean_baseline(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "aerocohort")
    forecasts = next_day_forecast(spark, data_dir).toPandas()
    mae = forecasts[["forecast", "baseline"]].sub(forecasts.value, axis=0).abs().mean()
    assert (
        mae.forecast <= 0.75 * mae.baseline and forecasts.forecast.between(0, 500).all()
    )
    assert "Set 0: forecast MAE" in caplog.text


def test_forecast_does_not_leak_same_day_or_future_data(spark, tables):
    def run_forecast(future_value: float) -> list[tuple]:
        """Forecast with all data set to ``future_value`` from day 61. Validation starts on day 59 (March 1)."""
        days = [*range(62), 63, 151]
        values = np.where(
            np.array(days) < 61, [10.0 + day % 7 for day in days], future_value
        )
        timestamps = [datetime(2023, 1, 1) + timedelta(days=day) for day in days]
        input_dir = tables(
            readings=[
                reading(n, format_iso_timestamp(ts), value=v)
                for n, ts, v in zip(days, timestamps, values)
            ],
            aod_pixels=[
                make_pixel(AOD, ts.isoformat(), str(v))
                for ts, v in zip(timestamps, values)
            ],
        )
        return sorted(collect_rows(next_day_forecast(spark, input_dir).drop("value")))

    first_run = run_forecast(20.0)
    baseline = np.mean([10.0 + day % 7 for day in range(1, 59)])
    expected = [(date(2023, 3, day), 11.0 + day, baseline) for day in (1, 2, 3)]
    assert_same_rows([row[3:6] for row in first_run], expected)
    assert_same_rows(run_forecast(400.0), first_run)
