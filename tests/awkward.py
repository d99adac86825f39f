"""Synthetic, deliberately malformed rows that cover the edge cases of every rule."""

import math
from datetime import datetime, timedelta
from itertools import count

from aerocohort.settings import AOD, LANDCOVER, NIGHTLIGHT, POPULATION, SURFACE, WEATHER
from aerocohort.sources.schemas import TEXT_COLUMNS
from tests.builders import (
    make_bucket_file,
    format_iso_timestamp,
    make_message,
    make_pixel,
    reading,
    make_text_reading,
)

TIMESTAMP_STRINGS = (
    "2022-03-04T05:06:07.8Z",
    "2022-03-04T05:06:07.123456Z",
    "2022-03-04T05:06:07Z",
    "2022-03-04T05:06:07.000Z",
    "2022-03-13T02:30:00Z",
    "2022-11-06T04:00:00Z",
    "2022-11-06T05:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2022-03-04T24:00:00Z",
    "2022-03-04T23:59:60Z",
    "2022-02-30T00:00:00Z",
    "2022-03-04T05:06:07Z\n",
    " 2022-03-04T05:06:07Z",
    "2022-03-04T05:06:07+00:00",
    "2022-03-04T00:06:07.9+14:00",
    "2022-03-04 05:06:07Z",
    "2022-03-04",
    None,
)
NUMERIC_STRINGS = ("0", "-0", "500", "500.01", "5e2", "+.5", "7.", " 7 ")
NUMERIC_STRINGS += ("\t7", "7\n", "7d", "0x7", "1e999")
NAMES = (
    "",
    " ",
    "a\rb",
    'say "hi"',
    "back\\",
    "x,y\r\n",
    "NA",
    "é",
    "é",
    "￮",
    "😀",
    None,
)
NAMES += ('"', "\r\n", "#1", "a\0b", "\ufeffmark")
COORDINATES = (
    (180.0, 5.0),
    (-180.0, 5.0),
    (179.9996, 5.0),
    (-179.9996, 5.0003),
    (0.0, 90.0),
    (135.0, 89.9997),
    (-45.0, 89.9996),
    (-0.0, 0.0),
    (0.0, -0.0),
    (400.0, 95.0),
    (math.inf, 1.0),
    (1.0, math.nan),
)


def _readings() -> list[dict]:
    ids, day = count(1), datetime(2022, 3, 4)
    rows = [
        reading(next(ids), utc, local=local)
        for utc, local in zip(TIMESTAMP_STRINGS, reversed(TIMESTAMP_STRINGS))
    ]
    rows += [reading(next(ids), utc) for utc in TIMESTAMP_STRINGS]
    values = (0.0, -0.0, 500.0, 500.001, -1e-9, math.inf, -math.inf, math.nan, None)
    rows += [
        reading(next(ids), format_iso_timestamp(day), value=value) for value in values
    ]
    rows += [
        reading(
            next(ids), format_iso_timestamp(day), location=n, city=n, country=n, unit=n
        )
        for n in NAMES
    ]
    list_strings = ("[XA,XA]", "[,XC]", "(XA)", "XA", "[", "[]", "[A,,A, A]", "😀XA😀")
    rows += [
        reading(next(ids), format_iso_timestamp(day), city=text, country=text)
        for text in list_strings
    ]
    for index, (x, y) in enumerate(COORDINATES):
        for hour in range(0, 28, 2):
            source_type = "other" if index % 2 else "government"
            value = 30.0 + hour * hour % (index + 5)
            fields = {"x": x, "y": y, "value": value, "sourcetype": source_type}
            utc = format_iso_timestamp(day + timedelta(hours=hour))
            rows.append(
                reading(next(ids), utc, location=f"Edge {index // 2}", **fields)
            )
    return rows + rows[::3]


def _messages() -> list[dict]:
    ids = count(1)
    valid_json = make_message(0)["payload"]
    payloads = (
        f"{valid_json} x",
        valid_json + valid_json,
        f"[{valid_json}]",
        f" {valid_json}\n",
    )
    payloads += ("{}", "null", "7", " ", None)
    rows = [make_message(next(ids), payload=payload) for payload in payloads]
    values = ("12", True, [1], {"value": 1}, -5, 1e3)
    rows += [make_message(next(ids), 2, value=value) for value in values]
    rows += [
        make_message(next(ids), 40 + n, utc=utc)
        for n, utc in enumerate(TIMESTAMP_STRINGS)
    ]
    rows += [
        make_message(next(ids), 900 + n, location=name) for n, name in enumerate(NAMES)
    ]
    rows += [
        make_message(next(ids), 3, coordinates="here"),
        make_message(next(ids), 4, date="today"),
    ]
    boundaries = (
        "2024-06-08T00:00:00Z",
        "2024-06-07T23:59:59.999Z",
        "2024-06-08T03:00:00Z",
    )
    boundaries += (
        "2024-06-08T06:00:00.001Z",
        "2024-06-10T00:00:00Z",
        "2024-06-10T00:00:00.001Z",
    )
    rows += [
        make_message(next(ids), 950 + n, utc=utc, location="Edge")
        for n, utc in enumerate(boundaries)
    ]
    return rows + rows[::3]


def build_edge_case_tables() -> dict[str, list[dict]]:
    header = ",".join(TEXT_COLUMNS)
    records = '\n1,"a\r\n""b"",",\\\n' + "," * 10 + "\n"
    forecast_times = ("2022-03-03T18:00", "2022-03-04T06:00", "2022-03-04T12:00:01")
    times = ("2022-03-03T23:59:59.999", "2022-03-04T00:00", "2022-03-05T23:59:59.999")
    times += (
        "2022-03-06T00:00",
        "2022-03-11T23:00",
        "2022-04-02T12:00",
        "2022-04-03T00:00",
    )
    return {
        "readings": _readings(),
        "reading_feed": _messages(),
        "reading_texts": [
            *(make_text_reading(1, value=text) for text in NUMERIC_STRINGS),
            *(
                make_text_reading(2, coordinates=f"{{latitude={n}, longitude=1e3}}")
                for n in NUMERIC_STRINGS
            ),
            *(
                make_text_reading(3, date=f"{{utc={ts}, local={TIMESTAMP_STRINGS[0]}}}")
                for ts in TIMESTAMP_STRINGS
            ),
            *(
                make_text_reading(4, date=f"{{utc={TIMESTAMP_STRINGS[0]}, local={ts}}}")
                for ts in TIMESTAMP_STRINGS
            ),
        ],
        "bucket_files": [
            make_bucket_file(f"results/cohorts/{name}.csv", f"{header}\n{records}")
            for name in (
                "_hidden",
                ".dot/a+b %20c",
                "../../up",
                "x:y[1]*",
                "a//b",
                "year=1/é",
            )
        ],
        "aod_pixels": [
            *(make_pixel(AOD, time, str(100 * n)) for n, time in enumerate(times)),
            *(make_pixel(AOD, times[1], text) for text in NUMERIC_STRINGS),
            make_pixel(AOD, "1969-12-31T12:00", "7"),
            make_pixel(AOD, times[1], "7", x=math.nan),
        ],
        "surface_pixels": [
            make_pixel(SURFACE, t, str(n), "masked", "3") for n, t in enumerate(times)
        ]
        + [make_pixel(SURFACE, times[1], "90", "90", None)],
        "nightlight_pixels": [
            make_pixel(NIGHTLIGHT, time, str(n * n)) for n, time in enumerate(times)
        ],
        "weather_pixels": [
            make_pixel(
                WEATHER, time, str(n), "50", "0", "0", str(n * n), "-2", x=x, y=y
            )
            for n, time in enumerate(forecast_times)
            for x, y in ((10.0, 20.0), COORDINATES[0])
        ],
        "population_pixels": [
            make_pixel(POPULATION, time, "40.5", x=x, y=y)
            for x, y in (
                *COORDINATES,
                (179.99, 5.0),
                (-179.99, 5.0),
                (100.0, 89.99),
                (-80.0, 89.98),
            )
            for time in ("2020-01-01", "2023-01-01")
        ],
        "landcover_pixels": [
            make_pixel(LANDCOVER, "2019-01-01", text) for text in NUMERIC_STRINGS
        ],
    }
