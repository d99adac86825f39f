"""Builders for synthetic test rows and small input tables."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerocohort.functions.geo import cell_degrees
from aerocohort.settings import COLLECTIONS, Collection
from aerocohort.sources.schemas import SCHEMAS, pixel_schema, pixel_table_name

TABLE_SCHEMAS = SCHEMAS | {
    pixel_table_name(item): pixel_schema(item) for item in COLLECTIONS
}


def format_iso_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.isoformat(timespec='milliseconds')}Z"


def reading(
    unique_id: int, utc: str | None = "2023-04-05T06:00:00.000Z", **fields
) -> dict:
    """Build a reading with valid defaults, overridden by ``fields``."""
    date = {"utc": utc, "local": fields.pop("local", utc)}
    coordinates = {
        "latitude": fields.pop("y", 20.0),
        "longitude": fields.pop("x", 10.0),
    }
    return {
        "unique_id": unique_id,
        "date": date,
        "parameter": "pm25",
        "location": "Mill",
        "value": 12.0,
        "unit": "µg/m³",
        "city": "[Town]",
        "country": "[XA]",
        "coordinates": coordinates,
        "sourcename": "Office",
        "sourcetype": "government",
        "mobile": "false",
    } | fields


def make_text_reading(unique_id: int, **fields) -> dict:
    return {
        "unique_id": unique_id,
        "date": "{utc=2023-04-05T06:00:00.000Z, local=2023-04-05T11:30:00+05:30}",
        "parameter": "pm25",
        "location": "Mill",
        "value": "12",
        "city": "[Tavrenmoor]",
        "country": "[XA]",
        "coordinates": "{latitude=20.5, longitude=10.25}",
    } | fields


def make_message(
    message_id: int, unique_id: int = 1, received: str = "2024-06-10T00:00", **fields
) -> dict:
    """Build a feed message from a reading with ``fields``, or from ``payload`` if given."""
    record = reading(unique_id, **({"utc": "2024-06-09T12:00:00.000Z"} | fields))
    del record["unique_id"]
    return {
        "message_id": message_id,
        "unique_id": unique_id,
        "received_at": datetime.fromisoformat(received).replace(tzinfo=UTC),
        "payload": fields.get("payload", json.dumps(record)),
    }


def make_bucket_file(path: str, body: str) -> dict:
    return {"path": path, "modified_at": datetime(2024, 6, 1, tzinfo=UTC), "body": body}


def make_pixel(
    collection: Collection,
    time: str,
    *bands: str | None,
    x: float = 10.0,
    y: float = 20.0,
) -> dict:
    millis = (datetime.fromisoformat(time) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    row = {
        "image_id": f"{collection.name}-{time}",
        "longitude": x,
        "latitude": y,
        "time": millis,
    }
    return row | dict(zip(collection.bands, bands, strict=True))


def centre(collection: Collection, cell_x: int, cell_y: int) -> dict[str, float]:
    cell_size = cell_degrees(collection.resolution_m)
    return {"x": (cell_x + 0.5) * cell_size, "y": (cell_y + 0.5) * cell_size}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(
    folder: Path, base: str | None = None, **tables: Iterable[dict]
) -> str:
    """Write every input table as Parquet, appending the given rows to those in ``base``, if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.pop(name, ()))
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet"), table],
                promote_options="default",
            )
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"Unknown tables {list(tables)}"
    return str(folder)


def add_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one numbered Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)
