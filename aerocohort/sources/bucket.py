"""Utilities for writing a DataFrame of bucket objects to a directory tree."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from aerocohort.kernels.files import FolderWriter
from aerocohort.sources.files import SharedPath

# "", "." and ".." are invalid file names, so these path segments get an escape prefix, as do
# segments that already start with it.
_ESCAPE_PREFIX = "%-"
_UNSAFE_SEGMENT_PATTERN = rf"(?<![^/])(?=\.{{0,2}}(?:/|\z)|{_ESCAPE_PREFIX})"

# Hadoop cannot open files with a colon in the name, so escape colons and the escape marker itself.
_ESCAPE_SEQUENCES = {"%~": "%~~", ":": "%~c"}


def key_to_file_path(key: Column) -> Column:
    """Convert an object key to a relative file path, escaping it only where necessary."""
    for literal, escaped in _ESCAPE_SEQUENCES.items():
        key = replace(key, lit(literal), lit(escaped))
    return regexp_replace(key, _UNSAFE_SEGMENT_PATTERN, _ESCAPE_PREFIX)


def file_path_to_key(file_path: Column) -> Column:
    """Convert a file path back to its object key. The inverse of :func:`key_to_file_path`."""
    key = regexp_replace(file_path, f"(?<![^/]){_ESCAPE_PREFIX}", "")
    for literal, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        key = replace(key, lit(escaped), lit(literal))
    return key


def write_objects(objects: DataFrame, folder: str) -> int:
    """Write each row's ``body`` to its ``path`` under ``folder`` and return the file count."""
    root = SharedPath(objects.sparkSession, folder)
    root.make_folder()
    folder_uri = root.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FolderWriter(folder_uri)
        for batch in batches:
            for path, body in zip(batch["path"], batch["body"]):
                writer.put(path.as_py(), body.as_buffer())
            yield batch.select(["path"])

    files_df = objects.select(key_to_file_path(col("path")).alias("path"), "body")
    return files_df.mapInArrow(write_files, "path string").count()
