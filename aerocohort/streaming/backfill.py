"""Backfill streaming tables from stored historical data."""

import json
import math
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerocohort.sources.files import SharedPath
from aerocohort.sources.stored import StoredTable
from aerocohort.streaming.base import StreamingTable

# Minimum number of micro-batches after the trial batch. More are used if a batch would otherwise
# exceed the per-core file limit.
MIN_BATCHES = 2
MAX_FILES_PER_CORE = 8

# Number of splits for a backlog's first file. The trial batch reads one of them.
FIRST_FILE_SPLITS = 9

FILES_PER_STATE_PARTITION = 32

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_FILE_PATH_COLUMN = "_metadata.file_path"


class Backlog(NamedTuple):
    """A backfill input: the columns to stream from a Parquet table, and the table's path."""

    rows: DataFrame
    path: str


class _BacklogSource:
    """Streams a backlog from two source paths that stay fixed for the lifetime of a checkpoint.

    One is an inbox holding splits of the table's first file, created on the first run. The other
    is the table itself, whose remaining files are read in place as they arrive.
    """

    def __init__(self, backlog: Backlog, inbox_path: str) -> None:
        self.spark = backlog.rows.sparkSession
        self.schema = backlog.rows.schema
        self.path = backlog.path
        self.inbox = StoredTable(self.spark, inbox_path)
        source_df = self.spark.read.schema(self.schema).parquet(self.path)
        if not self.inbox.exists():
            self._cut_up_first_file(source_df)
        self.first_file, recorded_size = json.loads(self.inbox.note())
        if self._size_of(self.first_file) not in (recorded_size, None):
            raise RuntimeError(
                f"{self.first_file} changed after it was streamed; add new files"
            )
        self.pieces = self.inbox.read().inputFiles()
        self.files = source_df.inputFiles()

    def trial(self) -> DataFrame:
        """Return a stream that reads a single split for the trial batch."""
        glob_options = {
            "pathGlobFilter": re.escape(min(self.pieces).rpartition("/")[2])
        }
        return self._stream(glob_options, glob_options)

    def everything(self, cores: int) -> DataFrame:
        """Return a stream of all rows, limiting the number of files per micro-batch."""
        sizes = (
            math.ceil(len(files) / MIN_BATCHES)
            for files in (self.pieces[1:], self.files)
        )
        limits = (min(max(size, 1), MAX_FILES_PER_CORE * cores) for size in sizes)
        return self._stream(*({"maxFilesPerTrigger": limit} for limit in limits))

    def _stream(self, inbox_options: dict, table_options: dict) -> DataFrame:
        def read_stream(path: str, options: dict) -> DataFrame:
            reader = self.spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **options)
            return reader.schema(self.schema).parquet(path)

        # Spark can only stream a single-file table if its path is a glob pattern.
        is_file = SharedPath(self.spark, self.path).is_file()
        df = read_stream(
            f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path,
            table_options,
        )
        remaining_df = df.filter(col(_FILE_PATH_COLUMN) != self.first_file)
        return read_stream(self.inbox.path, inbox_options).unionByName(remaining_df)

    def _cut_up_first_file(self, source_df: DataFrame) -> None:
        (first_file,) = source_df.select(_FILE_PATH_COLUMN).first() or ("",)
        df = source_df.filter(col(_FILE_PATH_COLUMN) == first_file)
        note = json.dumps([first_file, self._size_of(first_file)])
        self.inbox.replace(
            df, note, maxRecordsPerFile=math.ceil(df.count() / FIRST_FILE_SPLITS)
        )

    def _size_of(self, file_uri: str) -> int | None:
        return SharedPath(self.spark, unquote(file_uri)).size() if file_uri else None


def backfill(table: StreamingTable, *backlogs: Backlog) -> DataFrame:
    """Backfill a streaming table from one backlog per input stream and return its result.

    The query first processes a small trial batch and stops, so sink or checkpoint recovery errors
    surface before the bulk of the data is read. Rerunning with the same directory, after a failure
    or when new files have arrived, resumes from the checkpoint.
    """
    cores = table.spark.sparkContext.defaultParallelism
    sources = [
        _BacklogSource(item, f"{table.folder}/inbox-{n}")
        for n, item in enumerate(backlogs)
    ]
    # State cannot be repartitioned, so a large backlog gets more partitions than the current cores.
    partitions = max(
        cores, *(len(source.files) // FILES_PER_STATE_PARTITION for source in sources)
    )
    if not table.has_started():
        table.catch_up(
            *(source.trial() for source in sources), state_partitions=partitions
        )
    table.catch_up(
        *(source.everything(cores) for source in sources), state_partitions=partitions
    )
    return table.read()
