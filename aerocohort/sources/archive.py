"""An append-only archive of raw readings, partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year

from aerocohort.functions.instants import is_instant, extract_local_date
from aerocohort.sources.files import SharedPath
from aerocohort.sources.inputs import ReadingSource
from aerocohort.sources.stored import StoredTable

_PARTITION_COLUMNS = ("year", "month")


class MonthlyArchive:
    """Raw readings, including duplicates, stored in partitions such as ``year=2023/month=4``.

    Readings without a valid timestamp go to the null partition. Existing files are never
    rewritten, so other tools can append to the same partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, folder, partition_by=_PARTITION_COLUMNS)
        self.source = ReadingSource(self.table.uri, dated_by=_PARTITION_COLUMNS)

    def deliver(self, readings: DataFrame) -> None:
        """Append readings as new files. Nothing is committed if the write fails."""
        reading_date = when(
            is_instant(col("date.utc")), extract_local_date(col("date.utc"))
        )
        dated_df = readings.withColumns(
            {"year": year(reading_date), "month": month(reading_date)}
        )
        SharedPath(readings.sparkSession, self.table.path).make_folder()
        commit = self.table.new_commit()
        self.table.draft_addition(
            commit, dated_df.hint("rebalance", *_PARTITION_COLUMNS)
        )
        commit.publish()
