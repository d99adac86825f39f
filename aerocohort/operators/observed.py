"""Collect aggregate metrics with Spark's Observation API to avoid a second scan."""

from pyspark.sql import Column, DataFrame, Observation

from aerocohort.sources.workspace import create_small_df


class ObservedFrame:
    """A DataFrame wrapper that computes aggregates during the first action on ``rows``.

    Rows may be counted twice if a lost task upstream of a shuffle is re-run.
    """

    def __init__(self, rows: DataFrame, *aggregates: Column) -> None:
        self._observation = Observation()
        self._by_scan = rows.agg(*aggregates)
        self.rows = rows.observe(self._observation, *aggregates)

    def aggregates(self) -> DataFrame:
        """Return the aggregates as one row, blocking until an action on ``rows`` completes."""
        # Spark drops the observation when it optimises away an empty plan, so fall back to a scan.
        if not self._observation._jo.getRow().size():
            return self._by_scan
        values = [self._observation.get[name] for name in self._by_scan.columns]
        return create_small_df(
            self.rows.sparkSession, [values], self._by_scan.schema.toDDL()
        )
