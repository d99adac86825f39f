"""Equi-joins that minimise shuffling and handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from aerocohort.session import get_shuffle_partitions
from aerocohort.sources.workspace import materialise

# Maximum in-memory size of a lookup table that can be broadcast.
BROADCAST_BYTES = 32 * 2**20

# Keys that would produce more joined rows than this are salted across several tasks.
PAIRS_PER_TASK = 250_000

# Keys with more rows than the average task are also salted, provided they exceed this minimum.
MIN_HOT_KEY_ROWS = 500

# Maximum number of keys to salt, largest first, which bounds the size of the hot key broadcast.
# Each remaining key is joined without salting and accounts for at most 1/10,000 of the work.
MAX_HOT_KEYS = 10_000

# Memory per key in a key prefilter, and the bit shifts used to coarsen its integer keys.
_FILTER_KEY_BYTES = 16
_COARSENING_LEVELS = (0, 2, 4, 6, 8, 12)

JoinType = Literal["inner", "left", "full", "left_semi", "left_anti"]

_SALT_COLUMNS = ["_left_salt", "_right_salt"]


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key and an estimated in-memory size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def store(cls, table: DataFrame) -> Self:
        """Materialise a table with a flat schema and estimate its size."""
        return cls.measure(materialise(table))

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Wrap an already materialised table with a flat schema and estimate its size."""
        return cls(df, df.select(_estimate_size_bytes(df)).first()[0])

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: JoinType = "left"
    ) -> DataFrame:
        """Join the table to ``rows`` with a broadcast join if it fits, or a skew join otherwise."""
        if self.is_small():
            return rows.join(broadcast(self.table), list(keys), how)
        return skew_join(rows, self.table, keys, how)

    def attach_by_frequency(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: Literal["inner", "left"] = "left",
    ) -> DataFrame:
        """Like :meth:`attach`, for materialised rows dominated by a few keys (e.g. fixed stations).

        If the table is large, its most frequently used keys are broadcast up to the size limit, and
        only rows with the remaining keys are shuffled.
        """
        if self.is_small():
            return self.attach(rows, keys, how)
        frequencies = rows.groupBy(*keys).agg(expr("floor(log2(count(*))) AS _usage"))
        lookup_df = materialise(shuffle_join(self.table, frequencies, keys))
        level_sizes = (
            lookup_df.groupBy("_usage").agg(_estimate_size_bytes(self.table)).collect()
        )
        remaining_bytes = BROADCAST_BYTES
        min_level = math.inf
        for level, size in sorted(level_sizes, reverse=True):
            if (remaining_bytes := remaining_bytes - size) >= 0:
                min_level = level
        is_frequent = col("_usage") >= min_level
        frequent_df = broadcast(lookup_df.filter(is_frequent).drop("_usage"))
        remaining_df = rows.join(frequent_df, list(keys), "left_anti")
        remaining_df = skew_join(
            remaining_df, lookup_df.filter(~is_frequent).drop("_usage"), keys, how
        )
        return rows.join(frequent_df, list(keys)).unionByName(remaining_df)

    def narrowed_to(self, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Prefilter a large lookup to avoid shuffling all of it when ``rows`` uses few keys."""
        if self.is_small():
            return self
        return replace(self, table=prefilter_by_keys(self.table, rows, keys))


class SaltedTables(NamedTuple):
    """Salted join inputs, where each pair of rows with equal keys shares exactly one salt value.

    ``salts`` lists the salt columns, and is empty if there are no hot keys.
    """

    left: DataFrame
    right: DataFrame
    salts: list[str]


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], axes: Sequence[str] = ()
) -> DataFrame:
    """Prefilter ``rows`` by the keys in a materialised table, without shuffling ``rows``.

    The key hashes are broadcast for a semi-join if they fit. Otherwise, keys that are grid ``axes``
    are coarsened into progressively larger tiles until they do; failing that, no rows are dropped.
    Matching rows are always kept, but false positives are possible, so an exact join must follow.
    The keys must have the same types in both tables.
    """
    max_keys = BROADCAST_BYTES // _FILTER_KEY_BYTES
    for bits in _COARSENING_LEVELS if axes else _COARSENING_LEVELS[:1]:
        key_hash = xxhash64(
            *(shiftright(key, bits) if key in axes else key for key in keys)
        )
        hashes_df = keys_df.select(key_hash.alias("_digest")).distinct()
        if (not bits and keys_df.count() <= max_keys) or hashes_df.count() <= max_keys:
            return rows.join(
                broadcast(hashes_df), key_hash == col("_digest"), "left_semi"
            )
    return rows


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Force a sort-merge join so that Spark broadcasts neither side.

    Spark estimates a side's size from its compressed files, even if its rows have since been
    replicated many times.
    """
    return left.join(right.hint("merge"), list(keys), how)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, salting hot keys to spread them across tasks.

    The left side is read twice, so it should be materialised or cheap to compute.
    """
    left, right, salts = salt_hot_keys(left, right, keys)
    return shuffle_join(left, right, [*keys, *salts], how).drop(*salts)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two tables, salting keys that are hot on either side. Both are read twice."""
    counts = (
        _sample_keys(left, keys, "lefts")
        .unionByName(_sample_keys(right, keys, "rights"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(expr("nvl(sum(lefts), 1) AS lefts"), expr("nvl(sum(rights), 1) AS rights"))
    )
    hot_keys = _collect_top_keys(counts, PAIRS_PER_TASK)
    left, right, salts = _salt(left, right, keys, hot_keys, PAIRS_PER_TASK)
    return shuffle_join(left, right, [*keys, *salts]).drop(*salts)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> SaltedTables:
    """Salt each hot key's left rows and replicate its right rows for every salt value."""
    counts = (
        _sample_keys(left, keys, "lefts")
        .groupingSets([list(keys), []], *keys)
        .agg(
            *map(
                expr,
                ("sum(lefts) AS lefts", "1 AS rights", "grouping_id() = 0 AS is_key"),
            )
        )
    )
    top_keys = _collect_top_keys(counts, min(MIN_HOT_KEY_ROWS, PAIRS_PER_TASK))
    avg_rows = max(top_keys["lefts"].to_pylist(), default=0) / get_shuffle_partitions(
        left.sparkSession
    )
    rows_per_task = min(max(math.ceil(avg_rows), MIN_HOT_KEY_ROWS), PAIRS_PER_TASK)
    hot_keys = top_keys.filter(pc.field("is_key") & (pc.field("lefts") > rows_per_task))
    return _salt(left, right, keys, hot_keys, rows_per_task)


def _estimate_size_bytes(table: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of rows with the table's flat schema."""
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    fixed_bytes = 8 * (len(table.columns) + len(string_columns) + 1)
    row_bytes = " + ".join(
        [str(fixed_bytes), *(f"nvl(octet_length(`{c}`), 0)" for c in string_columns)]
    )
    return expr(f"nvl(sum({row_bytes}), 0)")


def _sample_keys(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Sample join keys to detect skew, weighting each row by the inverse sampling fraction.

    Sampling affects only how the work is distributed, never the join result.
    """
    fraction = min(1.0, 20 / math.sqrt(PAIRS_PER_TASK))
    return rows.sample(fraction, seed=0).selectExpr(
        *keys, f"{1 / fraction}D AS {weight}"
    )


def _collect_top_keys(counts: DataFrame, min_pairs: int) -> pa.Table:
    """Collect the keys with the largest estimated join output (``lefts * rights``)."""
    pairs = expr("lefts * rights")
    return (
        counts.filter(pairs > min_pairs)
        .orderBy(pairs.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def _salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counts: pa.Table,
    rows_per_task: int,
) -> SaltedTables:
    """Salt hot keys on both sides, replicating each side's rows for the other's salt values."""
    if not counts.num_rows:
        return SaltedTables(left, right, [])
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    hot_keys = broadcast(
        _with_salt_counts(
            spark.createDataFrame(counts), keys, rows_per_task, 4 * num_partitions
        )
    )

    def add_salt(rows: DataFrame, side: str, other: str) -> DataFrame:
        # Unlike a random salt, a hash is deterministic across task retries. Including the partition
        # ID spreads out duplicate rows, which would otherwise all get the same salt.
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        # An explicit partition count stops AQE from coalescing small but expensive partitions.
        return (
            rows.join(hot_keys, list(keys), "left")
            .withColumn(f"_{side}_salt", pmod(row_hash, _parts(side)))
            .withColumn(f"_{other}_salt", explode(sequence(lit(0), _parts(other) - 1)))
            .drop("_left_parts", "_right_parts")
            .repartition(num_partitions, *keys, *_SALT_COLUMNS)
        )

    return SaltedTables(
        add_salt(left, "left", "right"), add_salt(right, "right", "left"), _SALT_COLUMNS
    )


def _parts(side: str) -> Column:
    return coalesce(col(f"_{side}_parts"), lit(1))


def _with_salt_counts(
    counts: DataFrame, keys: Sequence[str], rows_per_task: int, max_salts: int
) -> DataFrame:
    """Compute each hot key's number of salt values per side, minimising row replication."""
    right_salts_sql = "greatest(least(parts, floor(sqrt(parts * rights / lefts))), 1)"
    return (
        counts.selectExpr(
            "*", f"least(ceil(lefts * rights / {rows_per_task}), {max_salts}) AS parts"
        )
        .selectExpr("*", f"{right_salts_sql} AS _right_parts")
        .selectExpr(*keys, "ceil(parts / _right_parts) AS _left_parts", "_right_parts")
    )
