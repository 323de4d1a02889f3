"""Time-series operators over extracts. "Previous" and "next" mean the adjacent extract, regardless of date gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Extracts:
    """The sorted, distinct extract dates of a set of tables.

    There is at most one date per calendar day regardless of table size, so the dates are embedded in
    query plans as a literal, which avoids a join in every job.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, *tables: DataFrame) -> Extracts:
        dates_df = reduce(
            DataFrame.union, (table.select("extract_date") for table in tables)
        ).distinct()
        return cls(tuple(sorted(row.extract_date for row in dates_df.collect())))

    def __len__(self) -> int:
        return len(self.dates)

    def as_array(self) -> Column:
        return lit([day.isoformat() for day in self.dates]).cast("array<date>")

    def number(self, column: str = "extract_date") -> Column:
        """Return the zero-based extract index of the date in `column`."""
        return (array_position(self.as_array(), col(column)) - 1).cast("int")

    def date_at(self, index: Column) -> Column:
        """Return the extract date at `index`, or null if the index is out of range."""
        return get(self.as_array(), index)

    def is_latest(self, column: str = "extract_date") -> Column:
        return self.number(column) == len(self) - 1


def join_previous_extract(
    df: DataFrame, keys: Sequence[str], calendar: Extracts, from_first: bool = False
) -> DataFrame:
    """Pair each key's row with its row in the previous extract.

    `df` must have one row per key and extract. The result has `extract_date`, the keys, and the remaining
    columns in two structs, `before` and `now`, either of which is null if the key is absent on that side.
    The first extract has no predecessor and is excluded unless `from_first` is set. This is equivalent to
    a full outer self-join in a single pass; each window partition has at most one row per extract.
    """
    values = struct(
        *(name for name in df.columns if name not in (*keys, "extract_date"))
    )
    indexed_df = df.select(
        *keys, calendar.number().alias("number"), values.alias("values")
    )
    index, current = col("number"), col("values")
    window = Window.partitionBy(*keys).orderBy(index)

    def build_pair(extract_index: Column, before: Column, now: Column) -> Column:
        return struct(
            extract_index.alias("number"), before.alias("before"), now.alias("now")
        )

    previous = when(lag(index).over(window) == index - 1, lag(current).over(window))
    is_missing_next = ~lead(index).over(window).eqNullSafe(index + 1)
    pairs = array(
        build_pair(index, previous, current),
        when(is_missing_next, build_pair(index + 1, current, lit(None))),
    )
    return (
        indexed_df.select(*keys, pairs.alias("pairs"))
        .select(*keys, inline("pairs"))
        .where(index.between(0 if from_first else 1, len(calendar) - 1))
        .select(calendar.date_at(index).alias("extract_date"), *keys, "before", "now")
    )


def run_length(condition: Column, keys: Sequence[str], calendar: Extracts) -> Column:
    """Count the consecutive extracts, ending at the current one, in which the key has a row meeting `condition`."""
    window = Window.partitionBy(*keys).orderBy("extract_date")
    index = calendar.number()
    continues_run = lag(when(condition, index)).over(window).eqNullSafe(index - 1)
    return when(
        condition, index - F.max(when(~continues_run, index)).over(window) + 1
    ).otherwise(0)


def with_run_start(df: DataFrame, keys: Sequence[str], calendar: Extracts) -> DataFrame:
    """Add `run_start`: the first date in the current run of consecutive extracts containing the key."""
    window = Window.partitionBy(*keys).orderBy("extract_date")
    continues_run = (
        lag(calendar.number()).over(window).eqNullSafe(calendar.number() - 1)
    )
    return df.withColumn(
        "run_start", when(~continues_run, col("extract_date"))
    ).withColumn("run_start", F.max("run_start").over(window))
