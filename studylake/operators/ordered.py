"""Running aggregates over ordered groups that may be too large for a single task.

A window processes each group in one task. This module range-partitions large groups into slices instead. Each slice
is aggregated, the partial aggregates are accumulated across slices, and each slice then runs its own window, starting
from a seed row that summarizes all preceding slices. The result is the same as with a plain window::

    studies = OrderedGroups(bronze, ["nct_id"], "record_id")
    studies.look_back(bronze, earlier_run=Lag("ingestion_run_id"), n_earlier=RunningSum(F.lit(1)))
"""

import json
import math
from abc import ABC, abstractmethod
from base64 import b64encode
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName, as_column
from studylake.scratch import materialize

SLICE_ROWS_SETTING = "spark.studylake.sliceRows"
DEFAULT_SLICE_ROWS = 5_000
# Any group outside the largest 1,000 holds under 0.1% of the rows, so it uses a plain window.
_MAX_SLICED_GROUPS = 1_000
_MAX_SLICES = 16_384
_PROBES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of `value` over the preceding rows; null for the first row in a group."""

    value: ColumnOrName

    @abstractmethod
    def of_slice(self, name: str, order_col: str) -> Column:
        """Return the partial aggregate that reduces a slice to one row."""

    @abstractmethod
    def before(self, name: str, window: WindowSpec) -> Column:
        """Return the window expression that computes the aggregate over the preceding rows."""


class RunningSum(RunningAggregate):
    """The sum of a value over the preceding rows."""

    def of_slice(self, name: str, order_col: str) -> Column:
        return F.sum(name)

    def before(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


class RunningMax(RunningAggregate):
    """The maximum non-null value in the preceding rows."""

    def of_slice(self, name: str, order_col: str) -> Column:
        return F.max(name)

    def before(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


class Lag(RunningAggregate):
    """The value in the previous row."""

    def of_slice(self, name: str, order_col: str) -> Column:
        return F.max_by(name, order_col)

    def before(self, name: str, window: WindowSpec) -> Column:
        return F.lag(name).over(window)


class OrderedGroups:
    """Rows grouped by `keys` and ordered by a non-null numeric or string column that is unique within each group.

    The constructor finds the large groups in `rows`, reading only the key and order columns. `look_back` accepts
    any DataFrame derived from those rows, so expensive columns can be added afterwards.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_col: str):
        self.keys = list(keys)
        self.order = order_col
        self._group = F.xxhash64(F.lit(0), *self.keys)
        self._slice_rows = _get_rows_per_slice(rows)
        self._large_sizes = self._find_large_groups(rows)
        self._slice = self._plan_slices(rows) if self._large_sizes else None

    def look_back(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the preceding rows in the same group."""
        rows = rows.withColumns(
            {name: as_column(agg.value) for name, agg in aggs.items()}
        )
        if not self._large_sizes:
            return _with_running_aggregates(rows, aggs, self.keys, self.order)

        slice_keys = [*self.keys, "_slice"]
        large_groups = materialize(
            rows.filter(self._is_large()).withColumn("_slice", self._slice)
        )
        partial_aggs = [
            agg.of_slice(name, self.order).alias(name) for name, agg in aggs.items()
        ]
        # Seed rows have a null order value, so they sort first in their slice and are easy to drop afterwards.
        seeds = _with_running_aggregates(
            large_groups.groupBy(*slice_keys).agg(*partial_aggs),
            aggs,
            self.keys,
            "_slice",
        )
        seeded = large_groups.unionByName(seeds, allowMissingColumns=True)
        combined = seeded.unionByName(
            rows.filter(~self._is_large()), allowMissingColumns=True
        )
        return (
            _with_running_aggregates(combined, aggs, slice_keys, self.order)
            .dropna(subset=self.order)
            .drop("_slice")
        )

    def _is_large(self) -> Column:
        return self._group.isin(*self._large_sizes)

    def _find_large_groups(self, rows: DataFrame) -> dict[int, int]:
        sizes = (
            rows.groupBy(self._group.alias("group"))
            .count()
            .filter(F.col("count") > self._slice_rows)
        )
        return dict(sizes.orderBy(F.desc("count")).take(_MAX_SLICED_GROUPS))

    def _plan_slices(self, rows: DataFrame) -> Column:
        """Return the slice index for large-group rows. Bounds come from a capped sample and affect only balance."""
        n_rows = sum(self._large_sizes.values())
        n_slices = min(math.ceil(n_rows / self._slice_rows), _MAX_SLICES)
        n_samples = n_slices * _PROBES_PER_SLICE
        in_sample = (
            F.pmod(
                F.xxhash64(self.order, *self.keys), F.lit(math.ceil(n_rows / n_samples))
            )
            == 0
        )
        sample = sorted(
            row[0]
            for row in rows.filter(self._is_large() & in_sample)
            .select(self.order)
            .take(4 * n_samples)
        )
        boundaries = sample[:: max(1, len(sample) // n_slices)]
        return bucket_index(
            F.col(self.order), boundaries, dict(rows.dtypes)[self.order]
        )


def with_offsets(
    rows: DataFrame, order_col: str, size: ColumnOrName, name: str = "offset"
) -> DataFrame:
    """Add the cumulative sum of `size` over all preceding rows in the DataFrame, or 0 for the first row."""
    summed = OrderedGroups(rows, [], order_col).look_back(
        rows, **{name: RunningSum(size)}
    )
    return summed.withColumn(name, F.coalesce(name, F.lit(0)))


def with_row_number(
    rows: DataFrame, order_col: str, name: str, after: int = 0
) -> DataFrame:
    """Add a global row number ordered by the unique column `order_col`, starting at `after + 1`."""
    return with_offsets(rows, order_col, F.lit(1), name).withColumn(
        name, F.col(name) + F.lit(after + 1)
    )


def with_previous_row(
    rows: DataFrame, order_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add the preceding row by the non-null, unique `order_col` as the struct `previous`, dropping the first row.

    Rows are shuffled once and never materialized. A hash of `id_cols`, which must also be unique, selects the slice
    boundaries. Each boundary row is copied into both adjacent slices, so no pair is lost between them.
    """
    rows_per_slice = max(
        _get_rows_per_slice(rows), math.ceil(rows.count() / _MAX_SLICES)
    )
    is_boundary = F.pmod(F.xxhash64(*id_cols), F.lit(rows_per_slice)) == 0
    boundaries = sorted(
        row[0] for row in rows.filter(is_boundary).select(order_col).collect()
    )
    previous = F.lag(F.struct(*rows.columns)).over(
        Window.partitionBy("_slice").orderBy(order_col)
    )
    return (
        rows.withColumn(
            "_slice",
            bucket_index(F.col(order_col), boundaries, dict(rows.dtypes)[order_col]),
        )
        .withColumn(
            "_slice",
            F.explode(F.sequence(F.col("_slice") - is_boundary.cast("int"), "_slice")),
        )
        .select(*rows.columns, previous.alias("previous"))
        .filter(F.col("previous").isNotNull())
    )


def composite_sort_key(text_col: str, number_col: str) -> Column:
    """Build a single sort key that orders by `text_col`, then by the integer `number_col`, which may be negative."""
    unsigned = F.col(number_col).cast("bigint").bitwiseXOR(F.lit(-(2**63)))
    return F.concat_ws("\0", text_col, F.lpad(F.hex(unsigned), 16, "0"))


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _with_running_aggregates(
    rows: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    return rows.withColumns(
        {name: agg.before(name, window) for name, agg in aggs.items()}
    )


def bucket_index(value: Column, boundaries: list, sql_type: str) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""
    boundaries_json = json.dumps(
        boundaries, default=lambda binary: b64encode(binary).decode()
    )
    bounds = F.from_json(F.lit(boundaries_json), f"array<{sql_type}>")
    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= value, low + step
        ).otherwise(low),
    )
