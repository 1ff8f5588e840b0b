"""Running sums and maxima over groups of any size.

A window function needs each group to fit in one task. Here rows are range-partitioned evenly, so a group may span
several partitions. Each partition is scanned independently, starting from the totals of the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.functions.sql import quote
from txrisk.session import materialize, distribute_package

RANGE_ID = "_range"


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df` by `order_by`, adding the partition ID as the `RANGE_ID` column."""
    sort_cols = list(map(quote, order_by))
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .selectExpr("*", f"spark_partition_id() AS {RANGE_ID}")
    )


@dataclass(frozen=True)
class RunningAggregator:
    """Replaces columns with their running sum or maximum within each `by` group, including the current row.

    The aggregated columns must be bigints or doubles without nulls. Null keys form their own group.
    """

    by: Sequence[str]
    sums: Sequence[str]
    maxima: Sequence[str] = ()

    def over(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Compute running aggregates over entire groups in `order_by` order.

        Uses one shuffle and collects one row per partition to the driver.
        """
        partitioned_df = materialize(range_partition(df, [*self.by, *order_by]))
        projected_df = partitioned_df.select(
            RANGE_ID, *map(quote, [*self.by, *self.sums, *self.maxima])
        )
        distribute_package(df.sparkSession)
        last_rows = sorted(
            projected_df.mapInArrow(self._last_row, projected_df.schema)
            .toArrow()
            .to_pylist(),
            key=lambda row: row[RANGE_ID],
        )
        preceding_rows = {}
        for previous_row, current_row in zip(last_rows, last_rows[1:]):
            preceding_rows[current_row[RANGE_ID]] = previous_row
            if all(previous_row[column] == current_row[column] for column in self.by):
                current_row.update(
                    {
                        column: combine(previous_row[column], current_row[column])
                        for column, combine in self._combiners()
                    }
                )
        return partitioned_df.mapInArrow(
            partial(self._scan, preceding_rows), partitioned_df.schema
        ).drop(RANGE_ID)

    def within_ranges(self, partitioned_df: DataFrame) -> DataFrame:
        """Compute running aggregates over the output of `range_partition`, resetting at each partition."""
        distribute_package(partitioned_df.sparkSession)
        return partitioned_df.mapInArrow(partial(self._scan, {}), partitioned_df.schema)

    def _combiners(self) -> list[tuple[str, np.ufunc]]:
        return [(column, np.add) for column in self.sums] + [
            (column, np.maximum) for column in self.maxima
        ]

    def _scan(
        self, preceding_rows: Mapping[int, dict], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute running aggregates for one partition.

        `preceding_rows` maps each partition ID to the fully aggregated row immediately before that partition.
        """
        previous_row = None
        for batch in filter(len, batches):
            (first_row,) = batch[:1].to_pylist()
            previous_row = previous_row or preceding_rows.get(first_row[RANGE_ID])
            continues_group = previous_row is not None and all(
                previous_row[column] == first_row[column] for column in self.by
            )
            key_codes = [
                batch[column].dictionary_encode("encode").indices.to_numpy()
                for column in self.by
            ]
            group_ids = np.cumsum(np.diff(key_codes, prepend=0).any(axis=0))
            groups = (
                batch.select([*self.sums, *self.maxima])
                .to_pandas()
                .groupby(group_ids, sort=False)
            )
            for column, combine in self._combiners():
                values = (
                    groups[column].cumsum()
                    if combine is np.add
                    else groups[column].cummax()
                ).to_numpy()
                if continues_group:
                    values = np.where(
                        group_ids == 0, combine(previous_row[column], values), values
                    )
                field_index = batch.schema.get_field_index(column)
                batch = batch.set_column(
                    field_index, batch.field(field_index), pa.array(values)
                )
            (previous_row,) = batch[-1:].to_pylist()
            yield batch

    def _last_row(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in self._scan({}, batches):
            last = [batch[-1:]]
        return iter(last)
