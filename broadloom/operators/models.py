"""Apply a model table to data rows by broadcast or shuffle.

Model size scales with the number of columns, never the number of rows, and is known before the model is read.
A model within the broadcast limit is broadcast once, which avoids shuffling the rows. A larger model is split
into pages that fit the limit, and the rows are replicated and co-partitioned with each page through a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from broadloom.cluster import get_broadcast_limit, materialized, get_parallelism

Kernel = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_output_schema(
    df: DataFrame, label_cols: Sequence[str], extra_schema: str
) -> str:
    """Build a DDL schema string from the ``label_cols`` of ``df`` followed by the fields in ``extra_schema``."""
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in label_cols), extra_schema])


class PagedModel:
    """A model table of independent ``units``, each identified by ``unit_col`` and at most ``unit_bytes`` in size."""

    def __init__(
        self, table: DataFrame, unit_col: str, units: Sequence[int], unit_bytes: int
    ):
        self._table = table
        self._unit = unit_col
        self._first = units[0]
        self._per_page = max(1, get_broadcast_limit(table.sparkSession) // unit_bytes)
        self.fits_broadcast = len(units) * unit_bytes <= get_broadcast_limit(
            table.sparkSession
        )
        self.pages = (
            1 if self.fits_broadcast else (units[-1] - units[0]) // self._per_page + 1
        )

    @cached_property
    def _shared(self) -> Broadcast:
        arrow_table = self._table.toArrow().sort_by(self._unit).combine_chunks()
        return self._table.sparkSession.sparkContext.broadcast(arrow_table)

    @cached_property
    def _stored(self) -> DataFrame:
        return materialized(self._table)

    def column(self, name: str) -> list:
        """Collect a scalar column of the model table as a list, ordered by unit."""
        if self.fits_broadcast:
            return self._shared.value[name].to_pylist()
        return (
            self._stored.select(self._unit, name)
            .toArrow()
            .sort_by(self._unit)[name]
            .to_pylist()
        )

    def apply(self, df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel(page, batches)``, processing each row once per page. Each page is sorted by unit."""
        if self.fits_broadcast:
            broadcast_model = self._shared
            return df.mapInArrow(
                lambda batches: kernel(broadcast_model.value, batches), schema
            )
        return self._apply_by_shuffle(df, kernel, schema)

    def _apply_by_shuffle(
        self, df: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        unit_col = self._unit
        n_shards = -(-get_parallelism(df.sparkSession) // self.pages)
        n_tasks = self.pages * n_shards
        first_task = (
            f"int(({unit_col} - {self._first}) DIV {self._per_page}) * {n_shards}"
        )
        pages_df = self._stored.selectExpr(
            f"explode(sequence({first_task}, {first_task} + {n_shards - 1})) AS task",
            "struct(*) AS model",
        )
        replicated_rows_df = df.selectExpr(
            f"explode(sequence(pmod(hash({', '.join(df.columns)}), {n_shards}), {n_tasks - 1}, {n_shards})) AS task",
            "struct(*) AS visitor",
        )

        def process_partition(batches):
            page_batches, last = [], None
            for last in batches:
                page_batches.append(
                    pa.RecordBatch.from_struct_array(last["model"].drop_null())
                )
                if last["model"].null_count:
                    break
            if sum(map(len, page_batches)):
                row_batches = (
                    pa.RecordBatch.from_struct_array(b["visitor"].drop_null())
                    for b in chain([last], batches)
                )
                yield from kernel(
                    pa.Table.from_batches(page_batches)
                    .sort_by(unit_col)
                    .combine_chunks(),
                    row_batches,
                )

        return (
            pages_df.unionByName(replicated_rows_df, allowMissingColumns=True)
            .repartitionById(n_tasks, "task")
            .selectExpr("model IS NULL AS after_page", "model", "visitor")
            .sortWithinPartitions("after_page")
            .mapInArrow(process_partition, schema)
        )
