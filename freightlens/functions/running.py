"""Running totals over more rows than one task should hold."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightlens.sources.tables import write_table


def _summed(amount: str):
    """Append to the rows of a partition, in their order, the total of ``amount`` so far."""

    def add(batches):
        before = 0
        for batch in batches:
            if batch.num_rows:
                amounts = pc.fill_null(batch.column(amount).cast(pa.int64()), 0)
                sums = pc.add(pc.cumulative_sum(amounts), pa.scalar(before, pa.int64()))
                before = sums[-1].as_py()
                yield pa.RecordBatch.from_arrays([*batch.columns, sums], [*batch.schema.names, "__so_far"])

    return add


def running_totals(rows: DataFrame, keys: list[str], order: str, amount: str, folder: str) -> DataFrame:
    """Add ``running``: the total of the whole number ``amount`` up to each row, within its ``keys`` and by ``order``.

    ``rows`` hold each combination of keys and order once. They move once, into sorted ranges that are summed
    as they are stored in ``folder``. What a range's sums lack of earlier ranges, or hold of other keys, is
    a small table, stored first so that its size is known and the rows needn't move again to meet it.
    """
    ranges = rows.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order).withColumn("__range", F.spark_partition_id())
    summed = ranges.mapInArrow(_summed(amount), StructType([*ranges.schema, StructField("__so_far", LongType())]))
    stored = write_table(summed, f"{folder}/ranges")
    totals = stored.groupBy(*keys, "__range").agg(F.sum(amount).alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("__range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.coalesce(F.sum("__total").over(earlier), F.lit(0)) - F.coalesce(F.sum("__total").over(others), F.lit(0))
    offsets = write_table(totals.select(*keys, "__range", missing.alias("__missing")), f"{folder}/offsets")
    return stored.join(offsets, [*keys, "__range"]).select(*rows.columns, (F.col("__so_far") + F.col("__missing")).alias("running"))
