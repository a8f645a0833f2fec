"""Dense row ids without a database sequence.

``with_dense_ids`` numbers the rows of a persisted DataFrame ``base, base+1,
...`` like ``zipWithIndex``: it counts rows per partition, turns the counts
into offsets and joins them back as a small table, one row per partition.
Each row's id is its partition's offset plus its position inside the
partition.  Nothing but the counts leaves the executors.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_dense_ids(df: DataFrame, base: int, column: str = "id") -> tuple[DataFrame, int]:
    """``df`` with ids ``base .. base + rows - 1`` and the row count.  Persist ``df`` first."""
    placed = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_place", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT))
    counts = sorted(map(tuple, placed.groupBy("_part").count().collect()))
    ends = list(accumulate(n for _, n in counts))
    if not ends:
        return df.withColumn(column, F.lit(None).cast("long")), 0
    starts = [(part, base + end - n) for (part, n), end in zip(counts, ends)]
    offsets = df.sparkSession.createDataFrame(starts, "_part int, _start long")
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(column, F.col("_start") + F.col("_place"))
    return numbered.select(*df.columns, column), ends[-1]
