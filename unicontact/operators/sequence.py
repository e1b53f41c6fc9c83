"""Dense sequential positions (0 ... n-1) in a total order, without one partition.

A global ``row_number`` would pull every row into a single task.  Instead:

1. identical rows are counted first (they are interchangeable), so a large
   group of copies becomes one row with its multiplicity before any shuffle;
2. each counted row is cut into blocks of at most ``block`` copies, so no
   block is larger than that;
3. the blocks are range-partitioned and sorted on the order, then
   checkpointed so that the sampled range bounds and the partition contents
   stay fixed for the next two passes;
4. the copies of each partition are summed (one number per partition, the only
   thing that reaches the driver) into running offsets;
5. each partition expands its blocks in order and adds its offset to each
   row's index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.session import ensure_checkpointing

_COUNT, _BLOCK, _LEN, _PID = "__copies", "__block", "__len", "__pid"


def with_sequence(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
    block: int = 1 << 20,
    distinct: bool = False,
) -> DataFrame:
    """``df`` with a bigint column ``name`` first: the 0-based rank of each row in
    ``order``.  Rows that are equal in every column may take their positions in
    any order among themselves.  Pass ``distinct`` when no two rows are equal:
    the copies need not be counted then, which saves a shuffle."""
    spark = df.sparkSession
    ensure_checkpointing(spark)
    columns = df.columns
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if distinct:
        counted = df.select(*columns, F.lit(1).cast("long").alias(_COUNT))
    else:
        counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COUNT))
    blocks = counted.select(
        *columns,
        _COUNT,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_COUNT) - 1) / block).cast("long"))).alias(_BLOCK),
    ).select(*columns, _BLOCK, F.least(F.lit(block).cast("long"), F.col(_COUNT) - F.col(_BLOCK) * block).alias(_LEN))
    sort_keys = list(order) + [F.col(_BLOCK).asc()]
    ranged = blocks.repartitionByRange(partitions, *sort_keys).sortWithinPartitions(*sort_keys).checkpoint(eager=True)
    sizes = ranged.groupBy(F.spark_partition_id().alias(_PID)).agg(F.sum(_LEN).alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["n"]
    offset_table = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, __offset long")
    expanded = ranged.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(_LEN))).alias("__copy"))
    local = expanded.select(
        *columns,
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("__local"),
    )
    numbered = local.join(F.broadcast(offset_table), _PID, "inner")
    return numbered.select((F.col("__offset") + F.col("__local")).alias(name), *columns)
