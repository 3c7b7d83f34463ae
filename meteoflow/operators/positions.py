"""Ordinal positions and running maxima without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task. These helpers keep the work spread over the cluster instead:

* ``with_position`` range-partitions the rows on the sort key, sorts each
  partition, numbers rows inside each partition, and adds the row count of
  all earlier partitions. The offsets table has one row per partition, so
  broadcasting it is bounded by the partition count. The numbered rows are
  checkpointed once (to the shared checkpoint folder): range boundaries come
  from a sample that depends on input order, so recomputing the split for
  the counts could disagree with the split the rows were numbered in.
* ``with_prior_max`` computes, for each row, the greatest value among rows
  with a smaller sequence number, in fixed-size blocks of the sequence and
  blocks of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.session import use_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (ascending by the given columns).

    Rows equal in every order column get consecutive positions in no fixed order.
    """
    spark = df.sparkSession
    use_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS) + 1
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_row_id", "_part", "_offset")
    )


def with_prior_max(
    df: DataFrame,
    value: str,
    seq: str = "seq",
    name: str = "prior_max",
    block_rows: int = 1 << 16,
    levels: int = 2,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows with a smaller ``seq`` (NULL for the first).

    ``seq`` must be unique. Rows are cut into blocks of ``block_rows``
    consecutive sequence numbers: within a block a running maximum (one task
    per block, at most ``block_rows`` rows); across blocks the same method is
    applied to the block maxima, ``levels`` deep, so the last single-task step
    sees only ``rows / block_rows ** levels`` rows.
    """
    block = f"_block{levels}"
    inner = f"_in_block{levels}"
    before = f"_before{levels}"
    top = f"_bmax{levels}"
    blocked = df.withColumn(block, F.floor(F.col(seq) / F.lit(block_rows)))
    within = blocked.withColumn(
        inner,
        F.max(value).over(Window.partitionBy(block).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)),
    )
    block_max = blocked.groupBy(block).agg(F.max(value).alias(top))
    if levels > 1:
        prior = with_prior_max(block_max, top, block, before, block_rows, levels - 1).select(block, before)
    else:
        prior = block_max.select(
            block,
            F.max(top).over(Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)).alias(before),
        )
    return (
        within.join(prior, block)
        .withColumn(name, F.greatest(F.col(inner), F.col(before)))
        .drop(block, inner, before)
    )
