"""Gapless 1-based positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window (or a window partitioned by a
hot key such as a monorepo) sorts every row of the group in a single task.
Here the rows are range-partitioned on the full sort key, so every task
sorts a slice; each task's rows are numbered locally, the per-slice counts
(one row per partition and group, a table bounded by partitions + groups)
are turned into running offsets, and the offsets are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stubwise.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                    partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based rank by ``order_cols`` within ``partition_cols``.

    The sort key (partition_cols + order_cols) must be unique per row so the
    numbering is deterministic.
    """
    keys = list(partition_cols) + list(order_cols)
    sorted_rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_idx", F.monotonically_increasing_id()
                               - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    sorted_rows = materialize(sorted_rows)
    group = list(partition_cols)
    slices = (sorted_rows.groupBy("_pid", *group)
              .agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")))
    running = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (sorted_rows.join(offsets.select("_pid", *group, "_first", "_offset"), ["_pid", *group])
            .withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_idx", "_first", "_offset", "_n"))


def previous_in_order(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      carry: dict[str, str]) -> DataFrame:
    """Add, for every row, columns of the preceding row of its group.

    ``carry`` maps source columns to output names; they are null for the
    first row of a group.  The sort key (group + order) must be unique.
    Rows are range-partitioned on the full key, so a group holding a large
    share of all rows is spread over many tasks.  Inside a task the
    previous row comes from a window over (partition, group) slices, and
    the first row of each slice takes the last row of the nearest earlier
    slice of its group (a small table of slice ends).
    """
    keys = list(group_cols) + list(order_cols)
    group = list(group_cols)
    sorted_rows = materialize(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid", *group).orderBy(*order_cols)
    lagged = sorted_rows
    for src, out in carry.items():
        lagged = lagged.withColumn(out, F.lag(src).over(inside))
    lagged = lagged.withColumn("_first", F.row_number().over(inside) == 1)
    ends = (sorted_rows.groupBy("_pid", *group)
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                                *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]))
                 .alias("_last")))
    before = Window.partitionBy(*group).orderBy("_pid")
    ends = ends.withColumn("_prev", F.lag("_last").over(before)).select("_pid", *group, "_prev")
    out = lagged.join(ends, ["_pid", *group], "left")
    for i, name in enumerate(carry.values()):
        out = out.withColumn(name, F.when(F.col("_first"), F.col("_prev")[f"_c{i}"])
                             .otherwise(F.col(name)))
    return out.drop("_pid", "_first", "_prev")


def running(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
            latest: dict[str, F.Column], counts: dict[str, F.Column]) -> DataFrame:
    """Add running values over each group, from its first row to the current one.

    ``latest`` gives the greatest non-null value so far (a struct that starts
    with the order gives the last row's), ``counts`` the rows so far for which a
    condition holds.  The sort key (group + order) must be unique.  Rows are
    spread over tasks as in :func:`previous_in_order`, and each slice adds the
    totals of the earlier slices of its group.
    """
    group, names = list(group_cols), [*latest, *counts]
    rows = materialize(
        df.select("*", *[c.alias(n) for n, c in latest.items()],
                  *[F.when(c, 1).otherwise(0).cast("bigint").alias(n) for n, c in counts.items()])
        .repartitionByRange(*group, *order_cols).withColumn("_pid", F.spark_partition_id()))

    def total(name: str) -> F.Column:
        return F.max(name) if name in latest else F.sum(name)

    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("_pid", *group).agg(*[total(n).alias(n) for n in names])
              .select("_pid", *group, *[total(n).over(earlier).alias(f"_{n}") for n in names]))
    so_far = Window.partitionBy("_pid", *group).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumns({n: total(n).over(so_far) for n in names})
            .join(slices, ["_pid", *group])
            .withColumns({n: F.greatest(n, f"_{n}") if n in latest
                          else F.col(n) + F.coalesce(f"_{n}", F.lit(0)) for n in names})
            .drop("_pid", *[f"_{n}" for n in names]))
