"""Snapshot selection and ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, col: str = "retrieve_time") -> DataFrame:
    """Rows at the table-wide greatest ``col`` (not the latest per key).

    The maximum is a scalar subquery, evaluated once before the scan, so a
    table partitioned by snapshot date can prune to the newest partition.
    """
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def last_n_snapshots(df: DataFrame, n: int = 2, col: str = "retrieve_time") -> DataFrame:
    """Rows whose ``col`` is among the ``n`` greatest distinct values (a semi-join to n rows)."""
    newest = df.select(col).where(F.col(col).isNotNull()).distinct() \
        .orderBy(F.col(col).desc()).limit(n)
    return df.join(F.broadcast(newest), col, "left_semi")


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    The limit runs as a per-partition top-k before a single small merge, so
    only ``k`` rows per task ever leave their partition.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Every row numbered 1..n in ``order`` (a total order) without gathering the rows
    in one task.

    Rows are range-partitioned and sorted on ``order``; each row's place inside
    its partition comes from ``monotonically_increasing_id`` (partition index in
    the high bits).  The numbered rows are checkpointed into the shared folder,
    so the per-partition counts (one row per partition) and the rows read the
    same partitions; counts turn local places into global ranks.
    """
    from marketlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumn("_part", F.shiftrightunsigned("_id", LOCAL_BITS))
                .withColumn("_local", F.col("_id").bitwiseAND((1 << LOCAL_BITS) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_id", "_part", "_local", "_offset"))
