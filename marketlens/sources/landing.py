"""Readers of the three landing tables.

The fetchers land catalogue pages, order-book responses and spot depth
snapshots as Parquet tables named ``market_pages``, ``book_snapshots`` and
``spot_depth`` in one folder.  These readers turn them into flat rows; they
never parse or clean what the operators downstream are meant to clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import LANDING, MARKET_ENTRY


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landing table, read with its declared schema."""
    return spark.read.schema(LANDING[name]).parquet(landing_path(landing_dir, name))


def read_as_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landing table with every column that any of its files carries, declared or not."""
    return spark.read.option("mergeSchema", True).parquet(landing_path(landing_dir, name))


def read_landed_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalogue entries with every field that any landed page carries, declared or not."""
    return read_as_landed(spark, landing_dir, "market_pages").select(F.explode("data").alias("entry")).select("entry.*")


def market_entries(pages: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per element of ``data`` of every page, with ``page_id``, ``fetched_at``
    and the element's 1-based ``position``; pages without data add nothing.

    Also carries ``landed_at`` so that incremental loads can order arrivals.
    With ``fields``, only those entry fields are read: each is taken as its own
    array (``data.<field>``) and the arrays are zipped back, which lets the
    Parquet scan skip every other nested field (long descriptions, images).
    """
    if fields is None:
        exploded = pages.select(
            "page_id", "fetched_at", "landed_at",
            F.posexplode("data").alias("pos", "entry"))
        names = [f.name for f in MARKET_ENTRY.fields]
    else:
        names = [f.name for f in MARKET_ENTRY.fields if f.name in fields]
        zipped = F.arrays_zip(*[F.col(f"data.{n}").alias(n) for n in names])
        exploded = pages.select(
            "page_id", "fetched_at", "landed_at", F.posexplode(zipped).alias("pos", "entry"))
    cols = [F.col("entry")[n].alias(n) for n in names]
    return exploded.select(
        "page_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        *cols, "landed_at")


def read_market_pages(pages: DataFrame) -> DataFrame:
    """Catalogue entries exactly as landed, repeats kept (key ``page_id, position``)."""
    return market_entries(pages).drop("landed_at")


def read_book_snapshots(snapshots: DataFrame) -> DataFrame:
    """Successful book responses (status 200), exact repeated rows counted once."""
    return (snapshots.where(F.col("status") == 200)
            .drop("status")
            .distinct())


def spot_levels(depth: DataFrame) -> DataFrame:
    """One row per ``[price, volume]`` entry of each side of each snapshot.

    ``position`` is the 1-based place in its list; price and volume are parsed
    as doubles, NULL when they do not parse.  ``landed_at`` is carried.
    """
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")))
    per_side = depth.select(
        "currency_pair", "retrieve_time", "last_update_id", "landed_at",
        F.inline(sides))
    lv = per_side.select(
        "currency_pair", "retrieve_time", "last_update_id", "landed_at", "side",
        F.posexplode("levels").alias("pos", "level"))
    return lv.select(
        "currency_pair", "retrieve_time", "last_update_id", "side",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.try_element_at("level", F.lit(1)).try_cast("double").alias("price"),
        F.try_element_at("level", F.lit(2)).try_cast("double").alias("volume"),
        "landed_at")


def read_spot_depth(depth: DataFrame) -> DataFrame:
    """Spot levels of the distinct landed snapshots, pair name as landed."""
    return spot_levels(depth.distinct()).drop("landed_at")
