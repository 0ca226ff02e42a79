"""Stable dense surrogate numbers for publications.

Numbers follow ``(first_batch, id)``: the DOIs first seen in batch b get
the next numbers in code-point order, so a DOI keeps its number whatever
later batches bring. Numbering is distributed: the keys are range
partitioned and sorted, the partitioning is materialised with a reliable
checkpoint (its boundaries are sampled, so it must not be recomputed), and
each row's number is its partition's offset plus its place in the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflow.operators.loading import valid_publication_rows
from biblioflow.session import shared_folder

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog


def dense_numbers(df: DataFrame, order: list[str], start: int = 0,
                  name: str = "surrogate_id") -> DataFrame:
    """Add ``name``: 0-based (plus ``start``) position of each row in ``order``.

    ``order`` must be a total order (unique per row).
    """
    spark = df.sparkSession
    shared_folder(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce("_offset", F.lit(0)) + local + F.lit(start))
            .drop("_part", "_row", "_offset"))


def assign_surrogate_ids(cat: "Catalog") -> DataFrame:
    """``(id, surrogate_id)`` for every DOI with a valid CSV row."""
    firsts = cat.publications.select("id", "first_batch")
    return dense_numbers(firsts, ["first_batch", "id"]).select("id", "surrogate_id")


def extend_surrogate_ids(stored: DataFrame | None, batch_ids: DataFrame) -> DataFrame:
    """Number the DOIs of one batch that ``stored`` does not hold yet.

    ``batch_ids`` has a column ``id``; known DOIs keep their numbers, new ones
    continue after the largest stored number in code-point order. Returns
    the new ``(id, surrogate_id)`` rows only; rerunning a batch returns none.
    """
    new = batch_ids.select("id").distinct()
    start = 0
    if stored is not None:
        new = new.join(stored.select("id"), "id", "left_anti")
        top = stored.agg(F.max("surrogate_id")).first()[0]
        start = 0 if top is None else top + 1
    return dense_numbers(new, ["id"], start=start).select("id", "surrogate_id")


def number_batches(spark: SparkSession, path: str, pub_rows: DataFrame, batches: list[int]) -> DataFrame:
    """Number the DOIs of each batch in turn in the id map stored at ``path``; returns the map.

    Stored numbers never change, whichever batches are loaded again.
    """
    rows = valid_publication_rows(pub_rows)
    spark.createDataFrame([], "id string, surrogate_id bigint").write.mode("append").parquet(path)
    for batch in batches:
        new = extend_surrogate_ids(spark.read.parquet(path), rows.where(F.col("batch") == batch))
        new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def authorships(cat: "Catalog", surrogate_ids: DataFrame) -> DataFrame:
    """Authorships of DOIs with a surrogate number, carrying that number."""
    return (cat.authors.join(surrogate_ids.withColumnRenamed("id", "doi"), "doi")
            .select("doi", "orcid", "pos", "surrogate_id"))
