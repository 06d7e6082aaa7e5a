"""Running totals at chosen moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def totals_before(
    rows: DataFrame, moments: DataFrame, key: str, sums: Sequence[str], bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Each moment with what the rows of its key added up to strictly before it.

    Both tables have ``key`` and ``at`` (microseconds); ``rows`` also has the columns ``sums``.
    Returns the columns of ``moments``, the totals of ``sums`` (0 without earlier rows) and
    ``latest``, the ``at`` of the latest earlier row. A window from t1 to t2 is the difference
    between the totals of its ends, so its length costs nothing.

    Rows and moments are summed in partitions of (key, time bucket); one row per such bucket
    carries the totals over to later ones. A busy key is spread over its buckets."""
    asked = moments.columns
    events = (
        rows.select(key, "at", *sums, F.col("at").alias("latest"), F.lit(False).alias("__asked"))
        .unionByName(moments.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
        .withColumn("__bucket", F.floor(F.col("at") / bucket_micros))
    )
    buckets = events.groupBy(F.col(key).alias("__key"), F.col("__bucket").alias("__b")).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("latest").alias("latest")
    )
    earlier = Window.partitionBy("__key").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        "__key",
        "__b",
        *[F.sum(c).over(earlier).alias(f"__{c}_carried") for c in sums],
        F.max("latest").over(earlier).alias("__latest_carried"),
    )
    before = Window.partitionBy(key, "__bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = {c: F.sum(c).over(before) for c in sums} | {"latest": F.max("latest").over(before)}
    found = events.withColumns(totals).where("__asked")
    found = found.join(carried, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__bucket") == F.col("__b")))
    none = F.lit(0)
    return found.select(
        *asked,
        *[(F.coalesce(c, none) + F.coalesce(f"__{c}_carried", none)).alias(c) for c in sums],
        F.coalesce("latest", "__latest_carried").alias("latest"),
    )
