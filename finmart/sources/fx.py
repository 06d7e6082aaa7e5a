"""FX service payloads: ``{"rates": {"YYYY-MM-DD": {"CODE": rate}}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATES_SCHEMA = "struct<rates: map<string, map<string, string>>>"


def fx_json_flatten(payloads: DataFrame, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One row per payload, date and currency inside ``rates``.

    The base currency is the payload's ``base_currency`` column. Malformed
    bodies parse to NULL and empty ``rates`` explode to nothing, so neither
    stops the other payloads; a JSON null rate stays NULL and
    so does one that is no number. Parsing is the
    built-in JSON reader, per row, inside the scan's stage."""
    parsed = payloads.select(
        *keep, "base_currency", F.from_json("body", RATES_SCHEMA, {"mode": "PERMISSIVE"}).alias("__p")
    )
    by_date = parsed.select(*keep, "base_currency", F.explode("__p.rates").alias("__day", "__rates"))
    by_ccy = by_date.select(*keep, "base_currency", "__day", F.explode("__rates").alias("target_currency", "rate"))
    return by_ccy.select(
        *keep,
        "base_currency",
        "target_currency",
        F.try_to_date("__day", "yyyy-MM-dd").alias("date"),
        F.col("rate").try_cast("double").alias("rate"),
    )
