"""Mixing sources by temperature.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised. The exponent is found by bisection,
to meet a wanted entropy of the weights or a limit on how often the smallest
source is repeated. The weights are then realised as epochs: every source is
passed through whole blocks of documents in a new random order each time, up to
its token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.stored import stored

MOST_REPEATS = 2.0
BLOCKS = 256
_GRID = 16
_ROUNDS = 6
WORD = r"[^\x20\x09-\x0D]+"


def source_tokens(documents: DataFrame) -> DataFrame:
    """Tokens per source of ``documents`` (source, tokens)."""
    return documents.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")


def mixing_exponent(sources: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> float:
    """The largest exponent up to 1 whose weights have at least ``entropy`` (in nats), or the smallest from 0
    that repeats no source more than ``most_repeats`` times as often as the largest one.

    Each round computes both figures for a grid of exponents and goes on within
    the step where the limit is passed; only these figures leave the cluster.
    A limit that can't be met gives the nearest end.
    """
    if (entropy is None) == (most_repeats is None):
        raise ValueError("give either entropy or most_repeats")
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    share = sources.select((F.col("tokens") / F.lit(float(total))).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        steps = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        x = F.col("x")
        figures = share.select("p", F.posexplode(F.array(*[F.lit(s) for s in steps])).alias("i", "x")).groupBy("i").agg(
            F.sum(F.pow("p", x)).alias("z"),
            F.sum(F.pow("p", x) * x * F.log("p")).alias("plogp"),
            F.max(F.pow("p", x - 1)).alias("most"),
            F.min(F.pow("p", x - 1)).alias("least"),
        )
        figures = figures.select("i", (F.log("z") - F.col("plogp") / F.col("z")).alias("entropy"), (F.col("most") / F.col("least")).alias("repeats"))
        rows = sorted(figures.collect())
        if entropy is not None:
            at = max([r.i for r in rows if r.entropy >= entropy], default=0)
            low, high = steps[at], steps[min(at + 1, _GRID)]
        else:
            at = min([r.i for r in rows if r.repeats <= most_repeats], default=_GRID)
            low, high = steps[max(at - 1, 0)], steps[at]
    return low if entropy is not None else high


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))


def _tokens() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")


def block_epochs(blocks: DataFrame, seed: int = 0, entropy: float | None = None, most_repeats: float | None = MOST_REPEATS, budget: int | None = None) -> DataFrame:
    """How often each block (source, block, tokens) is read: adds weight, the source's share of the mixture, and epochs.

    A source reads all its blocks in every full epoch, and in the last one, in an
    order of its own, those of which at least half fits into the rest of its budget.
    """
    sources = source_tokens(blocks)
    exponent = mixing_exponent(sources, entropy, None if entropy is not None else most_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale, least = sources.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    scale, least = scale or 1.0, least or 1.0
    total = float(budget) if budget is not None else scale / least
    weight = power / scale
    weights = sources.select(F.col("source").alias("of"), weight.alias("weight"), (weight * total / F.col("tokens")).alias("wanted"), F.col("tokens").alias("all"))
    full = F.floor(F.col("wanted") + 1e-9)
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), full + 1, "block"), "block")
    room = (F.col("wanted") - full) * F.col("all") - F.sum("tokens").over(order) + F.col("tokens") / 2
    joined = blocks.join(weights, F.col("source").eqNullSafe(F.col("of")), "left")
    epochs = F.coalesce(full + F.when((F.col("tokens") > 0) & (room >= 0), 1).otherwise(0), F.lit(1))
    return joined.select("source", "block", "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), epochs.cast("int").alias("epochs"))


def _read(rows: DataFrame, table: DataFrame) -> DataFrame:
    """A row of ``rows`` (source, block and others) for each epoch in which its block is read."""
    table = stored(table.select(F.col("source").alias("of"), F.col("block").alias("in"), "weight", "epochs"), "block-epochs")
    read = rows.join(table, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).where("epochs > 0")
    return read.withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs")))


def mix_sources(documents: DataFrame, seed: int = 0, **target: float | None) -> DataFrame:
    """The training order of ``documents`` (doc_id, text, source) under temperature weights.

    Returns a row for each time a document is read: doc_id, source, tokens
    (words of the text), epoch (from 1), weight (the source's share of the
    mixture) and place: reading by place gives the blocks of all sources in one
    random permutation per epoch, with each block's documents together.
    ``target`` is that of ``block_epochs``: entropy or most_repeats, and a budget of
    tokens, met to half a block (about 1/512 of a source). Without a budget the
    mixture is as long as it must be to read every document at least once. A
    source without words is read once. Null sources are one source. Repeated
    rows are read as often as they are there.
    """
    rows = stored(documents.select("doc_id", "source", _tokens(), _block(seed).alias("block")), "document-tokens")
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    place = F.struct("epoch", F.xxhash64(F.lit(seed), "epoch", "source", "block").alias("block"), F.xxhash64(F.lit(seed), "epoch", "doc_id").alias("document"))
    return _read(rows, block_epochs(blocks, seed, **target)).select("doc_id", "source", "tokens", "epoch", "weight", place.alias("place"))


def repeat_documents(documents: DataFrame, seed: int = 0, **target: float | None) -> DataFrame:
    """``documents`` itself, each row as often as ``mix_sources`` reads it, with all its columns whatever their names."""
    rows = documents.select(F.struct("*").alias("row"), "source", _block(seed).alias("block"))
    blocks = stored(documents.select("source", _block(seed).alias("block"), _tokens()).groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    return _read(rows, block_epochs(blocks, seed, **target)).select("row.*")
