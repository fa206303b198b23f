"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come). Bisection finds the exponent that meets a target entropy
or a limit on repetition. The weights then become a schedule: every source is read in
passes, each pass visits the source's blocks in an order of its own, and reading
stops at the source's part of the token budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import stored

BLOCK_TOKENS = 1 << 20
STEPS = 30


def word_tokens(text_col: str = "text") -> Column:
    """Words of a text and one end mark, so that no document is free."""
    return (F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


@dataclass(frozen=True)
class Temperature:
    """An exponent, and the budget in tokens over which its weights are realised."""

    exponent: float
    budget: float


def _shape(sources: DataFrame, exponent: float) -> tuple[float, float]:
    """Sum of the tempered shares, and the entropy in bits of the weights they give."""
    row = sources.agg(
        F.sum(F.pow("share", F.lit(exponent))), F.sum(F.pow("share", F.lit(exponent)) * F.log2("share"))
    ).first()
    return row[0], math.log2(row[0]) - exponent * row[1] / row[0]


def find_temperature(
    sources: DataFrame,
    entropy: float | None = None,
    most_passes: float | None = None,
    budget: float | None = None,
) -> Temperature:
    """Bisect the exponent for ``sources`` (columns ``tokens`` and ``share``).

    Give one target: ``entropy`` in bits, or ``most_passes``, how often the smallest
    source may be read. Without a ``budget`` the smallest one is taken that reads every
    document at least once. A target out of reach gives the nearest end, 0 or 1.
    """
    total, least, most = sources.agg(F.sum("tokens"), F.min("share"), F.max("share")).first()

    def spend(exponent: float, scale: float) -> float:
        return budget or total * scale * most ** (1 - exponent)

    def too_flat(exponent: float) -> bool:
        scale, bits = _shape(sources, exponent)
        if entropy is not None:
            return bits > entropy
        return least ** (exponent - 1) * spend(exponent, scale) / (total * scale) > most_passes

    low, high = 0.0, 1.0
    if not too_flat(low):
        high = low
    for _ in range(STEPS if high > low else 0):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return Temperature(high, spend(high, _shape(sources, high)[0]))


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    most_passes: float | None = None,
    budget: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The training schedule: one row per reading of a document.

    Columns: ``<id_col>``, ``source``, ``tokens``, ``weight`` (the source's part of the
    budget), ``pass`` (0 for the first reading) and ``place``, from 0 to 1. Reading in
    order of ``place`` mixes the sources in their weights throughout. A source ends
    with the document that reaches its part of the budget.

    * A null source counts as the source ``''``; a null text as empty, one token.
    * Repeated rows are documents of their own. Other columns are ignored.
    * No rows give no rows.

    Blocks are dealt by hash and hold about ``block_tokens`` tokens, so a source with a
    third of all rows is as many more tasks, not a longer one.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        word_tokens(text_col).alias("tokens"),
    )
    rows = stored(rows, "token-counts")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    sources = stored(
        rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("share", F.col("tokens") / total),
        "sources",
    )
    if total:
        found = find_temperature(sources, entropy, most_passes, budget)
        scale = _shape(sources, found.exponent)[0]
    else:
        found, scale = Temperature(1.0, 0.0), 1.0
    quotas = sources.select(
        "source",
        F.col("tokens").alias("source_tokens"),
        (F.pow("share", F.lit(found.exponent)) / scale).alias("weight"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
    ).withColumn("quota", F.col("weight") * found.budget)

    dealt = rows.join(quotas.select("source", "blocks"), "source").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "row"), "blocks")
    )
    # A quota a hair over a whole number of passes is that number.
    passes = F.greatest(F.ceil(F.col("quota") / F.col("source_tokens") - 1e-6), F.lit(1))
    turns = (
        dealt.groupBy("source", "block")
        .agg(F.sum("tokens").alias("size"))
        .join(quotas, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
    )
    order = F.xxhash64(F.lit(seed), "pass", "source", "block")
    earlier = Window.partitionBy("source", "pass").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "before", F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("pass") * F.col("source_tokens")
    ).where("before < quota")
    within = (
        Window.partitionBy("source", "block", "pass")
        .orderBy(F.xxhash64(F.lit(seed), "pass", "row"), "row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dealt.select("id", "row", "source", "block", "tokens")
        .join(turns.select("source", "block", "pass", "before", "weight", "quota"), ["source", "block"])
        .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where("start < quota * (1 - 1e-9)")
        .select(
            F.col("id").alias(id_col),
            "source",
            "tokens",
            "weight",
            F.col("pass").cast("int").alias("pass"),
            (F.col("start") / F.col("quota")).alias("place"),
        )
    )


def mixing_job(spark, tables_dir: str, most_passes: float = 4.0) -> DataFrame:
    """Schedule the whole ``documents`` table, no source read more than ``most_passes`` times."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), most_passes=most_passes)
