"""Mix a corpus to target shares by raking token weights.

Iterative proportional fitting scales the token weight of every (source,
language, topic) cell until the weighted tokens of each source, each language
and each topic meet their targets at once. Documents are then sampled with
probabilities in proportion to their cell's weight.

Texts are read once to count tokens; the fitting itself runs on one row per
cell. Everything is built-in column functions, aggregations and joins.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.runtime import ensure_checkpoint_dir
from txweave.sources.tables import read_table

TOLERANCE = 0.001
MOST_ROUNDS = 50
# Topics by a phrase or sign that marks them, the first that fits; other texts are "prose".
TOPIC_SIGNS = {"licence": "Released under the", "contact": "@", "table": " | "}
MARGINS = ("source", "lang", "topic")


def topic(text: Column, signs: dict[str, str] = TOPIC_SIGNS) -> Column:
    """The first topic whose sign the text contains, else ``prose``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return reduce(lambda rest, name: F.when(F.contains(text, F.lit(signs[name])), name).otherwise(rest),
                  reversed(signs), F.lit("prose"))


def tokens(text: Column) -> Column:
    """White-space separated tokens, by the spaces and line breaks between them; none in a null or blank text."""
    text = F.trim(F.coalesce(text.cast("string"), F.lit("")))
    breaks = F.char_length(text) - F.char_length(F.translate(text, " \n", ""))
    return F.when(text == "", F.lit(0)).otherwise(breaks + 1).cast("bigint")


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``margin, share``: today's token shares raised to ``power`` and rescaled; below 1 evens them out."""
    held = cells.groupBy(margin).agg(F.sum("tokens").alias("t")).filter("t > 0").select(
        margin, F.pow(F.col("t").cast("double"), F.lit(power)).alias("p"))
    return held.crossJoin(F.broadcast(held.agg(F.sum("p").alias("total")))).select(
        margin, (F.col("p") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (margins and ``tokens``) with ``factor``, which scales each cell's tokens.

    ``targets`` maps each margin to its ``margin, share`` rows. Fitting ends
    once every margin is within ``tolerance`` of its target, or after
    ``MOST_ROUNDS`` where targets contradict each other. Values without a target and cells
    without tokens get factor 0.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    fitted = cells.withColumn("factor", F.when(F.col("tokens") > 0, F.lit(1.0)).otherwise(0.0))
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    for _ in range(MOST_ROUNDS):
        off = F.lit(0.0)
        for margin, shares in targets.items():
            sums = fitted.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("factor")).alias("_sum"))
            step = sums.join(shares, sums[margin].eqNullSafe(shares[margin])).select(
                sums[margin].alias("_value"), (F.col("share") * F.lit(float(whole)) / F.col("_sum")).alias("_step"))
            step = F.broadcast(step) if margin != MARGINS[0] else step
            fitted = fitted.join(step, F.col(margin).eqNullSafe(F.col("_value")), "left").withColumn(
                "factor", F.coalesce(F.col("factor") * F.col("_step"), F.lit(0.0))).withColumn(
                f"_off_{margin}", F.abs(F.coalesce("_step", F.lit(1.0)) - 1)).drop("_value", "_step")
            off = F.greatest(off, F.col(f"_off_{margin}"))
        fitted = fitted.withColumn("_off", off).drop(*[f"_off_{m}" for m in targets]).checkpoint()
        worst = fitted.filter("factor > 0").agg(F.max("_off")).first()[0]
        fitted = fitted.drop("_off")
        if worst is None or worst <= tolerance:
            break
    else:
        logging.getLogger(__name__).warning("after %d rounds some margin is still off by %.2g of its target", MOST_ROUNDS, worst)
    return fitted


def inclusion(fitted: DataFrame, kept_share: float) -> DataFrame:
    """``fitted`` with ``probability``, at most 1, so that ``kept_share`` of all tokens is expected.

    Cells that would need more than they hold are taken whole, and the scale of
    the others rises until the rest of the budget is spent.
    """
    total = fitted.agg(F.sum("tokens")).first()[0] or 0
    budget, scale = kept_share * total, 0.0
    while True:
        full = F.col("factor") * scale >= 1
        whole, open_ = fitted.agg(F.sum(F.when(full, F.col("tokens"))),
                                  F.sum(F.when(~full, F.col("tokens") * F.col("factor")))).first()
        wider = (budget - (whole or 0)) / open_ if open_ else scale
        if wider <= scale * (1 + 1e-12):
            return fitted.withColumn("probability", F.least(F.lit(1.0), F.col("factor") * scale))
        scale = wider


def mix(docs: DataFrame, kept_share: float = 0.7, powers: dict[str, float] | None = None, seed: int = 42,
        text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with its ``topic, tokens, factor, probability, sampled`` in one struct ``mixing``.

    ``powers`` tempers each margin's shares. Whether a document is sampled
    depends on its id and ``seed`` alone, so a repeated run draws the same and
    repeated rows share their fate. Null sources and languages are values of
    their own. Texts without tokens have probability 0. No rows give no rows.
    """
    powers = powers or {"source": 0.7, "lang": 0.7, "topic": 1.0}
    own = docs.withColumn("mixing", F.struct(
        F.col("source").alias("source"), F.col("lang").alias("lang"), topic(F.col(text)).alias("topic"),
        tokens(F.col(text)).alias("tokens")))
    cells = own.groupBy(*[F.col(f"mixing.{m}").alias(m) for m in MARGINS]).agg(
        F.sum("mixing.tokens").alias("tokens"))
    cells = cells.checkpoint()
    targets = {m: tempered_targets(cells, m, powers[m]).checkpoint() for m in MARGINS}
    fitted = inclusion(rake(cells, targets), kept_share)
    cell = fitted.select(F.struct(*MARGINS, "factor", "probability").alias("_cell"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    same = reduce(lambda a, b: a & b, [F.col(f"mixing.{m}").eqNullSafe(F.col(f"_cell.{m}")) for m in MARGINS])
    return own.join(cell, same).withColumn("mixing", F.struct(
        "mixing.topic", "mixing.tokens", "_cell.factor", "_cell.probability",
        (draw < F.col("_cell.probability")).alias("sampled"))).drop("_cell")


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``mix`` samples, all columns as they were."""
    read = {"source", "lang", options.get("text", "text"), options.get("doc_id", "doc_id")}
    # Other columns are numbered meanwhile, so that none is taken for one of the mix's own.
    names = [c if c in read else f"own_{i}" for i, c in enumerate(docs.columns)]
    return mix(docs.toDF(*names), **options).filter("mixing.sampled").select(*names).toDF(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's calibrated weight, its probability and whether it is sampled."""
    return mix(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "lang", "mixing.*")
