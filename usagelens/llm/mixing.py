"""Mixes sources to target weights by repeating or thinning out their documents.

Each source's share of the word budget follows its weight, but no source is
repeated beyond a number of epochs; what it cannot take is shared out among the
others by weight until no source is above its limit. A source's target becomes
whole repetitions of all its documents and, for the rest, one more copy of those
documents whose seeded hash lies below a cut-off that meets the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .text import words

MAX_EPOCHS = 2.0
BUDGET = 1.5
SEED = 17
#: Hashes have 63 bits; their upper bits number the bins in which a source's cut-off is first sought.
_BIN_SHIFT = 51


def _order(doc_id: str, text: str, seed: int) -> Column:
    """A document's fixed place in the sampling order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 1)


def fill_levels(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with each one's ``target``: its weight times a common level, at most its limit.

    The level rises while full sources hand on their excess; only totals reach
    the driver. Sources of weight null or 0 get nothing.
    """
    limit = F.col("source_size") * max_epochs
    weight = F.coalesce("weight", F.lit(0.0))
    level = 0.0
    while True:
        full = limit <= weight * level
        sums = sources.agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, weight)).alias("open")).first()
        if not sums.open:
            break
        risen = (budget - (sums.full or 0.0)) / sums.open
        if risen <= level or math.isclose(risen, level, rel_tol=1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(limit, weight * level))


def _cut_offs(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source with a fraction to sample: the largest hash taken once more, and one document beyond it.

    Documents up to the cut-off don't exceed the fraction; the one whose size
    comes nearest to what is still missing then makes up for it.
    """
    bins = measured.groupBy("source", F.shiftright("order", _BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    summed = bins.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("size")).alias("b")
    wanted = sources.where("rest > 0").select("source", "rest").alias("s")
    crossing = summed.join(wanted, F.col("b.source").eqNullSafe(F.col("s.source")))
    crossing = stored(crossing.where("before < rest and upto >= rest").select("b.source", "bin", "before", "rest"), "crossing-bins").alias("c")
    inside = measured.alias("m").join(crossing, F.col("m.source").eqNullSafe(F.col("c.source")) & (F.shiftright("m.order", _BIN_SHIFT) == F.col("c.bin")))
    inside = inside.select("m.source", "bin", "before", "rest", "size", "order")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("order")) + F.col("before")
    fits = inside.withColumn("so_far", so_far).withColumn("fits", F.col("so_far") <= F.col("rest"))
    below_bin = F.shiftleft("bin", _BIN_SHIFT) - 1
    cut = stored(fits.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.first(below_bin)).alias("cut_off"),
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("so_far"))), F.first("before"))).alias("missing"),
    ), "cut-offs").alias("c")
    beyond = measured.alias("m").join(cut, F.col("m.source").eqNullSafe(F.col("c.source")) & (F.col("m.order") > F.col("c.cut_off")))
    off = F.abs(F.col("size") - F.col("missing"))
    nearest = F.min(F.when(off < F.col("missing"), F.struct(off.alias("off"), "order")))
    return cut.join(beyond.groupBy("m.source").agg(nearest.alias("nearest")).alias("n"), F.col("c.source").eqNullSafe(F.col("n.source")), "left").select(
        "c.source", "cut_off", F.col("nearest.order").alias("extra")
    )


def plan_mixture(
    docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
    budget: float = BUDGET, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """The measured documents and, per source, size, target, whole repetitions and sampling cut-off.

    ``weights`` has ``source`` and ``weight``; ``budget`` is the mixture's size
    relative to the words of all documents.
    """
    size = F.size(words(F.col(text))).cast("long")
    measured = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), _order(doc_id, text, seed).alias("order")), "sizes")
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    joined = totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
    sources = stored(joined.select("t.source", "source_size", F.col("weight").cast("double").alias("weight")), "source-sizes")
    words_in_all = sources.agg(F.sum("source_size")).first()[0] or 0
    filled = fill_levels(sources, budget * words_in_all, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0).cast("long"))
    filled = stored(filled.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    cut = _cut_offs(measured, filled).alias("c")
    plan = filled.alias("f").join(cut, F.col("f.source").eqNullSafe(F.col("c.source")), "left")
    return measured, stored(plan.select("f.source", "source_size", "target", "whole", "cut_off", "extra"), "mixture-plan")


def _copies(order: Column) -> Column:
    once_more = (order <= F.col("plan.cut_off")) | order.eqNullSafe(F.col("plan.extra"))
    return F.col("plan.whole") + F.coalesce(once_more.cast("long"), F.lit(0))


def mixture_counts(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """Per document row: id, words, its source's words and target, copies in the mixture and words these hold.

    Null and empty texts have no words and take no room. Documents without a
    source form one source. Rows repeated with the same id and text share their
    place in the sampling order. Other columns are ignored.
    """
    measured, plan = plan_mixture(docs, weights, doc_id, source, text, **options)
    joined = measured.alias("m").join(plan.alias("plan"), F.col("m.source").eqNullSafe(F.col("plan.source")), "left")
    copies = _copies(F.col("m.order"))
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mix_documents(
    docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = SEED, **options
) -> DataFrame:
    """The mixture itself: every row of ``docs`` as often as it is taken, numbered by ``repetition`` from 1."""
    _, plan = plan_mixture(docs, weights, doc_id, source, text, seed=seed, **options)
    joined = docs.drop("repetition").alias("d").join(plan.alias("plan"), F.col(f"d.`{source}`").eqNullSafe(F.col("plan.source")))
    copies = _copies(_order(f"d.`{doc_id}`", f"d.`{text}`", seed))
    return joined.where(copies > 0).select("d.*", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("repetition"))


def cyclic_weights(docs: DataFrame, source: str = "source", cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources by code point, null last; for corpora without weights of their own."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in cycle]), F.pmod(place, F.lit(len(cycle))))
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", weight)
