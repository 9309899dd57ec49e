"""Mixing document sources to target weights, by capped water-filling.

Sources share a budget of words by weight. A source's share may not exceed
``max_epochs`` passes over it; what it cannot take goes to the others by
weight, until none is above. Each document is then repeated whole as often as
the target asks of its source, and a seeded part of the documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.text import joinable

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 4096


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with the words that the mix takes of each document.

    ``docs`` needs doc_id, text and source. Sources in code point order, null
    last, have the given positive weights, repeated as needed; they share
    ``budget`` times all words. Added columns (existing ones of these names are
    replaced): size, the document's words (0 without text); source_size;
    target, the words wanted of its source; taken, the words taken of the
    document, repeats counted. ``taken`` is a number of whole repetitions, plus
    one more for documents whose seeded hash is low, plus a part of one for the
    few at the border, so a source's sum meets its target but for rounding.
    Rows with the same doc_id are treated alike. Reruns give the same result.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_BINS))
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                            .cast("long"))
    bins = sized.groupBy("source", draw.alias("bin")).agg(F.sum("size").alias("n"))
    plan = joinable(_plan(bins, weights, budget, max_epochs), "mix", rows=100_000)
    once_more = (F.when(draw < F.col("_border"), F.col("size"))
                 .when(draw == F.col("_border"), F.round(F.col("size") * F.col("_part")))
                 .otherwise(0))
    kept = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    return (sized.select(*kept).join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*kept, "source_size", "target",
                    (F.col("_whole") * F.col("size") + once_more).cast("long").alias("taken")))


def _plan(bins: DataFrame, weights: Sequence[float], budget: float,
          max_epochs: float) -> DataFrame:
    """One row per source: its target, whole repetitions, and who is taken once more.

    With sources ordered by cap over weight, the level that the rest would
    share if all before were at their caps rises up to the last capped source
    and falls after it; its maximum is the water level.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
              .rowsBetween(Window.unboundedPreceding, -1))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    shares = (bins.groupBy("source").agg(F.sum("n").alias("source_size"))
              .withColumn("place", place).withColumn("weight", weight)
              .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
              .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(budget))
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything)
                             - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
              .withColumn("_whole", F.when(F.col("source_size") > 0,
                                           F.floor(F.col("target") / F.col("source_size")))
                          .otherwise(0))
              .withColumn("more", F.col("target") - F.col("_whole") * F.col("source_size"))
              .select(F.col("source").alias("_source"), "source_size", "target", "_whole", "more"))
    up_to = (F.sum("n").over(Window.partitionBy("source").orderBy("bin")))
    border = F.struct(F.col("bin").alias("_border"),
                      F.try_divide(F.col("more") - F.col("up_to") + F.col("n"), "n").alias("_part"))
    return (bins.withColumn("up_to", up_to)
            .join(shares, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source", "source_size", "target", "_whole")
            .agg(F.min(F.when(F.col("up_to") > F.col("more"), border)).alias("_at"))
            .select("_source", "source_size", "target", "_whole", "_at.*"))
