"""Mix sources to target weights by Poisson replication.

Every source has a target share of the mixed corpus, hence a mean number of repetitions for
its documents. A document's own count comes from inverting the Poisson distribution of that
mean at a uniform value hashed from the seed and the row, so a recomputed task draws the same
counts. Rows are then exploded by their count and dealt out by a second hash, which
spreads any hot source over all partitions.

Only DataFrame functions run here. The table of rates has one row per source and is written
first, so the planner knows its true size when it chooses how to join it.

Defined results for odd rows: a null source is a source of its own; null and empty texts count
as one character; exact repeats of a row draw the same count; an empty table gives no rows;
input columns called ``copy`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """``mix_source``, its share of the characters before and after, and ``rate``, the mean repetitions.

    ``weights`` are relative target shares; a source that they leave out gets none of the mix.
    Without them a source's weight is its size raised to ``exponent``, which lifts small
    sources. The mix is ``epochs`` times as long as the input.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.sum(F.greatest(F.length("text"), F.lit(1))).cast("double").alias("chars")
    )
    if weights is None:
        weight = F.pow("chars", F.lit(exponent))
    else:
        listed = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        weight = F.coalesce(F.create_map(*listed)[F.col("mix_source")], F.lit(0.0)) if listed else F.lit(0.0)
    rates = stored(sizes.withColumn("weight", weight), "mix-rates")
    total = rates.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return rates.select("mix_source", F.lit(0.0).alias("share"), F.lit(0.0).alias("target_share"), F.lit(0.0).alias("rate"))
    return rates.select(
        "mix_source",
        (F.col("chars") / total.chars).alias("share"),
        (F.col("weight") / total.weight).alias("target_share"),
        (F.col("weight") / total.weight * epochs * total.chars / F.col("chars")).alias("rate"),
    )


#: Cumulative Poisson probabilities of 0, 1, 2, ... until the tail is below a double's precision.
_STEPS = """
aggregate(
  sequence(1, cast(rate + 10 * sqrt(rate) + 20 as int)),
  named_struct('log_p', -rate, 'total', exp(-rate), 'steps', array(exp(-rate))),
  (s, k) -> named_struct(
    'log_p', s.log_p + ln(rate) - ln(k),
    'total', s.total + exp(s.log_p + ln(rate) - ln(k)),
    'steps', concat(s.steps, array(s.total + exp(s.log_p + ln(rate) - ln(k))))),
  s -> s.steps)
"""


def _uniform(*parts) -> F.Column:
    """A value in [0, 1) from 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled, with ``copy`` counting a row's repeats from 1."""
    rates = source_rates(docs, weights, exponent, epochs).where("rate > 0").select("mix_source", F.expr(_STEPS).alias("mix_steps"))
    # The row travels as one value, so its column names cannot clash with those used here.
    row = F.struct(*[c for c in docs.columns if c != "copy"])
    draw = _uniform(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))
    rows = docs.select(row.alias("row"), F.col("source").alias("row_source"), draw.alias("draw"))
    repeats = F.size(F.filter("mix_steps", lambda step: step <= F.col("draw")))
    repeated = rows.join(rates, rows["row_source"].eqNullSafe(rates["mix_source"])).withColumn("repeats", repeats).where("repeats > 0")
    copies = repeated.select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
    return (
        copies.select("row", "copy", F.xxhash64(F.lit(seed), "draw", "copy").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", "copy")
    )
