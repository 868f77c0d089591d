"""Groups of rows, described by a few column values, in which an event is more frequent than around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conditions(df: DataFrame, columns: Sequence[str], total: int, min_share: float) -> list[tuple[str, str]]:
    """The conditions ``(column, value)`` that hold for ``min_share`` of all rows or more, in column order."""
    value = F.posexplode(F.array(*[F.col(c) for c in columns])).alias("column", "value")
    counts = df.select(value).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # A column has at most 1 / min_share such values, however large the table is.
    frequent = counts.where((F.col("n") / total >= min_share) & F.col("value").isNotNull()).collect()
    return [(columns[r["column"]], r["value"]) for r in sorted(frequent, key=lambda r: (r["column"], r["value"]))]


def rising_segments(
    df: DataFrame, columns: Sequence[str], event: Column, min_share: float = 0.01, max_conditions: int = 3
) -> DataFrame:
    """Segments of up to ``max_conditions`` column values where every condition raises the rate of ``event``.

    A segment holds at least ``min_share`` of all rows, and leaving out any one condition gives a lower
    rate. Rows are first counted per combination of frequent values; each combination then counts towards all
    segments it belongs to, as one number per segment, summed per task before the shuffle.
    Returns ``conditions`` (texts ``column=value``), ``n_rows`` and ``n_events``.
    """
    total = df.count()
    conditions = _conditions(df, columns, total, min_share)
    base = len(conditions) + 1

    def condition(column: str) -> Column:
        own = [(value, i) for i, (c, value) in enumerate(conditions, start=1) if c == column]
        if not own:
            return F.lit(None).cast("long")
        known = F.create_map(*[F.lit(x) for value, i in own for x in (value, i)])
        return F.try_element_at(known, F.col(column)).cast("long")

    held = F.array_compact(F.array(*[condition(c) for c in columns])).alias("rest")
    parts = df.select(held, event.alias("event")).groupBy("rest").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("events"))
    parts = parts.withColumn("segment", F.lit(0).cast("long"))
    for _ in range(max_conditions):
        # Take one of the remaining conditions, or 0 for none, which leaves nothing to take after it.
        taken = F.posexplode(F.concat("rest", F.array(F.lit(0).cast("long")))).alias("i", "id")
        parts = parts.select("n", "events", "segment", "rest", taken).select(
            "n", "events", (F.col("segment") * base + F.col("id")).alias("segment"),
            F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest"),
        )
    counts = parts.groupBy("segment").agg(F.sum("n").alias("n"), F.sum("events").alias("events")).where(F.col("n") / total >= min_share)
    digits = [F.floor(F.col("segment") / F.lit(base**i)) % base for i in reversed(range(max_conditions))]
    segments = counts.select(F.filter(F.array(*digits), lambda i: i > 0).alias("ids"), "n", "events")

    wider = segments.select(F.col("ids").alias("wider"), F.col("n").alias("wider_n"), F.col("events").alias("wider_events"))
    one_less = segments.select("*", F.posexplode("ids").alias("i", "id"))
    one_less = one_less.withColumn("wider", F.expr("filter(ids, (x, j) -> j != i)")).join(wider, "wider")
    exact = lambda count: F.col(count).cast("decimal(18,0)")
    raises = exact("events") * exact("wider_n") > exact("wider_events") * exact("n")
    rising = one_less.groupBy("ids", "n", "events").agg(F.bool_and(raises).alias("rising")).where("rising")
    names = F.array(*[F.lit(f"{c}={value}") for c, value in conditions]).cast("array<string>")
    texts = F.transform("ids", lambda i: F.get(names, i.cast("int") - 1))
    return rising.select(texts.alias("conditions"), F.col("n").alias("n_rows"), F.col("events").alias("n_events"))
