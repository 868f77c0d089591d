"""Column and table profiles: counts, balances, frequencies, histograms and missing cells.

Every profile is one or two aggregations over the input with map-side partial
aggregation, so the shuffle carries at most one row per group and partition. Per-column
profiles unpivot the columns into ``(position, value)`` pairs inside the scan and
aggregate them in the same job, instead of running one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.casting import is_missing
from tablewright.operators.ordering import with_global_position


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def filtered_count(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name))


def conditional_sum(df: DataFrame, predicate: Column) -> DataFrame:
    """Sum of a boolean predicate: NULL when any comparison is missing, plus a NULL-skipping sum."""
    n_true = F.count_if(predicate).cast("long")
    n_known = F.count(predicate)
    return df.agg(
        F.when(n_known == F.count(F.lit(1)), n_true).alias("n_yes"),
        n_true.alias("n_yes_skip_nulls"),
    )


def class_balance(
    df: DataFrame, predicate: Column, names: Sequence[str] = ("n_total", "n_churned", "n_remainder")
) -> DataFrame:
    """Total, positive and remainder counts from one scan; NULL predicates fall in the remainder."""
    total, positive = F.count(F.lit(1)), F.count_if(predicate).cast("long")
    return df.agg(total.alias(names[0]), positive.alias(names[1]), (total - positive).alias(names[2]))


def _frequencies(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, ranked by count descending, ties by value ascending."""
    freq = _frequencies(df, column)
    ranked = with_global_position(freq, [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "value", "n")


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, numbered in ascending value order."""
    freq = _frequencies(df, column)
    ordered = with_global_position(freq, [F.col("value").asc()], "position")
    return ordered.select(F.col("position").cast("int").alias("position"), "value", "n")


def filtered_group_count(df: DataFrame, predicate: Column, key: str, name: str) -> DataFrame:
    """Rows matching ``predicate`` per value of ``key``; a NULL key forms its own group."""
    return df.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------------------
# Histograms
# ---------------------------------------------------------------------------------------


def histogram_breaks(lo: float, hi: float, n: int) -> list[float]:
    """Equal-width breaks by Sturges' rule with a 1-2-5 step.

    ``ceil(log2(n) + 1)`` classes; the range over the classes is written as ``c * 10^e``
    and the step is 1, 2, 5 or 10 times ``10^e`` for ``c`` up to 1.4, 2.8, 7 or above.
    The ends extend outward to multiples of the step. Breaks are the doubles nearest to
    the exact decimal multiples, so they print as the decimals they stand for.
    """
    if n == 0:
        return []
    if lo == hi:
        return [lo, hi]
    classes = math.ceil(math.log2(n) + 1)
    raw = (hi - lo) / classes
    e = math.floor(math.log10(raw))
    c = raw / 10**e
    if c >= 10:
        c, e = c / 10, e + 1
    if c < 1:
        c, e = c * 10, e - 1
    mult = 1 if c <= 1.4 else 2 if c <= 2.8 else 5 if c <= 7 else 10
    step = Decimal(mult) * (Decimal(10) ** e)
    start = math.floor(Decimal(repr(lo)) / step)
    stop = math.ceil(Decimal(repr(hi)) / step)
    return [float(Decimal(i) * step) for i in range(start, stop + 1)]


def _bin_expr(x: Column, breaks: list[float]) -> Column:
    """1-based bin of ``x`` in right-closed bins; the first bin also holds its lower break."""
    nb = len(breaks) - 1
    if nb <= 0 or breaks[0] == breaks[-1]:
        return F.lit(1)
    arr = F.array(*[F.lit(b) for b in breaks])
    step = (breaks[-1] - breaks[0]) / nb
    guess = F.least(F.greatest(F.ceil((x - F.lit(breaks[0])) / F.lit(step)), F.lit(1)), F.lit(nb))
    guess = guess.cast("int")
    # Correct floating error by comparing against the breaks themselves.
    lower = F.element_at(arr, guess)
    upper = F.element_at(arr, guess + 1)
    return (
        F.when((x <= lower) & (guess > 1), guess - 1)
        .when((x > upper) & (guess < nb), guess + 1)
        .otherwise(guess)
    )


def multi_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Histograms of several numeric columns: one scan for ranges, one for the counts.

    NULL, NaN and infinite values are dropped. Empty bins are kept; a constant column
    gives one bin whose lower and upper breaks are equal; a column with no values gives
    no rows. Output: ``column_name, bin, lower, upper, n``.
    """
    spark = df.sparkSession

    def finite(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)

    stats = df.agg(
        *[
            e
            for i, c in enumerate(columns)
            for e in (
                F.min(finite(c)).alias(f"lo{i}"),
                F.max(finite(c)).alias(f"hi{i}"),
                F.count(finite(c)).alias(f"n{i}"),
            )
        ]
    ).first()
    plan = {}
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        if n:
            plan[c] = histogram_breaks(float(stats[f"lo{i}"]), float(stats[f"hi{i}"]), n)
    bins_schema = "column_name string, bin int, lower double, upper double"
    bin_rows = [
        (c, b + 1, br[b], br[b + 1]) for c, br in plan.items() for b in range(len(br) - 1)
    ]
    all_bins = spark.createDataFrame(bin_rows, bins_schema)
    if not plan:
        return all_bins.withColumn("n", F.lit(0).cast("long")).limit(0)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), finite(c).alias("x"), F.lit(c in plan).alias("has"))
                for c in columns
                if c in plan
            ]
        )
    ).alias("p")
    exploded = df.select(pairs).select("p.column_name", "p.x").where(F.col("x").isNotNull())
    bin_col = F.lit(None).cast("int")
    for c, br in plan.items():
        bin_col = F.when(F.col("column_name") == c, _bin_expr(F.col("x"), br)).otherwise(bin_col)
    counts = exploded.groupBy("column_name", bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # The bin list is bounded by about log2(rows) + 2 entries per column.
    return (
        F.broadcast(all_bins)
        .join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Equal-width histogram of one numeric column with automatic breaks."""
    return multi_histogram(df, [column]).drop("column_name")


# ---------------------------------------------------------------------------------------
# Per-column profiles
# ---------------------------------------------------------------------------------------


def missing_counts(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Missing cells per column in one aggregation; NaN counts in floating columns.

    ``kinds`` maps each column to its reported kind, in output order.
    """
    floating = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    agg = df.agg(
        *[F.count_if(is_missing(c, c in floating)).cast("long").alias(f"m{i}") for i, c in enumerate(kinds)]
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(k).alias("kind"), F.col(f"m{i}").alias("n_missing")
                )
                for i, (c, k) in enumerate(kinds.items())
            ]
        )
    ).alias("r")
    return agg.select(stack).select("r.*")


def _double_text(x: Column) -> Column:
    """A double as text: shortest round-trip decimal with a point, ``NaN`` for NaN.

    Exponents are written out where the digits fit a decimal of 38 places.
    """
    text = x.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    exact = text.contains("E") & (plain.try_cast("double") == x)
    return F.when(F.isnan(x), F.lit("NaN")).when(exact, plain).otherwise(text)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, NULLs, NaNs, exact distinct count and most frequent value of every column.

    One job: each row is unpivoted into ``(position, text, number)`` pairs (text for string
    columns, number for floating ones), aggregated to one row per distinct value (partial
    aggregation collapses repeats before the shuffle), then to one row per column. Numbers
    are written as text only once per distinct value. Ties for the most frequent value go
    to the smallest value.
    """
    fields = df.schema.fields
    pairs = []
    for i, f in enumerate(fields):
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        col = F.col(f"`{f.name}`")
        pairs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                (F.lit(None).cast("string") if is_double else col.cast("string")).alias("s"),
                (col.cast("double") if is_double else F.lit(None).cast("double")).alias("num"),
            )
        )
    values = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = values.groupBy("position", "s", "num").agg(F.count(F.lit(1)).alias("cnt"))
    per_value = per_value.withColumn("text", F.coalesce(F.col("s"), _double_text(F.col("num"))))
    known = F.col("text").isNotNull()
    profile = per_value.groupBy("position").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(~known, F.col("cnt")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan("num"), F.col("cnt")).otherwise(0)).alias("n_nan"),
        F.count_if(known).alias("n_distinct"),
        F.min_by(
            F.struct("text", "cnt"),
            F.when(known, F.struct((-F.col("cnt")).alias("c"), F.col("num"), F.col("text"))),
        ).alias("top"),
    )
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    return (
        meta.join(profile, "position", "left")
        .select(
            "position",
            "column_name",
            "data_type",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
            F.coalesce("n_nan", F.lit(0)).cast("long").alias("n_nan"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.col("top.text").alias("top_value"),
            F.when(F.col("top.text").isNotNull(), F.col("top.cnt")).cast("long").alias("top_count"),
        )
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column in one pass with fixed-size sketches.

    Each value is unpivoted to ``(position, 64-bit hash)`` and one sketch is kept per
    position; partial aggregation merges sketches, so memory is independent of row count.
    Hashing canonicalises NaN, so all NaNs count as one value.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("p")
    sketches = (
        df.select(pairs)
        .select("p.*")
        .groupBy("position")
        .agg(F.approx_count_distinct("h", rsd=rsd).cast("double").alias("n_distinct_approx"))
    )
    names = df.sparkSession.createDataFrame(
        list(enumerate(df.columns, start=1)), "position int, column_name string"
    )
    return F.broadcast(names).join(sketches, "position", "left").select(
        "position", "column_name", F.coalesce("n_distinct_approx", F.lit(0.0)).alias("n_distinct_approx")
    )


def category_outcomes(df: DataFrame, columns: Sequence[str], predicate: Column) -> DataFrame:
    """For every column and value (NULL included): rows holding it and rows matching ``predicate``."""
    flag = predicate.alias("_hit")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("p")
    exploded = df.select(pairs, flag).select("p.column_name", "p.value", "_hit")
    return (
        exploded.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_hit")).cast("long").alias("n_churned"))
        .withColumn("churn_rate", F.col("n_churned") / F.col("n_rows"))
    )


def duplicate_keys(df: DataFrame, key: Column, spelling: str) -> DataFrame:
    """Normalised keys held by two or more rows, with their spellings and distinct versions.

    Keys are counted alone first, so full rows are shuffled for repeated keys only. These collapse
    to one row per distinct version: a hot key costs its versions, not its repeats.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("customer_key", key)
    repeated = keyed.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    rows = keyed.join(repeated.select("customer_key"), "customer_key", "left_semi")
    versions = rows.groupBy("customer_key", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("customer_key")
        .agg(
            F.sum("_n").cast("long").alias("n_rows"),
            F.count_distinct(F.col(f"`{spelling}`")).cast("long").alias("n_spellings"),
            F.count(F.lit(1)).cast("long").alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )
