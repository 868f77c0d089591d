"""Feature preparation: fill, one-hot encode, scale and assemble.

Fitting reads only bounded statistics back to the driver: the number of categories of each
categorical column and the range (or mean and deviation) of each numeric column. The categories
themselves are a written table that rows are joined with, so a column may have any number of them.
Rows carry category numbers; dense or sparse vectors are built from these where they are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_global_position
from tablewright.session import new_run_dir

CATEGORY_FILL = "U"
NUMBER_FILL = 0.0


def fill_categorical(df: DataFrame, columns: Sequence[str], value: str = CATEGORY_FILL) -> DataFrame:
    """NULL becomes ``value``; blank, padded and variant text is kept as it is."""
    return df.fillna(value, subset=list(columns))


def fill_numeric(df: DataFrame, columns: Sequence[str], value: float = NUMBER_FILL) -> DataFrame:
    """NULL and NaN become ``value``."""
    return df.fillna(value, subset=list(columns))


def fit_categories(df: DataFrame, columns: Sequence[str], fold: str | None = None) -> DataFrame:
    """The distinct values of (filled) columns: ``column, value, position, only_fold``.

    ``column`` is the position in ``columns`` from 0, and ``position`` numbers all values from 1, by column and then by
    code point. ``only_fold`` is the fold of a value that occurs in one fold alone, else NULL. The
    values stay a distributed table, however many there are.
    """
    values = F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("column", "value")
    folds = F.col(fold) if fold else F.lit(None).cast("int")
    pairs = df.select(folds.alias("fold"), values).where(F.col("value").isNotNull())
    only = F.when(F.min("fold") == F.max("fold"), F.min("fold")).alias("only_fold")
    return with_global_position(pairs.groupBy("column", "value").agg(only), [F.col("column"), F.col("value")])


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    if not columns:
        return {}
    row = df.agg(*[e for c in columns for e in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(
        *[e for c in columns for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def minmax_expr(c: str, lo: float | None, hi: float | None) -> Column:
    """``(x - min) / (max - min)``; a constant (or empty) column gives 0."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)


def standard_expr(c: str, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / population deviation``; a zero deviation gives 0."""
    if mean is None or not sd:
        return F.lit(0.0)
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


@dataclass
class FittedFeatures:
    """Categories and numeric ranges learned from the training rows.

    Every column's categories lie in a folder of their own, so Spark knows their size: it
    broadcasts a short list and shuffles for a long one. Only the number of categories per column is kept here.
    """

    spark: SparkSession
    categorical: list[str]
    numeric: list[str]
    path: str
    sizes: list[int]
    folds: bool = False
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def n_categories(self) -> int:
        return sum(self.sizes)

    def categories(self, j: int) -> DataFrame:
        """``value, code, only_fold`` of one column, ``code`` counting its values from 0 in code-point order."""
        position = F.col("position") - sum(self.sizes[:j]) - 1
        schema = "value string, position long, only_fold int"
        return self.spark.read.schema(schema).parquet(f"{self.path}/column={j}").select("value", position.cast("int").alias("code"), "only_fold")

    def layout(self) -> DataFrame:
        """``position, feature, source_column, kind``: category indicators first, then numbers."""
        parts = [
            self.categories(j).select(
                (F.col("code") + sum(self.sizes[:j]) + 1).alias("position"), F.concat(F.lit(f"{c}_"), "value").alias("feature"),
                F.lit(c).alias("source_column"), F.lit("categorical").alias("kind"), "value",
            )
            for j, c in enumerate(self.categorical) if self.sizes[j]
        ]
        numbers = [(self.n_categories + i + 1, c, c, "numeric", None) for i, c in enumerate(self.numeric)]
        parts.append(self.spark.createDataFrame(numbers, "position int, feature string, source_column string, kind string, value string"))
        features = reduce(DataFrame.unionByName, parts)
        twice = features.groupBy("feature").count().where("count > 1").limit(10).collect()
        if twice:
            raise ValueError(f"feature names collide: {sorted(r['feature'] for r in twice)}")
        return features

    def encode(self, filled: DataFrame) -> DataFrame:
        """Add ``codes``, one category number per categorical column (-1: unseen), and ``nums``, the scaled numbers.

        After a fit with folds, ``held_out_codes`` also marks as unseen what occurs in the row's own fold
        alone, as it is for a model trained on the other folds.
        """
        codes, held_out = [], []
        for j, c in enumerate(self.categorical):
            if not self.sizes[j]:
                codes.append(F.lit(-1))
                held_out.append(F.lit(-1))
                continue
            known = self.categories(j).select(F.col("value").alias(f"_value{j}"), F.col("code").alias(f"_code{j}"), F.col("only_fold").alias(f"_only{j}"))
            filled = filled.join(known, F.col(c) == F.col(f"_value{j}"), "left")
            codes.append(F.coalesce(f"_code{j}", F.lit(-1)))
            held_out.append(F.when(F.col(f"_only{j}").isNull(), codes[-1]).otherwise(-1))
        added = {"codes": F.array(*codes), "nums": F.array(*self.scaled())}
        if self.folds:
            added["held_out_codes"] = F.array(*held_out)
        return filled.withColumns(added).drop(*[f"_{name}{j}" for j in range(len(codes)) for name in ("value", "code", "only")])

    def scaled(self) -> list[Column]:
        return [minmax_expr(c, *self.ranges[c]) for c in self.numeric]

    def dummies(self, kind: str = "int") -> Column:
        """One 0/1 entry per category, from ``codes``; an unseen value gives all zeros."""
        column = lambda j, size: F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: (F.col("codes")[j] == i).cast(kind))
        return F.concat(*[column(j, size) for j, size in enumerate(self.sizes) if size], F.array().cast(f"array<{kind}>"))

    def features(self) -> Column:
        """The combined dense features, from ``codes`` and ``nums``: indicators, then scaled numbers."""
        return F.concat(self.dummies("double"), F.col("nums"))

    def sparse(self) -> Column:
        """The entries that are not 0, from ``codes`` and ``nums``: structs of ``position`` (from 1) and ``value``."""
        entry = lambda position, value: F.struct(position.cast("int").alias("position"), value.cast("double").alias("value"))
        starts = [F.lit(sum(self.sizes[:j])) for j in range(len(self.sizes))]
        hits = F.filter(F.transform("codes", lambda code, j: F.struct(code.alias("code"), F.get(F.array(*starts), j).alias("start"))), lambda h: h["code"] >= 0)
        hits = F.transform(hits, lambda h: entry(h["start"] + h["code"] + 1, F.lit(1.0)))
        numbers = F.transform("nums", lambda x, i: entry(i + self.n_categories + 1, x))
        return F.concat(hits, F.filter(numbers, lambda e: e["value"] != 0))


def fill_features(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    return fill_numeric(fill_categorical(df, categorical), numeric)


def fit_features(
    filled: DataFrame, categorical: Sequence[str], numeric: Sequence[str], fold: str | None = None
) -> FittedFeatures:
    """Fit on already-filled rows: sorted categories and min/max per numeric column."""
    path = new_run_dir(filled.sparkSession, "categories")
    fit_categories(filled, categorical, fold).write.partitionBy("column").parquet(path)
    written = filled.sparkSession.read.schema("column int").parquet(path)
    sizes = {r["column"]: r["count"] for r in written.groupBy("column").count().collect()}
    return FittedFeatures(
        spark=filled.sparkSession,
        categorical=list(categorical),
        numeric=list(numeric),
        path=path,
        sizes=[sizes.get(j, 0) for j in range(len(categorical))],
        folds=fold is not None,
        ranges=fit_ranges(filled, numeric),
    )


def other_fold_rates(df: DataFrame, columns: dict[str, str], label: str, fold: str) -> DataFrame:
    """Add, for each column, the share of label 1 among the rows of other folds with the same value.

    ``columns`` maps a (filled) column to the name of its rate. A value without rows in other folds gets the share
    among all rows of other folds. A row's own fold never contributes, so its label cannot leak.
    The rates are a written table: Spark knows its size, and can split the rows of a very frequent value over tasks.
    """
    total = df.groupBy(fold).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones")).collect()
    overall = {r[fold]: (sum(o["n"] for o in total if o[fold] != r[fold]), sum(o["ones"] for o in total if o[fold] != r[fold])) for r in total}
    fallback = F.lit(None).cast("double")
    for f, (n, ones) in overall.items():
        fallback = F.when(F.col(fold) == f, F.lit(ones / n if n else None)).otherwise(fallback)
    for column, rate in columns.items():
        per_fold = df.groupBy(column, fold).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones"))
        per_value = per_fold.groupBy(column).agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.collect_list(F.struct(fold, "n", "ones")).alias("folds"))
        others = per_value.select(F.col(column).alias("_value"), F.transform("folds", lambda f: F.struct(
            f[fold].alias("fold"), F.try_divide(F.col("ones") - f["ones"], F.col("n") - f["n"]).alias("rate")
        )).alias("_rates"))
        path = new_run_dir(df.sparkSession, "rates")
        others.write.parquet(path)
        others = df.sparkSession.read.schema(others.schema).parquet(path)
        own = F.filter("_rates", lambda r: r["fold"] == F.col(fold))[0]["rate"]
        df = df.join(others, F.col(column) == F.col("_value"), "left").withColumn(rate, F.coalesce(own, fallback)).drop("_value", "_rates")
    return df
