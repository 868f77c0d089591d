"""Jobs over ``account_profiles``: customer details with far more categories than the churn table has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casting import binary_label
from tablewright.operators import features, validation
from tablewright.plans.churn import typed_churn
from tablewright.plans.modeling import FOLDS, SEED
from tablewright.plans.tables import CATEGORICAL, KEY, NUMERIC, POSITIVE, TARGET, churn_accounts, read_table
from tablewright.session import new_run_dir

PROFILE = ["Town", "DeviceModel", "ShopCode"]


def _with_profiles(spark: SparkSession, churn: DataFrame, table_dir: str) -> DataFrame:
    """Churn rows with their customer's profile; a missing value or profile is the category 'U'."""
    profiles = read_table(spark, table_dir, "account_profiles").select(KEY, *PROFILE)
    return features.fill_categorical(churn.join(profiles, KEY, "left"), PROFILE)


def sparse_profile_features(spark: SparkSession, table_dir: str, layout_dir: str | None = None) -> DataFrame:
    """Churn features and one indicator per town, device model and shop, as sparse vectors.

    The layout (position, column and category of every feature) is written as a table of its own.
    """
    churn = features.fill_features(typed_churn(spark, table_dir), CATEGORICAL, NUMERIC)
    # Learning the categories and ranges and encoding all read these rows, so they are joined once.
    columns = [KEY, TARGET, *CATEGORICAL, *PROFILE, *NUMERIC]
    path = new_run_dir(spark, "with-profiles")
    _with_profiles(spark, churn, table_dir).select(columns).write.parquet(path)
    filled = spark.read.parquet(path)
    fitted = features.fit_features(filled, CATEGORICAL + PROFILE, NUMERIC)
    layout = fitted.layout().select("position", F.col("source_column").alias("column"), F.col("value").alias("category"))
    layout.write.parquet(layout_dir or new_run_dir(spark, "feature-layout"))
    rows = fitted.encode(filled).select(KEY, binary_label(TARGET, POSITIVE).alias("label"), fitted.sparse().alias("entries"))
    n_features = F.lit(fitted.n_categories + len(NUMERIC)).alias("n_features")
    return rows.select(KEY, "label", n_features, F.col("entries.position").alias("positions"), F.col("entries.value").alias("entries"))


def encode_by_churn_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Towns, device models and shops as the churn rate of their customers in the other folds."""
    churn = churn_accounts(spark, table_dir).select(
        KEY, binary_label(TARGET, POSITIVE).alias("label"), validation.hash_fold(KEY, FOLDS, SEED).alias("fold")
    )
    rates = dict(zip(PROFILE, ["town_rate", "device_rate", "shop_rate"], strict=True))
    encoded = features.other_fold_rates(_with_profiles(spark, churn, table_dir), rates, "label", "fold")
    return encoded.select(KEY, "label", "fold", *rates.values())


def category_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Categories that occur in one fold only, which a model trained on the other folds has never seen."""
    parts = []
    for table, columns in ((churn_accounts(spark, table_dir), CATEGORICAL), (read_table(spark, table_dir, "account_profiles"), PROFILE)):
        filled = features.fill_categorical(table, columns)
        value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        parts.append(filled.select(validation.hash_fold(KEY, FOLDS, SEED).alias("fold"), value.alias("v")).select("fold", "v.*"))
    counts = parts[0].unionByName(parts[1]).groupBy("column_name", "value").agg(
        F.min("fold").alias("fold"), F.max("fold").alias("last"), F.count(F.lit(1)).alias("n_rows")
    )
    return counts.where("fold = last").select("fold", "column_name", "value", "n_rows")
