"""The churn tables: names, declared schema and column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import table_path

# The 21 columns of the declared churn table, in table order, with their SQL types.
CHURN_SCHEMA_DDL = (
    "customerID string, gender string, SeniorCitizen double, Partner string, "
    "Dependents string, tenure double, PhoneService string, MultipleLines string, "
    "InternetService string, OnlineSecurity string, OnlineBackup string, "
    "DeviceProtection string, TechSupport string, StreamingTV string, "
    "StreamingMovies string, Contract string, PaperlessBilling string, "
    "PaymentMethod string, MonthlyCharges double, TotalCharges string, Churn string"
)
CHURN_COLUMNS = [part.strip().split(" ")[0] for part in CHURN_SCHEMA_DDL.split(",")]

KEY = "customerID"
TARGET = "Churn"
POSITIVE = "Yes"
TEXT_NUMBER = "TotalCharges"  # stored as text, a feature only after a numeric cast

CATEGORICAL = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def churn_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "churn_accounts")


def export_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "export_lines")


def classifier_specs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "classifier_specs")
