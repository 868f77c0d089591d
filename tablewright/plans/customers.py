"""Jobs about the customers behind the churn table: a clean copy, how long they stay, and which groups leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casting import binary_label
from tablewright.operators import cleaning, features, segments
from tablewright.operators.ordering import with_total_before
from tablewright.plans.churn import typed_churn
from tablewright.plans.tables import CATEGORICAL, CHURN_COLUMNS, KEY, POSITIVE, TARGET, churn_accounts
from tablewright.session import new_run_dir


def clean_churn_table(spark: SparkSession, table_dir: str, conflict_dir: str | None = None) -> DataFrame:
    """One row per customer, with one spelling per category and numeric charges.

    Customers whose cleaned rows differ are left out; their distinct rows go to a table of their own.
    """
    typed = typed_churn(spark, table_dir).withColumn(KEY, F.upper(F.trim(F.col(KEY)))).select(CHURN_COLUMNS)
    path = new_run_dir(spark, "one-spelling")
    cleaning.unify_spellings(typed, [*CATEGORICAL, TARGET]).write.parquet(path)
    clean, conflicts = cleaning.split_conflicts(spark.read.parquet(path), KEY)
    conflicts.write.parquet(conflict_dir or new_run_dir(spark, "conflicts"))
    return clean


def retention_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of customers who stay beyond each month, per contract type (the Kaplan-Meier estimate).

    Customers who are still there count for the months they have stayed. Rows are counted per contract and month first. The
    product over months is a sum of logarithms with 18 decimals, so it never rises, however the months are spread over tasks.
    """
    rows = churn_accounts(spark, table_dir).where(F.col("tenure").isNotNull() & ~F.isnan("tenure"))
    # A struct, unlike the contract itself, is never NULL.
    group = F.struct("Contract").alias("contract")
    left = F.count_if(binary_label(TARGET, POSITIVE) == 1).alias("n_churned")
    months = rows.groupBy(group, "tenure").agg(F.count(F.lit(1)).alias("n"), left)
    sizes = months.groupBy("contract").agg(F.sum("n").alias("size"))
    at_risk = with_total_before(months, "contract", "tenure", "n", "gone").join(sizes, "contract")
    at_risk = at_risk.withColumn("n_at_risk", F.col("size") - F.col("gone"))
    stay = F.lit(1.0) - F.col("n_churned") / F.col("n_at_risk")
    # Nobody is left after a month with a share of 0, so its logarithm is not needed for later months.
    logs = at_risk.withColumn("log_stay", F.when(stay > 0, F.log(stay)).otherwise(0.0).cast("decimal(28,18)"))
    total = with_total_before(logs, "contract", "tenure", "log_stay", "log_before")
    retention = F.when(F.col("n_churned") == F.col("n_at_risk"), 0.0).otherwise(F.exp((F.col("log_before") + F.col("log_stay")).cast("double")))
    return total.select("contract.Contract", "tenure", "n_at_risk", "n_churned", retention.alias("retention"))


def churn_segments(spark: SparkSession, table_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customer groups of up to three traits that churn more than any wider group around them."""
    filled = features.fill_categorical(churn_accounts(spark, table_dir).select(*CATEGORICAL, TARGET), CATEGORICAL)
    found = segments.rising_segments(filled, CATEGORICAL, F.col(TARGET) == POSITIVE, min_share)
    return found.select(
        F.array_join("conditions", " & ").alias("segment"), F.size("conditions").alias("n_conditions"),
        "n_rows", F.col("n_events").alias("n_churned"), (F.col("n_events") / F.col("n_rows")).alias("churn_rate"),
    )


RETENTION_CURVE_SQL = """
WITH months AS (
  SELECT Contract, tenure, count(*) AS n, count_if(Churn = 'Yes') AS n_churned
  FROM churn_accounts WHERE tenure IS NOT NULL AND NOT isnan(tenure) GROUP BY ALL
), at_risk AS (
  SELECT Contract, tenure, n_churned, sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS n_at_risk FROM months
)
SELECT Contract, tenure, CAST(n_at_risk AS BIGINT) AS n_at_risk, CAST(n_churned AS BIGINT) AS n_churned,
       product(1 - n_churned / n_at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS retention
FROM at_risk
"""

_CONDITIONS = " UNION ALL ".join(
    f"SELECT r, {i} AS i, '{c}=' || coalesce({c}, 'U') AS name, churned FROM numbered" for i, c in enumerate(CATEGORICAL)
)
CHURN_SEGMENTS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS r, coalesce(Churn = 'Yes', false) AS churned FROM churn_accounts),
least AS (SELECT 0.01 * count(*) AS n FROM churn_accounts),
every_condition AS ({_CONDITIONS}),
conditions AS (SELECT * FROM every_condition WHERE name IN (SELECT name FROM every_condition GROUP BY name HAVING count(*) >= (SELECT n FROM least))),
counts AS (
  SELECT [] :: VARCHAR[] AS names, count(*) AS n, count_if(churned) AS k FROM numbered
  UNION ALL SELECT [name], count(*), count_if(churned) FROM conditions GROUP BY ALL
  UNION ALL SELECT [a.name, b.name], count(*), count_if(a.churned)
  FROM conditions a JOIN conditions b ON a.r = b.r AND a.i < b.i GROUP BY ALL
  UNION ALL SELECT [a.name, b.name, c.name], count(*), count_if(a.churned)
  FROM conditions a JOIN conditions b ON a.r = b.r AND a.i < b.i JOIN conditions c ON b.r = c.r AND b.i < c.i GROUP BY ALL
),
frequent AS (SELECT * FROM counts WHERE n >= (SELECT n FROM least)),
left_out AS (SELECT *, unnest(names) AS omitted FROM frequent)
SELECT array_to_string(s.names, ' & ') AS segment, CAST(len(s.names) AS INTEGER) AS n_conditions,
       CAST(s.n AS BIGINT) AS n_rows, CAST(s.k AS BIGINT) AS n_churned, s.k / s.n AS churn_rate
FROM left_out s JOIN frequent w ON w.names = list_filter(s.names, lambda x: x <> s.omitted)
GROUP BY s.names, s.n, s.k HAVING bool_and(s.k * w.n > w.k * s.n)
"""
