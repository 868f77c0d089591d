"""Named jobs over the churn table: selection, casts, labels and profiles.

Each job is a function ``(spark, table_dir) -> DataFrame`` that reads
``churn_accounts`` from ``table_dir`` and composes the generic operators. Where a plain
SQL statement states the same answer, it sits beside the job as a constant named for what
it computes; the tests run it in DuckDB against the same Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casting import binary_label, indicator, strict_double
from tablewright.operators import profiling, projections
from tablewright.plans.tables import (
    CATEGORICAL,
    CHURN_SCHEMA_DDL,
    KEY,
    NUMERIC,
    POSITIVE,
    TARGET,
    TEXT_NUMBER,
    churn_accounts,
)

def is_churned():
    """Churn equals the positive label exactly: case-sensitive, untrimmed; NULL is not churned."""
    return F.col(TARGET) == F.lit(POSITIVE)


def typed_churn(spark: SparkSession, table_dir: str) -> DataFrame:
    """The churn table with TotalCharges cast to a double (unparsable text becomes NULL)."""
    df = churn_accounts(spark, table_dir)
    return df.withColumn(TEXT_NUMBER, strict_double(TEXT_NUMBER))


# --- the flagship ---------------------------------------------------------------------

PAYMENT_CHURN_SQL = """
SELECT PaymentMethod, CAST(count(*) AS BIGINT) AS payment_churn
FROM churn_accounts WHERE Churn = 'Yes' GROUP BY PaymentMethod
"""


def payment_churn(spark: SparkSession, table_dir: str) -> DataFrame:
    """Churned customers per payment method: one filter, one key, partial aggregation."""
    df = churn_accounts(spark, table_dir)
    return profiling.filtered_group_count(df, is_churned(), "PaymentMethod", "payment_churn")


# --- projections ----------------------------------------------------------------------

SELECT_ALL_SQL = "SELECT * FROM churn_accounts"
FILTER_EQUALS_SQL = "SELECT * FROM churn_accounts WHERE Churn = 'Yes'"
SELECT_COLUMN_SQL = "SELECT customerID, Churn FROM churn_accounts"
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (customerID, Churn) FROM churn_accounts"
HEAD_SQL = """
SELECT * FROM churn_accounts
ORDER BY customerID NULLS FIRST, gender NULLS FIRST, SeniorCitizen NULLS FIRST,
  Partner NULLS FIRST, Dependents NULLS FIRST, tenure NULLS FIRST, PhoneService NULLS FIRST,
  MultipleLines NULLS FIRST, InternetService NULLS FIRST, OnlineSecurity NULLS FIRST,
  OnlineBackup NULLS FIRST, DeviceProtection NULLS FIRST, TechSupport NULLS FIRST,
  StreamingTV NULLS FIRST, StreamingMovies NULLS FIRST, Contract NULLS FIRST,
  PaperlessBilling NULLS FIRST, PaymentMethod NULLS FIRST, MonthlyCharges NULLS FIRST,
  TotalCharges NULLS FIRST, Churn NULLS FIRST
LIMIT 5
"""


def select_all(spark: SparkSession, table_dir: str) -> DataFrame:
    return projections.select_all(churn_accounts(spark, table_dir))


def filter_equals(spark: SparkSession, table_dir: str) -> DataFrame:
    return projections.filter_equals(churn_accounts(spark, table_dir), TARGET, POSITIVE)


def select_column(spark: SparkSession, table_dir: str) -> DataFrame:
    return projections.select_columns(churn_accounts(spark, table_dir), KEY, TARGET)


def drop_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return projections.drop_columns(churn_accounts(spark, table_dir), [KEY, TARGET])


def head(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    return projections.head(churn_accounts(spark, table_dir), n, order_by=[KEY])


SELECT_CATEGORICAL_SQL = f"SELECT customerID, {', '.join(CATEGORICAL)} FROM churn_accounts"
SELECT_NUMERIC_SQL = (
    "SELECT customerID, SeniorCitizen, tenure, MonthlyCharges, "
    "{total_charges} AS TotalCharges FROM churn_accounts"
)


def select_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    df = typed_churn(spark, table_dir)
    return df.select(KEY, *projections.columns_of_type(df, "categorical", exclude=[KEY, TARGET]))


def select_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    df = typed_churn(spark, table_dir)
    return df.select(KEY, *projections.columns_of_type(df, "numeric", exclude=[KEY, TARGET]))


# --- casts and labels -----------------------------------------------------------------

# The numeric text cast written for DuckDB: trim ASCII white space, accept a decimal number
# or 'NaN', anything else is NULL.
_DUCK_TRIMMED = "regexp_replace(TotalCharges, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"
DUCK_TOTAL_CHARGES = (
    f"CASE WHEN {_DUCK_TRIMMED} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    f"WHEN regexp_full_match({_DUCK_TRIMMED}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN CAST({_DUCK_TRIMMED} AS DOUBLE) END"
)

CAST_DOUBLE_SQL = f"SELECT customerID, {DUCK_TOTAL_CHARGES} AS TotalCharges FROM churn_accounts"
SELECT_NUMERIC_SQL = SELECT_NUMERIC_SQL.replace("{total_charges}", DUCK_TOTAL_CHARGES)
BINARY_LABEL_SQL = (
    "SELECT customerID, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label "
    "FROM churn_accounts"
)
INDICATOR_SQL = (
    "SELECT customerID, CAST(CASE WHEN Churn IS NULL THEN NULL WHEN Churn = 'Yes' THEN 1.0 "
    "ELSE 0.0 END AS DOUBLE) AS is_yes FROM churn_accounts"
)
DISTINCT_CLASSES_SQL = (
    "SELECT DISTINCT CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label "
    "FROM churn_accounts ORDER BY label"
)
TOTAL_CHARGES_CAST_FAILURES_SQL = f"""
SELECT TotalCharges, CAST(count(*) AS BIGINT) AS n_rows FROM churn_accounts
WHERE TotalCharges IS NOT NULL AND ({DUCK_TOTAL_CHARGES}) IS NULL
GROUP BY TotalCharges
"""


def cast_double(spark: SparkSession, table_dir: str) -> DataFrame:
    return churn_accounts(spark, table_dir).select(KEY, strict_double(TEXT_NUMBER).alias(TEXT_NUMBER))


def binary_label_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return churn_accounts(spark, table_dir).select(KEY, binary_label(TARGET, POSITIVE).alias("label"))


def indicator_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return churn_accounts(spark, table_dir).select(KEY, indicator(TARGET, POSITIVE).alias("is_yes"))


def distinct_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    labels = churn_accounts(spark, table_dir).select(binary_label(TARGET, POSITIVE).alias("label"))
    return labels.distinct().orderBy("label")


def total_charges_cast_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored TotalCharges texts that fail the numeric cast, with their row counts."""
    df = churn_accounts(spark, table_dir)
    failed = F.col(TEXT_NUMBER).isNotNull() & strict_double(TEXT_NUMBER).isNull()
    return df.where(failed).groupBy(TEXT_NUMBER).agg(F.count(F.lit(1)).alias("n_rows"))


# --- counts ---------------------------------------------------------------------------

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM churn_accounts"
TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, 21 AS n_columns FROM churn_accounts"
FILTERED_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM churn_accounts WHERE Churn = 'Yes'"
CONDITIONAL_SUM_SQL = """
SELECT CASE WHEN count(Churn) = count(*) THEN CAST(count_if(Churn = 'Yes') AS BIGINT) END AS n_yes,
       CAST(count_if(Churn = 'Yes') AS BIGINT) AS n_yes_skip_nulls
FROM churn_accounts
"""
CLASS_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_total,
       CAST(count_if(Churn = 'Yes') AS BIGINT) AS n_churned,
       CAST(count(*) - count_if(Churn = 'Yes') AS BIGINT) AS n_remainder
FROM churn_accounts
"""
VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n
FROM (SELECT Churn AS value, CAST(count(*) AS BIGINT) AS n FROM churn_accounts
      WHERE Churn IS NOT NULL GROUP BY Churn)
"""
FREQUENCY_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value, n
FROM (SELECT Churn AS value, CAST(count(*) AS BIGINT) AS n FROM churn_accounts
      WHERE Churn IS NOT NULL GROUP BY Churn)
"""


def row_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.row_count(churn_accounts(spark, table_dir))


def table_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.table_shape(churn_accounts(spark, table_dir))


def filtered_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.filtered_count(churn_accounts(spark, table_dir), is_churned(), "n")


def conditional_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.conditional_sum(churn_accounts(spark, table_dir), is_churned())


def class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.class_balance(churn_accounts(spark, table_dir), is_churned())


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.value_counts(churn_accounts(spark, table_dir), TARGET)


def frequency_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.frequency_table(churn_accounts(spark, table_dir), TARGET)


def _histogram_sql(values_sql: str) -> str:
    """Equal-width histogram of ``values_sql`` (columns ``column_name, x``), stated in SQL."""
    return f"""
WITH v AS (SELECT column_name, x FROM ({values_sql}) WHERE x IS NOT NULL AND NOT isnan(x) AND isfinite(x)),
s AS (SELECT column_name, min(x) AS lo, max(x) AS hi, count(*) AS n FROM v GROUP BY column_name),
r AS (SELECT *, (hi - lo) / ceil(log2(n) + 1) AS raw FROM s WHERE hi > lo),
e AS (SELECT *, floor(log10(raw)) AS ex FROM r),
m AS (SELECT *, raw / pow(10, ex) AS c FROM e),
st AS (SELECT column_name, lo, hi,
              (CASE WHEN c <= 1.4 THEN 1 WHEN c <= 2.8 THEN 2 WHEN c <= 7 THEN 5 ELSE 10 END) * pow(10, ex) AS step
       FROM m),
b AS (SELECT column_name, step, i, floor(lo / step) AS first_i,
             CAST(i - floor(lo / step) + 1 AS INTEGER) AS bin, i * step AS lower, (i + 1) * step AS upper
      FROM st, LATERAL (SELECT unnest(range(CAST(floor(lo / step) AS BIGINT), CAST(ceil(hi / step) AS BIGINT))) AS i)),
counted AS (
  SELECT b.column_name, b.bin, b.lower, b.upper,
         CAST(count(v.x) AS BIGINT) AS n
  FROM b LEFT JOIN v ON v.column_name = b.column_name
       AND (v.x > b.lower OR (b.bin = 1 AND v.x >= b.lower)) AND v.x <= b.upper
  GROUP BY ALL
),
flat AS (SELECT column_name, 1 AS bin, lo AS lower, hi AS upper, CAST(n AS BIGINT) AS n FROM s WHERE hi = lo)
SELECT * FROM counted UNION ALL SELECT * FROM flat
"""


HISTOGRAM_SQL = _histogram_sql(
    "SELECT 'is_yes' AS column_name, CASE WHEN Churn IS NULL THEN NULL WHEN Churn = 'Yes' THEN 1.0 "
    "ELSE 0.0 END AS x FROM churn_accounts"
).replace("SELECT * FROM counted UNION ALL SELECT * FROM flat",
          "SELECT bin, lower, upper, n FROM counted UNION ALL SELECT bin, lower, upper, n FROM flat")


def histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Histogram of the churn indicator (1.0, 0.0, NULL dropped) with automatic breaks."""
    df = churn_accounts(spark, table_dir).select(indicator(TARGET, POSITIVE).alias("is_yes"))
    return profiling.histogram(df, "is_yes")


NUMERIC_HISTOGRAMS_SQL = _histogram_sql(
    "\nUNION ALL\n".join(
        [f"SELECT '{c}' AS column_name, {c} AS x FROM churn_accounts" for c in NUMERIC[:3]]
        + [f"SELECT 'TotalCharges' AS column_name, {DUCK_TOTAL_CHARGES} AS x FROM churn_accounts"]
    )
)


def numeric_histograms(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.multi_histogram(typed_churn(spark, table_dir), NUMERIC)


# --- per-column profiles --------------------------------------------------------------

_FEATURE_KINDS = {
    **{c: "categorical" for c in CATEGORICAL},
    **{c: "numeric" for c in NUMERIC},
}

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, 'categorical' AS kind, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS n_missing FROM churn_accounts"
        for c in CATEGORICAL
    ]
    + [
        f"SELECT '{c}' AS column_name, 'numeric' AS kind, "
        f"CAST(count_if({c} IS NULL OR isnan({c})) AS BIGINT) AS n_missing FROM churn_accounts"
        for c in NUMERIC[:3]
    ]
    + [
        "SELECT 'TotalCharges' AS column_name, 'numeric' AS kind, "
        f"CAST(count_if(({DUCK_TOTAL_CHARGES}) IS NULL OR isnan({DUCK_TOTAL_CHARGES})) AS BIGINT) "
        "AS n_missing FROM churn_accounts"
    ]
)


def missing_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    order = {c: _FEATURE_KINDS[c] for c in churn_accounts(spark, table_dir).columns if c in _FEATURE_KINDS}
    return profiling.missing_counts(typed_churn(spark, table_dir), order)


def _profile_sql(position: int, column: str, data_type: str) -> str:
    is_double = data_type == "double"
    text = "CASE WHEN isnan(v) THEN 'NaN' ELSE CAST(v AS VARCHAR) END" if is_double else "v"
    nan = f"count_if(isnan({column}))" if is_double else "0"
    return f"""SELECT {position} AS position, '{column}' AS column_name, '{data_type}' AS data_type,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count({column}) AS BIGINT) AS n_null,
       CAST({nan} AS BIGINT) AS n_nan, CAST(count(DISTINCT {column}) AS BIGINT) AS n_distinct,
       (SELECT {text} FROM (SELECT {column} AS v, count(*) AS n FROM churn_accounts
          WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       (SELECT CAST(max(n) AS BIGINT) FROM (SELECT count(*) AS n FROM churn_accounts
          WHERE {column} IS NOT NULL GROUP BY {column})) AS top_count
FROM churn_accounts"""


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(i + 1, part.split()[0], part.split()[1])
    for i, part in enumerate(p.strip() for p in CHURN_SCHEMA_DDL.split(","))
)


def column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.column_profile(churn_accounts(spark, table_dir))


def approx_distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(churn_accounts(spark, table_dir))


CHURN_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if(Churn = 'Yes') AS BIGINT) AS n_churned, "
    f"count_if(Churn = 'Yes') / count(*) AS churn_rate FROM churn_accounts GROUP BY {c}"
    for c in CATEGORICAL
)


def churn_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and churned rows for every value of every categorical feature, in one job."""
    return profiling.category_outcomes(churn_accounts(spark, table_dir), CATEGORICAL, is_churned())


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT upper(trim(customerID, ' ')) AS customer_key, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT customerID) AS BIGINT) AS n_spellings, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
             MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
             TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
             MonthlyCharges, TotalCharges, Churn, count(*) AS n
      FROM churn_accounts GROUP BY ALL)
GROUP BY 1 HAVING sum(n) > 1
"""


def duplicate_customer_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    df = churn_accounts(spark, table_dir)
    return profiling.duplicate_keys(df, F.upper(F.trim(F.col(KEY))), KEY)
