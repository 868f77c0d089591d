"""Reading and writing delimited text and Parquet.

CSV reads are parallel per file split. Writes default to refusing an existing target;
overwriting or appending is an explicit choice. A single output file is opt-in, because
it funnels every row through one writer task: the rows are shuffled to it with
``repartition`` (not ``coalesce``) so that reading and parsing stay parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_global_position


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files with a header line per file and types inferred from all records.

    Every file in the folder is read whatever its extension; each file's first line is
    taken as its header. Empty lines give no row, short lines are padded with NULL and
    extra fields are dropped.
    """
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Delimited files with no options: string columns ``_c0, _c1, ...``, header lines as data."""
    return spark.read.csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Delimited files bound by position to a declared schema; unparsable fields are NULL."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Write Parquet; fails when ``path`` exists unless ``mode`` says otherwise.

    ``files`` fixes the number of output files. More than one are dealt numbered rows in turn,
    so each receives an equal share and none is empty when there are enough rows.
    """
    out = df.repartition(files) if files == 1 else df
    if files and files > 1:
        numbered = with_global_position(df, name="_position")
        out = numbered.repartitionById(files, F.pmod("_position", F.lit(files)).cast("int")).drop("_position")
    out.write.mode(mode).parquet(path)


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """``file_index, n_rows`` for the data files of a Parquet folder (from file metadata)."""
    per_file = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    names = sorted(r["file"] for r in per_file.select("file").collect())
    index = spark.createDataFrame(list(enumerate(names)), "file_index int, file string")
    # One row per written file: a short list, bounded by the file count requested.
    return F.broadcast(index).join(per_file, "file").select("file_index", "n_rows")
