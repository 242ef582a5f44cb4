"""Writers for job outputs.

All outputs are Parquet (or CSV where a plain-text export is asked for),
written with ``overwrite`` so that a retried job replaces, rather than
duplicates, what an earlier attempt left behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> str:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Keep text exactly: the CSV writer trims surrounding spaces and escapes quotes by backslashes unless
        # told not to. Empty text and NULL are both an empty field.
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("emptyValue", "")
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return a DataFrame reading the written files.

    Reading back cuts the lineage, so later stages and retries start from the
    stored table rather than recomputing everything upstream.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def mark_finished(spark: SparkSession, run: str) -> None:
    """Record that everything below the folder ``run`` is written."""
    write_table(spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(run).alias("path")), f"{run}/finished")


def latest_finished(spark: SparkSession, job: str) -> str | None:
    """Folder of the run below ``job`` that finished last; None if there is none."""
    try:
        runs = spark.read.parquet(f"{job}/run-*/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return runs.agg(F.max_by("path", "finished_at")).first()[0]
