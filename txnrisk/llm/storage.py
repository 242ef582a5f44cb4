"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from txnrisk.session import shared_dir

#: Rows of a few numbers each that may be broadcast (about 64 MB); beyond it Spark shuffles.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/txnrisk-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a reread, not the stages above.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` of them."""
    return F.broadcast(df) if df.count() <= rows else df


#: Rows that one file can number in the keys of ``keyed_rows``.
FILE_ROWS = 1 << 36


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(key, doc): the rows of ``docs`` as structs, each with a number of its own that is the same at every reading.

    Ids may be null or repeat, and rows may be equal; by these keys each is judged alone. The key is the row's place in
    its file, so a table of files is not written again. Other frames are written first. Store a frame whose rows come
    from a join or ``explode`` before, as those share places.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("row"), F.struct(*docs.columns).alias("doc"))
    except AnalysisException:
        return keyed_rows(stored(docs, "rows"))
    # One row per file.
    number = F.row_number().over(Window.orderBy("file")).cast("bigint")
    files = small_side(stored(rows.select("file").distinct().withColumn("number", number), "files"))
    return rows.join(files, "file").select((F.col("number") * FILE_ROWS + F.col("row")).alias("key"), "doc")
