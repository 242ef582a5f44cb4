"""Results that jobs share or replace: segmentations, ingested tables, and the state of update streams."""
from txnrisk.plans import ingest


def test_readers_find_the_last_ingested_table(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    source = spark.read.parquet(f"{small_dir}/transactions.parquet")
    source.write.parquet(f"{folder}/transactions.parquet")
    first = ingest.current_transactions(spark, folder).count()
    source.limit(50).write.mode("overwrite").parquet(f"{folder}/transactions.parquet")
    assert ingest.current_transactions(spark, folder).count() == first
    newer = ingest.ingest_transactions(spark, folder).count()
    assert ingest.current_transactions(spark, folder).count() == newer < first
