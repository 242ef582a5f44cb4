"""Benchmark decontamination: short test items inside long documents.

A signature of a whole long document says nothing about a short passage in it. Containment
search turns this round: only the items get MinHash signatures, whose coordinates are shingles
of the item. A document that contains a share ``c`` of an item holds each coordinate with chance
``c``, so counting the coordinates found among the document's shingles estimates containment.
Items are partitioned by size; each partition sets how many coordinates an item gets and how
large a document must be. Candidates are then verified on full shingle sets.
All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.storage import small_side, stored
from txnrisk.llm.text import SHINGLE_WORDS, bound, fold_ascii, shingle_set, words
from txnrisk.sources.tables import read_table

MIN_CONTAINMENT = 0.8
#: Coordinates of the smallest items; each doubling of the size adds ``MORE_COORDINATES``.
COORDINATES = 12
MORE_COORDINATES = 2
#: Share of coordinates that makes a candidate. At containment 0.8 and 20 coordinates, fewer than
#: a third are found once in ten million cases.
CANDIDATE_SHARE = 1 / 3


def item_signatures(items: DataFrame) -> DataFrame:
    """(item, size, size_class, shingle, weight): signature shingles with the number of
    coordinates each of them stands for."""
    coordinates = F.expr(f"{COORDINATES} + {MORE_COORDINATES} * size_class")
    smallest = F.transform(
        F.sequence(F.lit(1), coordinates),
        lambda k: F.array_min(
            F.transform("shingles", lambda s: F.struct(F.xxhash64(s, k).alias("rank"), s.alias("s")))
        )["s"],
    )
    return (
        items.withColumn("size_class", F.floor(F.log2(F.col("size"))).cast("int"))
        .select("item", "size", "size_class", coordinates.alias("coordinates"), F.explode(smallest).alias("shingle"))
        .groupBy("item", "size", "size_class", "coordinates", "shingle")
        .agg(F.count("*").alias("weight"))
    )


def searched_shingles(text: Column, short_sizes: Sequence[int]) -> Column:
    """The shingles of a text in which items are sought.

    An item with fewer words than a shingle is one short shingle, so for every such size in ``short_sizes`` all
    windows of this many words are added.
    """

    def windows(tokens: Column, size: int) -> Column:
        ends = F.when(F.size(tokens) >= size, F.sequence(F.lit(size), F.size(tokens))).otherwise(F.array().cast("array<int>"))
        return F.transform(ends, lambda end: F.xxhash64(F.array_join(F.slice(tokens, end - (size - 1), F.lit(size)), " ")))

    if not short_sizes:
        return shingle_set(text)
    short = bound(words(fold_ascii(text)), lambda tokens: F.concat(*(windows(tokens, size) for size in short_sizes)))
    return F.array_union(shingle_set(text), short)


def find_contained_items(
    docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """(text_key, item_id, item_shingles, found_shingles, containment) for every text of ``docs``
    that holds at least ``min_containment`` of an item's distinct five-word shingles.

    ``text_key`` is ``text_key(text)``, so equal texts count once. Words are compared with A-Z
    folded. Items without words match nothing; an item under five words matches texts that hold
    these words in a row. Null texts contain nothing. Repeated items give one row each id.
    """
    n_words = F.size(words(F.col("text"))).alias("n")
    # At most four rows.
    short = items.select(n_words).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().orderBy("n")
    short_sizes = [row.n for row in short.collect()]
    shingled_items = stored(
        items.select("item_id", shingle_set(F.col("text")).alias("shingles"))
        .where(F.size("shingles") > 0)
        .groupBy("shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            F.xxhash64(F.array_sort("shingles")).alias("item"),
            "item_ids",
            "shingles",
            F.size("shingles").alias("size"),
        ),
        "benchmark-items",
    )
    signatures = small_side(stored(item_signatures(shingled_items), "benchmark-signatures"))
    found = (
        docs.where(F.col("text").isNotNull())
        .select(text_key(F.col("text")), searched_shingles(F.col("text"), short_sizes).alias("s"))
        .select("text_key", F.size("s").alias("doc_size"), F.explode("s").alias("shingle"))
        .join(signatures, "shingle")
        .where(F.col("doc_size") >= min_containment * F.col("size"))
        # A text that occurs many times must not count a coordinate more than once.
        .groupBy("text_key", "item", "coordinates", "shingle")
        .agg(F.first("weight").alias("weight"))
        .groupBy("text_key", "item", "coordinates")
        .agg(F.sum("weight").alias("hits"))
        .where(F.col("hits") >= CANDIDATE_SHARE * F.col("coordinates"))
        .select("text_key", "item")
    )
    candidates = stored(found, "benchmark-candidates")
    keys = small_side(stored(candidates.select("text_key").distinct(), "benchmark-candidate-texts"))
    texts = stored(
        docs.select(text_key(F.col("text")), "text")
        .join(keys, "text_key")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .select("text_key", searched_shingles(F.col("text"), short_sizes).alias("doc_shingles")),
        "benchmark-texts",
    )
    shared = F.size(F.array_intersect("doc_shingles", "shingles"))
    return (
        candidates.join(texts, "text_key")
        .join(shingled_items, "item")
        .select("text_key", "item_ids", F.col("size").alias("item_shingles"), shared.alias("found_shingles"))
        .withColumn("containment", F.col("found_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
        .select("text_key", F.explode("item_ids").alias("item_id"), "item_shingles", "found_shingles", "containment")
    )


def text_key(text):
    """Key under which equal texts meet."""
    return F.xxhash64(text, F.length(text)).alias("text_key")


def contaminated_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` and benchmark item contained in its text."""
    hits = stored(find_contained_items(docs, items), "benchmark-hits")
    return docs.select("doc_id", text_key(F.col("text"))).join(small_side(hits), "text_key").drop("text_key")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains an item; null texts stay."""
    hits = stored(find_contained_items(docs, items).select("text_key").distinct(), "benchmark-hits")
    key = "benchmark_text_key"
    return (
        docs.withColumn(key, F.coalesce(text_key(F.col("text")), F.lit(0)))
        .join(small_side(hits.withColumnRenamed("text_key", key)), key, "left_anti")
        .select(*docs.columns)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their shingles found."""
    return contaminated_rows(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
