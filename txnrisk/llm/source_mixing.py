"""Mixing sources to target weights by fitting word budgets exactly.

Every source gets a budget in words. Whole copies of the source fill what they can. For the rest,
documents are counted by exact length: the same share of every length is taken first, with
remainders carried from length to length, which keeps the source's mix of lengths at any size, and
bounded-knapsack dynamic programming over the lengths left closes the small remaining budget,
usually to the word. Within a length, a seeded order of documents decides, and among rows that
repeat a document their own numbers. All of this works on counts; a document is read again only to
be taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.storage import keyed_rows, small_side, stored
from txnrisk.llm.text import words
from txnrisk.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Words of the mix as a multiple of all words, and most copies of a document in it.
SHARE, MAX_COPIES = 1.5, 2
#: Words left open for the dynamic programme. The first room that closes to the word is used, as a small one
#: leaves the mix of lengths alone.
ROOMS = (500, 4_000, 25_000)
#: Documents of one source and length that are ordered in one task.
ORDERED_ROWS = 5_000


def source_targets(sized: DataFrame) -> DataFrame:
    """(source_key, source_size, target) from rows of (source, source_key, size).

    Sources by code point, null last, weigh ``WEIGHTS`` in turn. What a source gets beyond
    ``MAX_COPIES`` times its size goes to the others by weight.
    """
    totals = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", "source_key")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    levels = (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("most", MAX_COPIES * F.col("source_size").cast("double"))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("budget", SHARE * F.sum("source_size").over(Window.partitionBy()))
        # The level of words per weight if exactly the sources before this one are full.
        .withColumn("full", F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("full")) / F.col("open"))
    )
    level = F.min_by(F.when(F.col("ratio") > F.col("level"), F.col("level")), F.when(F.col("ratio") > F.col("level"), F.col("ratio")))
    return levels.withColumn("final", level.over(Window.partitionBy())).select(
        "source_key",
        "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("final"), F.col("most"))).alias("target"),
    )


def _even_share(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """About the same share of every length, together at most ``budget`` words.

    From the longest down, each length gets the share that the words still open are of those still to come. So what
    a long document takes too much or too little is spread over all shorter ones.
    """
    taken = np.zeros(len(lengths), np.int64)
    rest, carried = int(lengths @ counts), 0.5
    for i in np.argsort(-lengths, kind="stable"):
        length, count = int(lengths[i]), int(counts[i])
        wanted = count * min(budget / rest, 1.0) + carried
        rest -= length * count
        # At least what the shorter documents cannot fill.
        n = min(max(int(wanted), -((rest - budget) // length)), count, budget // length)
        taken[i] = n
        carried = min(max(wanted - n, 0.0), 1.0)
        budget -= n * length
    return taken


def _fill(lengths: np.ndarray, free: np.ndarray, left: int) -> np.ndarray:
    """Up to ``free`` documents of each length that make up ``left`` words, or as many below as can be."""
    more = np.zeros(len(lengths), np.int64)
    # Bit n of the last entry says whether the items so far can make up n words.
    reachable, items, mask = [1], [], (1 << (left + 1)) - 1
    # In mixed order, as the first lengths tried are the likeliest to be taken.
    for i in np.random.Generator(np.random.PCG64(0)).permutation(np.flatnonzero((free > 0) & (lengths <= left))):
        most, step = int(min(free[i], left // lengths[i])), 1
        while most > 0 and not reachable[-1] >> left & 1:
            n = min(step, most)
            items.append((i, n))
            reachable.append((reachable[-1] | reachable[-1] << (n * int(lengths[i]))) & mask)
            most, step = most - n, 2 * step
    rest = reachable[-1].bit_length() - 1
    for (i, n), before in zip(reversed(items), reversed(reachable[:-1]), strict=True):
        if not before >> rest & 1:
            more[i] += n
            rest -= n * int(lengths[i])
    return more


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for about ``budget`` words, never more than that."""
    if int(lengths @ counts) <= budget:
        return counts.copy()
    best, least = np.zeros(len(lengths), np.int64), budget + 1
    for room in ROOMS:
        taken = _even_share(lengths, counts, max(budget - room, 0))
        taken += _fill(lengths, counts - taken, budget - int(lengths @ taken))
        left = budget - int(lengths @ taken)
        if left < least:
            best, least = taken, left
        if not left:
            break
    return best


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    source_size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    copies = min(int(target // source_size), MAX_COPIES)
    budget = round(target - copies * source_size) if copies < MAX_COPIES else 0
    taken = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), budget)
    return rows.assign(copies=copies, take=taken)


def _sized(docs: DataFrame, seed: int, number: Column, *columns: str) -> DataFrame:
    """``columns`` and (source, source_key, size, draw, tie) per row of ``docs``.

    ``draw`` depends on the document alone; ``tie``, made of the row's ``number``, tells rows apart that repeat it.
    """
    return docs.select(
        *columns,
        "source",
        F.to_json(F.struct("source")).alias("source_key"),
        F.size(words(F.col("text"))).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.xxhash64(number).alias("tie"),
    )


def _last_taken(rows: DataFrame, order: str) -> DataFrame:
    """Per source and length, the value ``last`` of the column ``order`` at which ``take`` of the ``n`` rows are reached.

    ``equal`` rows have this value, and ``ties`` of them are needed. Large groups are cut into ranges of values, and
    only the range with the last one is ordered, by distinct values.
    """
    key = ["source_key", "size"]
    parts = F.ceil(F.col("n") / ORDERED_ROWS)
    ranged = rows.withColumn("part", F.floor((F.col(order) / 2.0**64 + 0.5) * parts))
    before = lambda by: F.coalesce(F.sum("rows").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = (F.col("ahead") < F.col("take")) & (F.col("take") <= F.col("ahead") + F.col("rows"))
    last_parts = (
        ranged.groupBy(*key, "part", "take").agg(F.count("*").alias("rows"))
        .withColumn("ahead", before(Window.partitionBy(*key).orderBy("part")))
        .where(reached)
        .select(*key, "part", F.col("ahead").alias("earlier"))
    )
    return (
        ranged.join(small_side(stored(last_parts, "mixing-parts")), [*key, "part"])
        .groupBy(*key, "part", "take", "earlier", order).agg(F.count("*").alias("rows"))
        .withColumn("ahead", F.col("earlier") + before(Window.partitionBy(*key, "part").orderBy(order)))
        .where(reached)
        .select(*key, F.col(order).alias("last"), (F.col("take") - F.col("ahead")).alias("ties"), F.col("rows").alias("equal"))
    )


def mixing_plan(sized: DataFrame) -> DataFrame:
    """One row per source and document length: copies of each document, and ``last_draw`` and ``last_tie``, up to
    which a row gets one more.

    ``sized`` holds (source, source_key, size, draw, tie).
    """
    key = ["source_key", "size"]
    counted = sized.where("size > 0").groupBy(*key).agg(F.count("*").alias("n"))
    fitted = stored(
        counted.join(small_side(stored(source_targets(sized), "mixing-targets")), "source_key")
        .groupBy("source_key")
        .applyInPandas(_fit_source, "source_key string, size bigint, n bigint, source_size bigint, target double, copies int, take bigint"),
        "mixing-lengths",
    )
    some = small_side(fitted.where("take > 0 and take < n").select(*key, "n", "take"))
    draws = stored(_last_taken(sized.join(some, key), "draw"), "mixing-draws")
    # Where a document's rows are needed in part, their own numbers are ordered in the same way.
    split = small_side(draws.where("ties < equal").select(*key, F.col("last").alias("draw"), F.col("equal").alias("n"), F.col("ties").alias("take")))
    ties = _last_taken(sized.join(split, [*key, "draw"]), "tie").select(*key, F.col("last").alias("last_tie"))
    everyone = F.lit(2**63 - 1)
    return stored(
        fitted.join(draws.select(*key, F.col("last").alias("last_draw")), key, "left").join(ties, key, "left").select(
            *key,
            "source_size",
            "target",
            "copies",
            F.when(F.col("take") == F.col("n"), everyone).otherwise(F.col("last_draw")).alias("last_draw"),
            F.coalesce("last_tie", everyone).alias("last_tie"),
        ),
        "mixing-plan",
    )


def _copies() -> Column:
    more = (F.col("draw") < F.col("last_draw")) | ((F.col("draw") == F.col("last_draw")) & (F.col("tie") <= F.col("last_tie")))
    return F.coalesce(F.col("copies") + F.coalesce(more, F.lit(False)).cast("int"), F.lit(0))


def mix_amounts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per row of ``docs`` (doc_id, text, source).

    Null and empty texts have size 0 and are not taken. The null source is a source of its own.
    """
    sized = stored(_sized(docs, seed, F.monotonically_increasing_id(), "doc_id"), "mixing-sizes")
    targets = stored(source_targets(sized), "mixing-targets")
    plan = mixing_plan(sized).drop("source_size", "target")
    return (
        sized.join(small_side(targets), "source_key")
        .join(small_side(plan), ["source_key", "size"], "left")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, with the same columns.

    Sizes are counted once for the plan and again while taking, which is cheaper than to keep the texts with them.
    """
    rows = keyed_rows(docs).select("key", "doc", "doc.doc_id", "doc.text", "doc.source")
    plan = mixing_plan(stored(_sized(rows, seed, F.col("key")), "mixing-sizes"))
    return (
        _sized(rows, seed, F.col("key"), "doc")
        .join(small_side(plan.select("source_key", "size", "copies", "last_draw", "last_tie")), ["source_key", "size"])
        .select("doc", F.explode(F.array_repeat(F.lit(0), _copies())))
        .select("doc.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_amounts(read_table(spark, data_dir, "documents"))
