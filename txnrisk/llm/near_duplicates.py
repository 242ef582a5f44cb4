"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Every document becomes its set of five-word shingles, kept as a fingerprint and a signature of
   ``COORDINATES`` minima. Documents with equal sets collapse to one representative.
2. Each representative is posted under its coordinate values. Values that nobody shares are
   dropped. Two similar documents share at least ``min_matches`` values, so both hold a common one
   among their ``COORDINATES - min_matches + 1`` rarest (prefix); a document with fewer shared
   values than ``min_matches`` is out at once, and long posting lists are skipped by all documents
   that have enough rarer values.
3. Each document goes to the smallest document that it meets in its prefix lists. A gathering too large
   for one task is cut into parts, all of which hold some common members, so copies of one text are
   linked through these and the work grows with their number.
4. What remains are prefix lists with documents of different groups that have not been compared yet. They
   are searched in pairs of blocks, never within one group.
5. In every comparison the signature values that two documents share are counted. Those with a pair of
   ``min_matches`` or more are verified on full shingle sets, and the links come out as a spanning forest,
   never as all pairs. The forests' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.hashing import blocks, mix, shingle_sets
from txnrisk.llm.storage import small_side, stored
from txnrisk.sources.tables import read_table

COORDINATES = 32
#: Most pairs at the least similarity that may share too few coordinates to meet.
MISSED_PAIRS = 1 / 20_000
MIN_PERCENT = 85
#: Documents and shingles in a block; a comparison holds two blocks in memory.
BLOCK_DOCS = 100
BLOCK_SHINGLES = 400_000
#: One in so many members of a block, by a draw over ids, is common to all parts of its gathering.
COMMON_MEMBERS = 8

_KEYS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, -1)


def min_matches(min_percent: int) -> int:
    """Coordinates that all but ``MISSED_PAIRS`` of the pairs at ``min_percent`` similarity share."""
    share, fewer = min_percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * share**n * (1 - share) ** (COORDINATES - n)
        if fewer > MISSED_PAIRS:
            return max(n, 1)
    return COORDINATES


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinate keys per non-empty set; equal keys mean equal minima of one coordinate."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    found = np.empty((len(sets), COORDINATES), np.int64)
    for k in range(COORDINATES):
        ranks = (flat ^ _KEYS[0, k]) * (_KEYS[1, k] | np.uint64(1))
        found[:, k] = mix(np.minimum.reduceat(ranks, starts) + _KEYS[0, k]).view(np.int64)
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist()):
            sets = shingle_sets(texts)
            full = [s for s in sets if len(s)]
            rows = iter(_signatures(full) if full else ())
            keys = [next(rows) if len(s) else None for s in sets]
            prints = [(int(s.sum()) ^ len(s), int(mix(s).sum())) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([np.uint64(a).astype(np.int64) for a, _ in prints], pa.int64()),
                    pa.array([np.uint64(b).astype(np.int64) for _, b in prints], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "keys"],
            )
            done += len(texts)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist()):
            sets = shingle_sets(texts)
            full = np.array([len(s) > 0 for s in sets])
            ids = batch.column("id").slice(done, len(texts)).filter(pa.array(full))
            sets = [s for s in sets if len(s)]
            keys = list(_signatures(sets)) if sets else []
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(keys, pa.list_(pa.int64())), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["id", "keys", "shingles"],
            )
            done += len(texts)


def _common_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of all intersections, as products of slices of the document-shingle matrix."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.concatenate(([True], flat[1:] != flat[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.int64)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + columns, columns))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[a:b], column[a:b] % columns] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def _matches(keys: np.ndarray) -> np.ndarray:
    """For all pairs of signatures, the number of coordinates in which they agree."""
    total = np.zeros((len(keys), len(keys)), np.uint8)
    for column in keys.T:
        total += column[:, None] == column[None, :]
    return total


def _signature_rows(table: pa.Table) -> np.ndarray:
    return table.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)


def _compare_sets(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect just the documents of a block that similar pairs connect."""
    percent = table.column("min_percent")[0].as_py()
    candidates = _matches(_signature_rows(table)) >= min_matches(percent)
    np.fill_diagonal(candidates, False)
    table = table.filter(pa.array(candidates.any(axis=1)))
    if not len(table):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = _common_counts(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels[None, :], len(sets)).min(axis=1)
        if (lower == labels).all():
            changed = labels != np.arange(len(sets))
            return pa.table({"a": ids[changed], "b": ids[labels[changed]]})
        labels = lower


def _count_matches(table: pa.Table) -> pa.Table:
    """(id, key, low, high) of the documents in a pair of blocks that have a candidate in another group.

    A pair counts only in the first of the prefix lists in which it meets.
    """
    keys, coordinate = _signature_rows(table), table.column("coordinate")[0].as_py()
    groups, prefix = table.column("group").to_numpy(), table.column("prefix").to_numpy()
    wanted = groups[:, None] != groups[None, :]
    for c in range(coordinate):
        listed = np.where(prefix >> c & 1 == 1, keys[:, c], 0)
        wanted &= (listed[:, None] != listed[None, :]) | (listed == 0)[:, None]
    wanted &= _matches(keys) >= table.column("matches")[0].as_py()
    return table.select(["id", "key", "low", "high"]).filter(pa.array(wanted.any(axis=1)))


def _prefix_posts(representatives: DataFrame, matches: int) -> DataFrame:
    """(id, n_shingles, prefix, key, coordinate): every representative under the rarest of the values that it shares.

    ``prefix`` has the bits of all coordinates under which the document is posted.
    """
    posts = representatives.select("id", "n_shingles", F.posexplode("keys").alias("coordinate", "key"))
    lengths = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    skipped = COORDINATES - matches + 1
    return (
        posts.join(lengths, "key")
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key", "coordinate"))).alias("shared"))
        .where(F.size("shared") >= matches)
        # Values held by one document alone are the rarest of all and fill the prefix first.
        .withColumn("shared", F.expr(f"slice(shared, 1, {skipped - COORDINATES} + size(shared))"))
        .withColumn("prefix", F.expr("aggregate(shared, 0L, (bits, s) -> bits | shiftleft(1L, s.coordinate))"))
        .select("id", "n_shingles", "prefix", F.explode("shared").alias("p"))
        .select("id", "n_shingles", "prefix", "p.key", "p.coordinate")
    )


def _n_blocks() -> Column:
    """Blocks that the documents of a group fill."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES))


def _gatherings(posts: DataFrame) -> DataFrame:
    """(id, n_shingles, hub, own, parts): documents at the smallest one they meet, ``own`` being their part there."""
    firsts = posts.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = stored(posts.join(firsts, "key").groupBy("id", "n_shingles").agg(F.min("first").alias("hub")), "duplicate-hubs")
    cuts = stored(met.groupBy("hub").agg(_n_blocks().alias("parts")).where("parts > 1"), "duplicate-cuts")
    return met.join(small_side(cuts), "hub", "left").select(
        "id", "n_shingles", "hub", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("own"), F.coalesce("parts", F.lit(1)).alias("parts")
    )


def _block_pairs(posts: DataFrame) -> DataFrame:
    """``posts`` with (low, high): pairs of blocks in which all documents of different groups of a list meet.

    A group that fills a block has blocks of its own, and two of these are never paired. Smaller groups share blocks.
    """
    groups = posts.groupBy("key", "group").agg(_n_blocks().alias("blocks"), F.count("*").alias("n"), F.sum("n_shingles").alias("n_shingles"))
    large = groups.where("blocks > 1").select("key", "group", "blocks")
    shared = groups.where("blocks = 1").groupBy("key").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("shared")
    )
    owner = F.when(F.col("blocks").isNotNull(), F.col("group"))
    number = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = stored(
        posts.join(large, ["key", "group"], "left")
        .join(shared, "key", "left")
        .withColumn("owner", owner)
        .withColumn("block", F.when(owner.isNotNull(), F.xxhash64("group", number)).otherwise(F.pmod(F.xxhash64("group"), "shared")))
        .drop("blocks", "shared"),
        "duplicate-blocks",
    )
    blocks = placed.select("key", "owner", "block").distinct()
    others = blocks.select("key", F.col("owner").alias("other"), F.col("block").alias("high"))
    return (
        blocks.join(others, "key")
        .where("block <= high and not coalesce(owner = other, false)")
        .select("key", F.col("block").alias("low"), "high")
        .select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
        .join(placed, ["key", "block"])
    )


def _groups(docs: DataFrame, representatives: DataFrame, min_percent: int) -> DataFrame:
    """(node, component) of all representatives that have a link."""
    matches = min_matches(min_percent)
    posts = stored(_prefix_posts(representatives, matches), "duplicate-posts")
    gathered = stored(_gatherings(posts), "duplicate-gatherings")
    sets = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
        .join(small_side(gathered.select("id")), "id")
        .mapInArrow(_full_sets, "id bigint, keys array<bigint>, shingles binary")
        .distinct(),
        "duplicate-sets",
    )
    common = F.pmod(F.xxhash64("id", F.lit(1)), COMMON_MEMBERS * F.col("parts")) == 0
    parts = F.when(common, F.expr("sequence(0, parts - 1)")).otherwise(F.array("own"))
    placed = gathered.select("id", "hub", F.explode(parts).alias("part"))
    # A hub may itself have gone to a smaller document.
    hubs = gathered.select(F.col("hub").alias("id"), "hub", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    compared = lambda rows, *block: (
        rows.join(sets, "id").withColumn("min_percent", F.lit(min_percent)).groupBy(*block).applyInArrow(_compare_sets, "a bigint, b bigint")
    )
    links = stored(compared(placed.union(hubs).distinct(), "hub", "part"), "duplicate-links")
    groups = stored(connected_components(links), "duplicate-groups")

    grouped = posts.join(gathered.select("id", F.struct("hub", "own").alias("place")), "id").join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left"
    ).withColumn("group", F.coalesce("component", "id"))
    ends = lambda name: (F.min(name) < F.max(name))
    mixed = grouped.groupBy("key").agg((ends("group") & ends("place")).alias("mixed")).where("mixed").select("key")
    mixed = stored(mixed, "duplicate-lists")
    if mixed.isEmpty():
        return groups
    unsettled = stored(grouped.join(small_side(mixed), "key", "left_semi").drop("component", "place"), "duplicate-posts")
    candidates = (
        _block_pairs(unsettled)
        .join(sets.select("id", "keys"), "id")
        .select("id", "key", "low", "high", "coordinate", "prefix", "group", "keys", F.lit(matches).alias("matches"))
        .groupBy("key", "low", "high")
        .applyInArrow(_count_matches, "id bigint, key bigint, low bigint, high bigint")
    )
    more = stored(compared(stored(candidates.distinct(), "duplicate-candidates"), "key", "low", "high"), "duplicate-links")
    if more.isEmpty():
        return groups
    return connected_components(more.union(groups.select("node", "component")))


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs`` (doc_id, text).

    Documents are linked if ``100 * common shingles >= min_percent * united shingles``;
    ``component_id`` is the smallest doc_id reachable over links. Texts without words are linked
    with nothing. Rows that repeat a doc_id count as one document, even with different texts. A row
    without doc_id links with nothing and is kept.
    """
    sketches = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            _sketch, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, keys array<bigint>"
        ),
        "duplicate-sketches",
    )
    prints = ["n_shingles", "print_a", "print_b"]
    representatives = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")),
        "duplicate-representatives",
    )
    same_id = representatives.select(*prints, "id")
    roots = _groups(docs, representatives, min_percent)
    return (
        sketches.select("doc_id", *prints)
        .join(same_id, prints, "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
