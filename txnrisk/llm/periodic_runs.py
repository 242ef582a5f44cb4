"""Periodic runs of words in texts: boilerplate that repeats itself back to back, whatever its period.

Suffixes of a text are classes that unite as fewer common words are asked for. Taking suffix pairs by
decreasing longest common prefix (LCP), as Kruskal's algorithm takes edges, each class keeps its positions in
order. Two positions that become neighbours in a class at distance ``p`` and have at least ``p`` words in common
start a stretch of period ``p``; no smaller period fits, as its position would lie between the two.

Only texts in which some window of ``SHARED_WORDS`` words occurs twice can hold a run; hashes of all windows find
them, and the others skip the work on suffixes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.hashing import blocks, hash_words, mix

MIN_WORDS, MIN_PERIODS = 24, 3
#: A run's first word and the one a period later have at least this many words in common, a power of two.
SHARED_WORDS = MIN_WORDS - MIN_WORDS // MIN_PERIODS
_ODD = np.uint64(0x9E3779B97F4A7C15)


def suffix_neighbours(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted list of suffixes, and the length of their common prefix.

    Prefixes of 1, 2, 4, ... words are ranked until all differ; the ranks then give every LCP in as many steps.
    """
    n = len(ids)
    ranks, size = [np.append(np.unique(ids, return_inverse=True)[1], -1)], 1
    while True:
        behind = np.full(n, -1)
        behind[: max(n - size, 0)] = ranks[-1][size:n]
        pairs = ranks[-1][:n] * (n + 1) + behind + 1
        order = np.argsort(pairs, kind="stable")
        new = np.concatenate(([0], np.cumsum(pairs[order][1:] != pairs[order][:-1])))
        if new[-1] == n - 1:
            break
        rank = np.full(n + 1, -1)
        rank[order] = new
        ranks.append(rank)
        size *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        common += np.where(rank[a + common] == rank[b + common], size, 0)
        size //= 2
    return a, b, common


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers, by start and period.

    A run is a stretch with smallest period ``period``, of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods,
    that no neighbouring word continues.
    """
    if len(ids) < MIN_WORDS:
        return []
    a, b, common = suffix_neighbours(ids)
    some = np.flatnonzero(common >= SHARED_WORDS)
    some = some[np.argsort(-common[some], kind="stable")]
    edges = zip(a[some].tolist(), b[some].tolist(), common[some].tolist(), strict=True)
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    after: dict[int, int] = {}

    def root(x: int) -> int:
        if x not in parent:
            parent[x], members[x] = x, [x]
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    runs = []
    for shared, level in groupby(edges, key=lambda edge: edge[2]):
        before: dict[int, int | None] = {}
        for x, y, _ in level:
            large, small = root(x), root(y)
            if len(members[large]) < len(members[small]):
                large, small = small, large
            parent[small] = large
            kept = members[large]
            for position in members.pop(small):
                at = bisect_left(kept, position)
                for left, right in pairwise([*kept[max(at - 1, 0) : at], position, *kept[at : at + 1]]):
                    before.setdefault(left, after.get(left))
                    after[left] = right
                kept.insert(at, position)
        # Only now, as classes that unite later at this level may put a position in between.
        for start, neighbour in before.items():
            period = after[start] - start
            if after[start] == neighbour or 2 * period > shared or period + shared < MIN_WORDS:
                continue
            if not start or ids[start - 1] != ids[start - 1 + period]:
                runs.append((start, period + shared, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left if every run keeps its first period only."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [word for word, drop in zip(words, dropped.tolist(), strict=True) if not drop]


def _may_repeat(texts: list[bytes]) -> Iterator[bool]:
    """Whether some window of ``SHARED_WORDS`` words occurs twice in a text."""
    found = hash_words(texts)
    windows, size = found.hashes, 1
    while size < SHARED_WORDS:
        windows, size = mix(windows[:-size] * _ODD + windows[size:]), 2 * size
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
        ordered = np.sort(windows[a : max(b - SHARED_WORDS + 1, a)])
        yield bool((ordered[1:] == ordered[:-1]).any())


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist()):
            found, collapsed = [], []
            for text, repeats in zip(texts, _may_repeat(texts), strict=True):
                words, runs = text.split(), []
                if repeats:
                    numbers: dict[bytes, int] = {}
                    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(collapse(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, len(texts)),
                    pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )
            done += len(texts)


def mark_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs`` (doc_id, text; others are ignored).

    ``runs`` is an array of (start, length, period) in words, by start and period; ``collapsed`` is the text with
    one period of each run, its words joined by single spaces. Null, empty and short texts have no runs, and null
    collapses to the empty text. Repeated rows and null ids are treated like any other.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _mark, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def _strongest(runs: Column) -> Column:
    """The run with most periods; among equals the first, then that with the smallest period."""

    def order(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (
            F.when(left != right, F.when(left > right, -1).otherwise(1))
            .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
            .otherwise(F.signum(a["period"] - b["period"]).cast("int"))
        )

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the strongest run's length in thousandths of its period. Without runs, its four columns
    are null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        mark_runs(docs)
        .withColumn("strongest", F.when(F.size("runs") > 0, _strongest(F.col("runs"))))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "strongest.*",
            F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
