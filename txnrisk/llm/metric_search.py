"""Exact top-k search by inner product in an M-tree of pages.

Inner products become distances: one more coordinate lifts every vector to the greatest length M of all, and the
squared distance to a query q is then |q|^2 + M^2 - 2 q.x, so a nearer vector has a larger product.

**Tree.** A node is split by the nearest of up to ``FANOUT`` of its own vectors, level by level, until it has at most
``PAGE_ROWS`` and becomes a page. Each node keeps its centre, covering radius and distance to its parent's centre; each
vector keeps its distance to its page's centre. Vectors travel in blocks, so a level costs one shuffle.

**Search.** Queries travel in blocks, too. First each takes the best path, to the page whose centre is nearest at every
level, which bounds its k-th distance. Then it visits every node that may hold something nearer. The triangle
inequality over stored distances rules out nodes, and vectors of a page, before any distance to them is computed.

Only marks, a bit for each query of a block, travel from there to the pages. The queries are broadcast, some blocks at a
time, and a task keeps the best rows of a query over all its pages. So shuffled data grows with the vectors and the
results, not with the pages that queries visit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.hashing import mix
from txnrisk.llm.storage import stored
from txnrisk.sources.tables import read_table

FANOUT, PAGE_ROWS = 64, 1_024
#: Vectors and queries in a block, on average.
BLOCK_ROWS, QUERY_ROWS = 4_096, 1_024
#: Bytes of queries that are broadcast at a time.
BROADCAST_BYTES = 32 << 20
#: What rounding may add to a distance, as a share of the greatest length.
SLACK = 1e-6

#: The query over the table of embeddings: steps that a component's unit is cut into, results, and every which id asks.
STEPS, TOP, EVERY = 64, 20, 20


def _rows(width: int) -> np.dtype:
    """A vector with its id and distance to the centre of its node."""
    return np.dtype([("id", "<i8"), ("up", "<f8"), ("v", "<f8", width)])


def _asking(width: int) -> np.dtype:
    """A query with its number, place in its block, distance to the centre of the node it is at, and bound on its k-th distance."""
    return np.dtype([("id", "<i8"), ("row", "<i8"), ("at", "<i8"), ("up", "<f8"), ("bound", "<f8"), ("v", "<f8", width)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _each_row(work: Callable[[dict], Iterator[dict]], schema: pa.Schema):
    """A function for mapInArrow that handles one block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for made in work({c: batch.column(c)[i].as_py() for c in batch.schema.names}):
                    yield pa.RecordBatch.from_pylist([made], schema)

    return run


def _complete(df: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components, as doubles."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    rows = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))


def _as_blocks(df: DataFrame, parts: Column, width: int, longest: float, kind: np.dtype) -> DataFrame:
    """(part, rows): blocks of records of ``kind`` from (vec_id, row, vector)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.zeros(len(batch), kind)
            made["id"] = batch.column("vec_id")
            v = batch.column("vector").flatten().to_numpy().reshape(len(batch), width - 1)
            made["v"][:, :-1] = v
            if "row" in kind.names:
                made["row"], made["bound"] = batch.column("row"), np.inf
            else:
                made["v"][:, -1] = np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))
            part = batch.column("part").to_numpy()
            for p in np.unique(part).tolist():
                yield pa.RecordBatch.from_pylist([{"part": p, "rows": made[part == p].tobytes()}])

    zeros = F.array_repeat(F.lit(0.0), F.lit(width - 1) - F.size("vector"))
    full = df.select("vec_id", "row", F.concat("vector", zeros).alias("vector"), parts.cast("bigint").alias("part"))
    return full.mapInArrow(pack, "part bigint, rows binary")


def _split(blocks: DataFrame, width: int, fanout: int) -> DataFrame:
    """(parent, node, n, radius, centre, rows): the vectors of each node, in blocks by the nearest of its seeds."""
    kind = _rows(width)

    def draw(row: dict) -> Iterator[dict]:
        rows = np.frombuffer(row["rows"], kind)
        draws = mix(rows["id"].view(np.uint64)).view(np.int64)
        for i in np.argsort(draws, kind="stable")[:fanout]:
            yield {"node": row["node"], "draw": int(draws[i]), "seed": rows[i].tobytes()}

    def assign(row: dict) -> Iterator[dict]:
        rows = np.frombuffer(row["rows"], kind).copy()
        seeds = np.frombuffer(b"".join(row["seeds"]), kind)
        apart = _distances(rows["v"], seeds["v"])
        nearest = apart.argmin(axis=1)
        rows["up"] = apart[np.arange(len(rows)), nearest]
        for i in np.unique(nearest).tolist():
            part = rows[nearest == i]
            yield {"parent": row["node"], "node": f"{row['node']}/{i}", "n": len(part), "radius": float(part["up"].max()),
                   "centre": seeds[i].tobytes(), "rows": part.tobytes()}

    seed = pa.schema([("node", pa.string()), ("draw", pa.int64()), ("seed", pa.binary())])
    first = F.row_number().over(Window.partitionBy("node").orderBy("draw", "seed"))
    seeds = (
        blocks.mapInArrow(_each_row(draw, seed), "node string, draw bigint, seed binary")
        .withColumn("nth", first).where(F.col("nth") <= fanout)
        .groupBy("node").agg(F.array_sort(F.collect_list("seed")).alias("seeds"))
    )
    part = pa.schema([("parent", pa.string()), ("node", pa.string()), ("n", pa.int64()), ("radius", pa.float64()), ("centre", pa.binary()), ("rows", pa.binary())])
    return blocks.join(seeds, "node").mapInArrow(
        _each_row(assign, part), "parent string, node string, n bigint, radius double, centre binary, rows binary"
    )


def _build(blocks: DataFrame, width: int, fanout: int, page_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Inner nodes (node, children), pages (node, page, centre) and the depth of a tree over ``blocks``."""
    nodes, pages, depth = [], [], 0
    open_blocks = blocks.select(F.lit("").alias("node"), "rows")
    while depth == 0 or not open_blocks.isEmpty():
        fragments = stored(_split(open_blocks, width, fanout), "tree-level")
        summed = fragments.groupBy("parent", "node").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), F.first("centre").alias("centre"))
        summed = stored(summed, "tree-nodes")
        nodes.append(summed)
        sized = fragments.select("node", "rows", "centre").join(summed.select("node", "n"), "node")
        pages.append(sized.where(F.col("n") <= page_rows).select("node", "rows", "centre"))
        dealt = F.pmod(F.xxhash64("rows"), F.ceil(F.col("n") / BLOCK_ROWS))
        open_blocks = stored(
            sized.where(F.col("n") > page_rows).groupBy("node", dealt.alias("part")).agg(F.collect_list("rows").alias("parts"))
            .select("node", F.expr("aggregate(parts, X'', (all, x) -> concat(all, x))").alias("rows")),
            "tree-blocks",
        )
        depth += 1
    all_nodes, all_pages = nodes[0], pages[0]
    for level, page in zip(nodes[1:], pages[1:], strict=True):
        all_nodes, all_pages = all_nodes.union(level), all_pages.union(page)
    children = all_nodes.groupBy(F.col("parent").alias("node")).agg(F.collect_list(F.struct("node", "n", "radius", "centre")).alias("children"))
    joined = all_pages.groupBy("node").agg(F.collect_list("rows").alias("page"), F.first("centre").alias("centre"))
    return stored(children, "tree-inner"), stored(joined, "tree-pages"), depth


def _descend(asking: DataFrame, inner: DataFrame, depth: int, k: int, width: int, slack: float, best_path: bool) -> DataFrame:
    """(part, node, queries): the pages that each block of queries (part, queries) has to see.

    ``queries`` are those of the block on the best path, else their marks: a bit for each place in the block.
    """
    kind = _asking(width)

    def visit(row: dict) -> Iterator[dict]:
        if row["children"] is None:
            yield {c: row[c] for c in ("part", "node", "queries")}
            return
        queries = np.frombuffer(row["queries"], kind).copy()
        if not row["node"]:
            queries["at"] = np.arange(len(queries))
        centres = np.frombuffer(b"".join(c["centre"] for c in row["children"]), _rows(width))
        radius = np.array([c["radius"] for c in row["children"]]) + slack
        many = np.array([c["n"] > k for c in row["children"]])
        near = np.full((len(queries), len(centres)), np.inf)
        # Distances to the parent's centre, which the root lacks, rule out children without a look at their own.
        least = np.abs(queries["up"][:, None] - centres["up"][None, :]) - radius[None, :] if row["node"] else np.zeros(near.shape)
        for i in range(len(centres)):
            some = np.flatnonzero(least[:, i] <= queries["bound"])
            near[some, i] = _distances(queries["v"][some], centres["v"][i : i + 1])[:, 0]
        if many.any():
            queries["bound"] = np.minimum(queries["bound"], (near + radius)[:, many].min(axis=1))
        visited = near - radius <= queries["bound"][:, None]
        if best_path:
            visited = np.arange(len(centres))[None, :] == near.argmin(axis=1)[:, None]
        for i in np.flatnonzero(visited.any(axis=0)).tolist():
            queries["up"] = near[:, i]
            yield {"part": row["part"], "node": row["children"][i]["node"], "queries": queries[visited[:, i]].tobytes()}

    found = asking.select("part", F.lit("").alias("node"), "queries")
    def mark(row: dict) -> Iterator[dict]:
        for seen in visit(row):
            places = np.frombuffer(seen["queries"], kind)["at"]
            marks = np.zeros(places.max() + 1, bool)
            marks[places] = True
            yield seen | {"queries": np.packbits(marks).tobytes()}

    schema = pa.schema([("part", pa.int64()), ("node", pa.string()), ("queries", pa.binary())])
    for level in range(1, depth + 1):
        step = visit if best_path or level < depth else mark
        # One row per inner node: broadcast, so that the queries on their many paths are not shuffled.
        found = found.join(F.broadcast(inner), "node", "left").mapInArrow(_each_row(step, schema), "part bigint, node string, queries binary")
    return found


def _scan(queries: np.ndarray, rows: list[bytes], k: int, width: int, longest: float, slack: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query with rows within its bound at a page: its place, and the ids and products of the best of them."""
    page = np.frombuffer(b"".join(rows), _rows(width))
    page = page[np.argsort(page["up"])]
    low = np.searchsorted(page["up"], (queries["up"] - queries["bound"]).min() - slack)
    high = np.searchsorted(page["up"], (queries["up"] + queries["bound"]).max() + slack, side="right")
    page = page[low:high]
    page = page[np.argsort(page["id"], kind="stable")]
    vectors = page["v"][:, :-1]
    products = queries["v"][:, :-1] @ vectors.T
    squares = (queries["v"] ** 2).sum(axis=1)
    within = products >= ((squares + longest - (queries["bound"] + slack) ** 2) / 2)[:, None]
    for i in np.flatnonzero(within.any(axis=1)).tolist():
        query, hits = queries[i], np.flatnonzero(within[i])
        own = hits[page["id"][hits] == query["id"]]
        own = own[(vectors[own] == query["v"][:-1]).all(axis=1)]
        hits = hits[hits != own[0]] if len(own) else hits
        best = hits[np.argsort(-products[i][hits], kind="stable")[:k]]
        yield i, page["id"][best], products[i][best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, page_rows: int = PAGE_ROWS, fanout: int = FANOUT) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product.

    Both hold (vec_id, vector) with whole components, whose products must stay below 2^53. Ties go to the smaller id.
    A row of ``vectors`` that equals the query in id and vector is its own and left out once. Rows without id, without
    vector, or with a null or non-finite component take no part; shorter vectors count as if filled with zeros. Fewer
    than ``k`` rows are all returned. Repeated rows are results, or queries, of their own.
    """
    vectors, queries = _complete(vectors), _complete(queries)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    both = vectors.select(length.alias("l"), F.size("vector").alias("s")).union(queries.select(F.lit(0.0), F.size("vector")))
    longest, size = both.agg(F.coalesce(F.max("l"), F.lit(0.0)), F.coalesce(F.max("s"), F.lit(0))).first()
    width, slack, fanout = size + 1, SLACK * max(longest, 1.0) ** 0.5, max(fanout, k + 2)
    # Of equal vectors no more than the first k + 1 can be results. So no page is filled by copies.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = vectors.withColumn("row", copy).where(F.col("row") <= k + 1)
    blocks = _as_blocks(kept, F.lit(0), width, longest, _rows(width))
    inner, pages, depth = _build(stored(blocks, "tree-vectors"), width, fanout, page_rows)

    asked = stored(queries.withColumn("row", F.monotonically_increasing_id()), "search-queries")
    parts = -(-asked.count() // QUERY_ROWS) or 1
    gathered = lambda df: df.groupBy("part").agg(F.collect_list("rows").alias("r")).select("part", F.expr("aggregate(r, X'', (all, x) -> concat(all, x))").alias("queries"))
    asking = gathered(_as_blocks(asked, F.pmod(F.xxhash64("row"), F.lit(parts)), width, longest, _asking(width)))

    def narrow(query: np.void, last: float) -> None:
        """Lower the bound of a query whose k-th best product so far is ``last``."""
        square = (query["v"] ** 2).sum() + longest - 2 * last
        query["bound"] = min(query["bound"], max(square, 0) ** 0.5 + slack)

    def tighten(row: dict) -> Iterator[dict]:
        made = np.frombuffer(row["queries"], _asking(width)).copy()
        for i, ids, products in _scan(made.copy(), row["page"], k, width, longest, slack):
            if len(ids) == k:
                narrow(made[i], products[-1])
        yield {"part": row["part"], "rows": made.tobytes()}

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each query over all pages of a task; what one page holds narrows the search in the next."""
        blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(len(batch)):
                part, marks, rows, centre, asked = (batch.column(c)[i] for c in ("part", "queries", "page", "centre", "asked"))
                if part.as_py() not in blocks:
                    block = np.frombuffer(asked.as_py(), _asking(width)).copy()
                    blocks[part.as_py()] = block, np.zeros((len(block), k), np.int64), np.full((len(block), k), -np.inf)
                block, ids, products = blocks[part.as_py()]
                places = np.flatnonzero(np.unpackbits(np.frombuffer(marks.as_py(), np.uint8)))
                queries = block[places]
                queries["up"] = _distances(queries["v"], np.frombuffer(centre.as_py(), _rows(width))["v"])[:, 0]
                for j, new_ids, new_products in _scan(queries, rows.as_py(), k, width, longest, slack):
                    at = places[j]
                    all_ids, all_products = np.append(ids[at], new_ids), np.append(products[at], new_products)
                    best = np.lexsort((all_ids, -all_products))[:k]
                    ids[at], products[at] = all_ids[best], all_products[best]
                    if products[at, -1] > -np.inf:
                        narrow(block[at], products[at, -1])
        for block, ids, products in blocks.values():
            at, nth = np.nonzero(products > -np.inf)
            found = block["row"][at], block["id"][at], ids[at, nth], products[at, nth].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["row", "query_id", "vec_id", "score"])

    near = _descend(asking, inner, depth, k, width, slack, best_path=True).join(pages, "node")
    block = pa.schema([("part", pa.int64()), ("rows", pa.binary())])
    bounded = stored(gathered(near.mapInArrow(_each_row(tighten, block), "part bigint, rows binary")), "search-bounds")
    step = max(BROADCAST_BYTES // (QUERY_ROWS * _asking(width).itemsize), 1)
    hits = None
    for first in range(0, parts, step):
        some = bounded.where(F.col("part").between(first, first + step - 1))
        seen = _descend(some, inner, depth, k, width, slack, best_path=False).join(pages, "node")
        asked_now = F.broadcast(some.withColumnRenamed("queries", "asked"))
        found = seen.join(asked_now, "part").mapInArrow(answer, "row bigint, query_id bigint, vec_id bigint, score bigint")
        hits = found if hits is None else hits.union(found)
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ``EVERY``-th embedding the ``TOP`` others with the largest product, in whole steps of a component."""
    finite = lambda x: F.when(F.abs(x) < float("inf"), F.floor(STEPS * x.cast("double")).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", finite).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0), TOP)
