"""Quality classifier: logistic regression on hashed word n-grams.

Words, pairs of words, and triples of word shapes are hashed into a fixed number of weights. The
weights follow the regularised leader (FTRL-proximal), which keeps most of them at exactly zero.
Shards of the labelled sample are fitted in parallel and averaged. A score is the logistic
function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.hashing import Words, blocks, combine, hash_words, mix
from txnrisk.llm.samples import fold, labelled_sample
from txnrisk.sources.tables import read_table

WEIGHTS = 1 << 18
#: Labelled documents used for fitting, at most.
SAMPLE_DOCS = 12_000
SHARDS = 4
PASSES = 4
MIN_SCORE = 0.7

_CLASSES = np.full(256, 1, np.uint16)
_CLASSES[128:] = 2
_CLASSES[ord("a") : ord("z") + 1] = 4
_CLASSES[ord("A") : ord("Z") + 1] = 8
_CLASSES[ord("0") : ord("9") + 1] = 16
for _bit, _marks in enumerate((".,;:", "!?", "'\"()-", "#$%&*", "<>|", "/\\=_@")):
    _CLASSES[[ord(c) for c in _marks]] = 32 << _bit


def _shapes(words: Words) -> np.ndarray:
    """The kinds of characters in each word, with a mark if it repeats the word before."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    ranges = np.stack([words.starts, words.ends], axis=1).ravel()
    kinds = np.bitwise_or.reduceat(_CLASSES[words.data], ranges)[::2].astype(np.uint64)
    kinds[1:] |= np.where(words.hashes[1:] == words.hashes[:-1], 1 << 15, 0).astype(np.uint64)
    return kinds


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's weight numbers and values; the squares of the values add up to about one."""
    words = hash_words(texts, fold_ascii=True)
    shapes = _shapes(words)
    grams = [(1, words.hashes), (2, combine(words.hashes, 2)), (3, combine(shapes, 3)), (1, mix(shapes))]
    grams = [(n, ((g + np.uint64(k)) % np.uint64(WEIGHTS - 1) + np.uint64(1)).astype(np.int32)) for k, (n, g) in enumerate(grams)]
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        parts = [np.unique(g[a : max(b - n + 1, a)], return_counts=True) for n, g in grams]
        share = 1 / (len(parts) * max(b - a, 1))
        # Number 0 is the intercept.
        yield (
            np.concatenate([[0], *(p for p, _ in parts)]).astype(np.int32),
            np.concatenate([[1.0], *(np.sqrt(n * share) for _, n in parts)]),
        )


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = PASSES,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Weights after ``passes`` over the rows in a fixed shuffled order."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * x
            # A number may occur twice in a row, from n-grams of two kinds.
            np.add.at(z, i, g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w)
            np.add.at(n, i, g * g)
    return weights(np.arange(WEIGHTS))


def _fit_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values(["doc_id", "text"])
    texts = [(t or "").encode() for t in shard["text"]]
    rows = [row for block in blocks(texts) for row in features(block)]
    fitted = fit_ftrl(rows, shard["label"].tolist()).astype(np.float32)
    return pd.DataFrame({"weights": [fitted.tobytes()]})


def fit_quality_model(sample: DataFrame) -> np.ndarray:
    """Average of the weights fitted to each shard of ``sample`` (doc_id, text, label).

    An empty sample gives zero weights, and so scores of 0.5.
    """
    shards = (
        sample.groupBy(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARDS)))
        .applyInPandas(_fit_shard, "weights binary")
        .collect()
    )
    fitted = [np.frombuffer(s.weights, np.float32) for s in shards]
    return np.mean(fitted, axis=0) if fitted else np.zeros(WEIGHTS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) per row of ``docs``; null and empty texts score as the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            sums = np.array([weights[i] @ x for block in blocks(texts) for i, x in features(block)])
            scores = pa.array(1 / (1 + np.exp(-sums)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three folds in four."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    weights = fit_quality_model(labelled_sample(docs, labels, "quality", SAMPLE_DOCS))
    return score_quality(docs, weights).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
