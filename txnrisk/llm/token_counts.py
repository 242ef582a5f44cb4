"""Token counts of whole texts through two tiers of look-up, without shuffling any word.

The tokenizers supported here drop white space and never merge across it, so a text has as many
tokens as its space-separated words have together. First tier: a broadcast table of the corpus's
most frequent words, as sorted 64-bit hashes with one length each. Second tier: a cache in each
Python worker; what it lacks is encoded by the tokenizer library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from txnrisk.llm.hashing import blocks, hash_words
from txnrisk.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
#: Words in the broadcast table (9 bytes each).
FREQUENT_WORDS = 65_536
#: Words that one task reports as frequent, and that a worker's cache holds (about 100 bytes each).
TASK_WORDS = 8_192
CACHED_WORDS = 1_000_000


class WordLengths:
    """Token counts by word: the worker's side of both tiers."""

    def __init__(self, definition: str, known: np.ndarray, lengths: np.ndarray):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # An encoding is then as long as its text asks for.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.lengths = known, lengths
        self.cache: dict[int, int] = {}

    def encode(self, words: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def __call__(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """Lengths of distinct words given by hash; ``word(i)`` is the i-th one's text."""
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            found = np.where(self.known[at] == hashes, self.lengths[at], -1).astype(np.int64)
        else:
            found = np.full(len(hashes), -1, np.int64)
        rest = np.flatnonzero(found < 0)
        keys = hashes[rest].tolist()
        cached = [self.cache.get(k, -1) for k in keys]
        missing = [i for i, n in enumerate(cached) if n < 0]
        encoded = self.encode([word(rest[i]).decode("utf-8", "replace") for i in missing])
        if len(self.cache) + len(missing) > CACHED_WORDS:
            self.cache.clear()
        for i, n in zip(missing, encoded, strict=True):
            cached[i] = self.cache[keys[i]] = n
        found[rest] = cached
        return found


def _report_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent words with their counts so far."""
    counts: dict[bytes, int] = {}
    for batch in batches:
        for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist()):
            words = hash_words(texts)
            _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            for i in np.flatnonzero(n > 1) if len(n) <= TASK_WORDS else np.argpartition(-n, TASK_WORDS)[:TASK_WORDS]:
                word = words.word(first[i])
                counts[word] = counts.get(word, 0) + int(n[i])
            if len(counts) > 4 * TASK_WORDS:
                counts = dict(sorted(counts.items(), key=lambda x: -x[1])[:TASK_WORDS])
    top = sorted(counts.items(), key=lambda x: -x[1])[:TASK_WORDS]
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
        names=["word", "n"],
    )


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> list[bytes]:
    """The most frequent words of all texts, by summaries of bounded size from each task."""
    ranked = (
        docs.select("text")
        .mapInArrow(_report_frequent, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(limit)
    )
    return [bytes(row.word) for row in ranked.select("word").collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs`` (doc_id, text).

    Counts equal the library's for the whole text without added begin or end tokens. Null and
    empty texts have none; repeated rows and null ids are counted like any other. The tokenizer
    must split at white space and drop it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    table = hash_words([b" ".join(frequent_words(docs))])
    empty = np.empty(0, np.uint64)
    lengths = WordLengths(definition, empty, empty)(table.hashes, table.word)
    order = np.argsort(table.hashes)
    known = docs.sparkSession.sparkContext.broadcast(
        (definition, table.hashes[order], lengths[order].astype(np.int32))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(*known.value)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist()):
                words = hash_words(texts)
                distinct, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
                sums = np.concatenate(([0], np.cumsum(lengths(distinct, lambda i: words.word(first[i]))[each])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(np.diff(sums[words.offsets]).astype(np.int64)),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )
                done += len(texts)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count of every document, and whether it exceeds ``MAX_TOKENS``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
