"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Rows are shuffled by full text, so that each distinct text is encoded and aligned once, however often it occurs.
Two tokens are linked where their bytes overlap. A pair of token ids is supported by every document that links it:
a distinct text's pairs count as often as the text occurs. The pairs' counts then go back to the texts that
hold them, and the texts' measures to all rows.

Within a text, every byte offset at which a token ends closes exactly one link, that of the two tokens before it.
So links come from one pass over marked offsets, without comparing tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.hashing import blocks
from txnrisk.llm.storage import small_side, stored
from txnrisk.llm.training_shards import SPLIT_PATTERN, read_ranks
from txnrisk.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes of text aligned at once; each takes about 60 bytes of memory. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: its characters with U+2581 as space, or the one byte it names."""
    return [
        bytes([int(piece[1:-1], 16)]) if model.IsByte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.IdToPiece, range(model.GetPieceSize())))
    ]


def _numerals(count: int, ends: str) -> np.ndarray:
    """Rows 2 * i and 2 * i + 1: the number i, then the first or second of ``ends``; zeros fill up."""
    return np.array([f"{i}{end}" for i in range(count) for end in ends], "S8").view(np.uint8).reshape(-1, 8)


class Aligner:
    """Both tokenizers in a Python worker. ``A`` joins bytes by rank, ``B`` is a sentencepiece model."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.b)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        self.numerals = np.concatenate([_numerals(len(self.a_sizes), ",|"), _numerals(len(self.b_sizes), ",;")])

    def encode(self, texts: list[bytes]) -> tuple[list[bytes], list[list[int]], list[list[int]]]:
        """Texts with the space in front that B adds, and their ids; nothing where bytes are not kept."""
        plain = [text.decode() for text in texts]
        joined, first, second = [], self.a.encode_ordinary_batch([" " + t for t in plain], num_threads=1), self.b.encode(plain, num_threads=1)
        for i, text in enumerate(texts):
            full = b" " + text if text else b""
            if not text or self.a.decode_bytes(first[i]) != full or b"".join([self.b_bytes[k] for k in second[i]]) != full:
                full, first[i], second[i] = b"", [], []
            joined.append(full)
        return joined, first, second

    def __call__(self, texts: list[bytes]) -> list[pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups, pairs and times of a block of texts."""
        joined, first, second = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in first]), np.array([len(x) for x in second])
        a = np.fromiter(chain.from_iterable(first), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(second), np.int64, n_b.sum())
        limits = np.cumsum([0, *map(len, joined)])
        # Bit 1: a token of A ends at this offset; bit 2: one of B.
        marks = np.zeros(limits[-1] + 1, np.uint8)
        marks[np.cumsum(self.a_sizes[a])] |= 1
        marks[np.cumsum(self.b_sizes[b])] |= 2
        marks[0] = 0
        ends = np.flatnonzero(marks)
        of_a, of_b, common = marks[ends] & 1, marks[ends] >> 1, marks[ends] == 3
        upto_a, upto_b, upto_both = (np.cumsum(x, dtype=np.int64) for x in (of_a, of_b, common))
        links = np.searchsorted(ends, limits, side="right")
        groups = np.concatenate(([0], upto_both))[links]
        pairs, times, offsets = self._distinct(a[upto_a - of_a] * len(self.b_sizes) + b[upto_b - of_b], links)
        return [
            *map(pa.array, (n_a, n_b, np.diff(groups), np.diff(links))),
            self._written(a, b, of_a > 0, of_b > 0, common, upto_a, upto_b, upto_both, np.cumsum([0, *(n_a + n_b)])),
            pa.ListArray.from_arrays(offsets, pairs),
            pa.ListArray.from_arrays(offsets, times),
        ]

    @staticmethod
    def _distinct(pairs: np.ndarray, limits: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Each text's distinct pairs, how often it links them, and where the next text's begin."""
        keys = np.sort(np.repeat(np.arange(len(limits) - 1), np.diff(limits)) << 32 | pairs)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        times = np.diff(np.append(starts, len(keys)))
        offsets = np.searchsorted(keys[starts], np.arange(len(limits)) << 32)
        return pa.array((keys[starts] & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int32)), pa.array(offsets.astype(np.int32))

    def _written(self, a, b, of_a, of_b, common, upto_a, upto_b, upto_both, limits) -> pa.Array:
        """All groups as ``a1,a2|b1;a3|b2,b3``, by looking up every id's numeral in its place."""
        group = upto_both - common
        a_until, b_until = (np.concatenate(([0], x[common])) for x in (upto_a, upto_b))
        group_a, group_b = group[of_a], group[of_b]
        codes = np.empty(len(a) + len(b), np.int64)
        # A's tokens of a group follow B's of the group before, and B's follow A's of their own.
        last = np.arange(1, len(a) + 1) == a_until[group_a + 1]
        codes[np.arange(len(a)) + b_until[group_a]] = 2 * a + last
        last = np.arange(1, len(b) + 1) == b_until[group_b + 1]
        codes[np.arange(len(b)) + a_until[group_b + 1]] = 2 * (len(self.a_sizes) + b) + last
        numerals = self.numerals[codes]
        widths = np.concatenate(([0], np.cumsum(np.count_nonzero(numerals, axis=1))))
        raw = numerals[numerals > 0].tobytes()
        # The mark behind a text's last group is left out.
        return pa.array([raw[i : max(j - 1, i)] for i, j in zip(widths[limits[:-1]].tolist(), widths[limits[1:]].tolist(), strict=True)], pa.binary()).cast(pa.string())


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``docs`` (text and other columns) with the alignment of every row's text added.

    ``n_a`` and ``n_b`` are token counts, ``groups`` lists the shortest stretches that both tokenizers end together,
    ``n_links`` counts overlapping tokens, and ``pairs`` holds the distinct linked ids as
    ``a * size of B's vocabulary + b`` with their number in ``times``. Null and empty texts, and texts whose tokens do
    not give back their bytes, have no tokens. ``text`` itself is not returned.
    """
    with open(piece_path, "rb") as file:
        tokenizers = docs.sparkSession.sparkContext.broadcast((read_ranks(byte_path), file.read()))
    others = [c for c in docs.columns if c != "text"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column("text").cast(pa.binary()).to_pylist(), BLOCK_BYTES):
                kept = [batch.column(c).slice(done, len(texts)) for c in others]
                yield pa.RecordBatch.from_arrays([*kept, *aligner(texts)], names=[*others, *MEASURES, "groups", "pairs", "times"])
                done += len(texts)

    added = ", ".join(f"{c} bigint" for c in MEASURES) + ", groups string, pairs array<int>, times array<int>"
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.select(*others, "text").mapInArrow(align, kinds + added)


def pair_support(texts: DataFrame, b_size: int) -> DataFrame:
    """(pair, support, best) from rows of (copies, pairs) and others; ``b_size`` is the size of B's vocabulary.

    ``support`` is the number of documents that link the pair; ``best`` tells whether no other pair with the same id
    of A has more.
    """
    counted = texts.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("support"))
    # One id of A has at most b_size pairs.
    most = F.max("support").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
    return counted.withColumn("best", F.col("support") == most)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, groups: Column | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per row of ``docs`` (doc_id, text).

    ``n_best`` counts links whose pair has the highest support of its id of A, and ``count_sum`` adds the support of
    all links. ``groups`` is how to keep the groups of ``align_texts``, by default whole, which takes several times
    the space of the texts. Texts without tokens have zeros and empty groups. Every row counts as a document, rows
    that repeat another and rows without id included.
    """
    digest = F.unhex(F.sha2("text", 256))
    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = stored(
        align_texts(distinct.select(digest.alias("digest"), "copies", "text"), byte_path, piece_path)
        .withColumn("groups", F.col("groups") if groups is None else groups)
        .withColumn("text_id", F.monotonically_increasing_id()),
        "aligned-texts",
    )
    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_path).GetPieceSize()
    support = small_side(stored(pair_support(texts, b_size), "aligned-pairs"))
    scores = (
        texts.select("text_id", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("text_id", F.col("link.pairs").alias("pair"), F.col("link.times").cast("bigint").alias("times"))
        .join(support, "pair")
        .groupBy("text_id")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("support")).alias("count_sum"))
    )
    sums = ["n_best", "count_sum"]
    measured = texts.join(scores, "text_id", "left").select("digest", *MEASURES, *sums, "groups")
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest"))
        .join(measured, "digest", "left")
        .select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, *sums]), F.coalesce("groups", F.lit("")).alias("groups"))
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two tokenizers' ids correspond in every document, with a digest of its groups.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    docs = read_table(spark, data_dir, "documents")
    aligned = align_documents(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
