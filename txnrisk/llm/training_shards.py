"""Token ids in training order: fixed-stride shards for sequential, resumable reads.

Each text is encoded and cut into sequences of ``SEQUENCE_TOKENS`` ids. A sequence's number is made of the
task that reads its text and its place in that task. A keyed Feistel permutation, made to fit the range of
numbers by cycle-walking, turns numbers into draws; their order is the training order. Shards are
ranges of draws. All records are ``RECORD.itemsize`` bytes long, so a trainer finds any place by arithmetic and
resumes there. The numbers in use are only known after encoding, so the permuted range has gaps, and a
sequence's global slot is its rank: the records in earlier shards plus its place in its own.

Texts are encoded once, and shuffled once as the records that the shards hold.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.hashing import mix
from txnrisk.llm.storage import new_folder, small_side, stored
from txnrisk.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends every text, and fills its last sequence.
END_OF_TEXT = 50_256
SEQUENCE_TOKENS = 512
#: One sequence: its document (``NO_ID`` for null), place in the document, ids that are not filling, and the
#: ids. Spark's text sink adds the line end.
RECORD = np.dtype(
    [("doc_id", "<i8"), ("nth", "<u4"), ("n_tokens", "<u4"), ("ids", "<u2", SEQUENCE_TOKENS), ("line_end", "u1")]
)
NO_ID = -(2**63)
#: Size that shards are planned for, from the bytes of text that a token takes on average.
SHARD_BYTES = 32 << 20
TOKEN_BYTES = 3
#: Sequences that one task may number.
TASK_NUMBERS = 1 << 28
ROUNDS = 4


def feistel_draws(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Places of ``numbers`` in a keyed permutation of 0 to ``count - 1``."""
    half = max((max(count - 1, 1).bit_length() + 1) // 2, 1)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % 2**64))
    draws = numbers.astype(np.uint64)
    outside = np.ones(len(draws), bool)
    while outside.any():
        left, right = draws[outside] >> shift, draws[outside] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        draws[outside] = left << shift | right
        outside = draws >= np.uint64(count)
    return draws.astype(np.int64)


def sequence_records(doc_id: int | None, ids: list[int]) -> np.ndarray:
    """The records of one document, its end mark added."""
    filled = np.full(-(-(len(ids) + 1) // SEQUENCE_TOKENS) * SEQUENCE_TOKENS, END_OF_TEXT, "<u2")
    filled[: len(ids)] = ids
    records = np.zeros(len(filled) // SEQUENCE_TOKENS, RECORD)
    records["doc_id"] = NO_ID if doc_id is None else doc_id
    records["nth"] = np.arange(len(records))
    records["n_tokens"] = SEQUENCE_TOKENS
    records["n_tokens"][-1] = len(ids) + 1 - (len(records) - 1) * SEQUENCE_TOKENS
    records["ids"] = filled.reshape(-1, SEQUENCE_TOKENS)
    return records


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}


@contextmanager
def _steady_splits(spark: SparkSession):
    """Keep Spark from cutting files otherwise when executors come or go."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def write_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, key: int = 0, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write the sequences of ``docs`` (doc_id, text) to ``folder``/shard=N, one file each.

    Null and empty texts are a sequence with the end mark alone. Repeated rows are repeated.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_path))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sequences = F.ceil((F.octet_length("text") / TOKEN_BYTES + 1) / SEQUENCE_TOKENS)
    planned = rows.agg(F.sum(F.coalesce(sequences, F.lit(1)))).first()[0] or 0
    n_shards = max(-(-planned * RECORD.itemsize // shard_bytes), 1)

    with _steady_splits(spark):
        numbers = max(rows.rdd.getNumPartitions(), 1) * TASK_NUMBERS

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
            number = TaskContext.get().partitionId() * TASK_NUMBERS
            for batch in batches:
                # Few documents at a time, which bounds what their records take.
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    made = np.concatenate(
                        [
                            sequence_records(doc_id.as_py(), encoding.encode_ordinary(text.as_py() or ""))
                            for doc_id, text in zip(part.column("doc_id"), part.column("text"), strict=True)
                        ]
                    )
                    draws = feistel_draws(np.arange(number, number + len(made)), numbers, key)
                    number += len(made)
                    size = RECORD.itemsize - 1
                    raw = made.view(np.uint8).reshape(len(made), -1)[:, :size].tobytes()
                    offsets = pa.py_buffer(np.arange(0, len(raw) + 1, size, dtype=np.int32))
                    records = pa.Array.from_buffers(pa.binary(), len(made), [None, offsets, pa.py_buffer(raw)])
                    yield pa.RecordBatch.from_arrays([pa.array(draws), records], names=["draw", "record"])

        (
            rows.mapInArrow(encode, "draw bigint, record binary")
            .withColumn("shard", F.floor(F.col("draw") / F.lit(float(numbers)) * n_shards).cast("int"))
            # One task a shard.
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", "draw")
            .select(F.col("record").cast("string"), "shard")
            .write.partitionBy("shard")
            .text(folder)
        )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, record, doc_id, nth, n_tokens, ids) of every sequence; ``folder`` may be that of one shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                records = np.frombuffer(content.as_buffer(), RECORD)
                for at in range(0, len(records), 4096):
                    some = records[at : at + 4096]
                    ids = pa.array(some["ids"].astype(np.int32).ravel())
                    offsets = pa.array(np.arange(0, len(ids) + 1, SEQUENCE_TOKENS, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(some), shard, np.int64)),
                            pa.array(np.arange(at, at + len(some))),
                            pa.array(some["doc_id"], mask=some["doc_id"] == NO_ID),
                            pa.array(some["nth"].astype(np.int32)),
                            pa.array(some["n_tokens"].astype(np.int32)),
                            pa.ListArray.from_arrays(offsets, ids),
                        ],
                        names=["shard", "record", "doc_id", "nth", "n_tokens", "ids"],
                    )

    shard = F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("bigint").alias("shard")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(shard, "content")
    files = files.where(F.length("content") > 0)
    return files.mapInArrow(read, "shard bigint, record bigint, doc_id bigint, nth int, n_tokens int, ids array<int>")


def shard_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as shards in a new shared folder and say where each sequence is.

    Returns (slot, shard, byte_offset, doc_id, nth, n_tokens, folder) per sequence, read from the shards
    themselves. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "shards")
    write_shards(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    places = stored(read_shards(spark, folder).drop("ids"), "shard-places")
    # One row per shard.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = places.groupBy("shard").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    return places.join(small_side(shards), "shard").select(
        (F.col("before") + F.col("record")).alias("slot"),
        "shard",
        (F.col("record") * RECORD.itemsize).alias("byte_offset"),
        "doc_id",
        "nth",
        "n_tokens",
        F.lit(folder).alias("folder"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of all documents' sequences, with the place of each in the written shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
