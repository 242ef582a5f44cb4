"""Alignment of two tokenizers against one that compares every token with every other."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, prose
from txnrisk.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_documents, document_alignment

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    return os.environ["TOKENIZER_DIR"]


def byte_alphabet():
    """Characters by which byte-level vocabularies write the bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def plain_alignment(folder, texts):
    """Rows of MEASURES and groups for every text, from the libraries' own files and by comparing spans."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    alphabet = byte_alphabet()

    def of_second(i):
        piece = second.IdToPiece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def spans(tokens):
        at = 0
        for i, token in tokens:
            yield i, at, at + len(token)
            at += len(token)

    linked, groups = [], []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, of_second(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        linked.append([(i, k) for i, s, e in a for k, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        listed = lambda x, lo, hi: ",".join(str(i) for i, s, e in x if lo <= s and e <= hi)
        groups.append((len(a), len(b), len(cuts), ";".join(f"{listed(a, lo, hi)}|{listed(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))))
    support = Counter(pair for links in linked for pair in set(links))
    best = {}
    for (i, _), n in support.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (n_a, n_b, n, len(links), sum(support[p] == best[p[0]] for p in links), sum(support[p] for p in links), text)
        for (n_a, n_b, n, text), links in zip(groups, linked)
    ]


#: Made-up texts that strain the tokenizers: a word-start mark, control bytes, special strings, odd white space.
STRANGE = ["▁ is a mark", "<|endoftext|> and <s> </s> <unk>", " two  blanks \n\n\t end ", "é é ﬁ Å ½", "\x00\x01 bytes", "🙂🙃 中文字 кот", "isn't 42nd", "a" * 300]


def test_alignment_equals_comparison_of_all_tokens(spark, folder, odd_docs, odd_rows):
    shorter = [(r[0], r[1]) for r in odd_rows if len(r[1] or "") < 5_000]
    rows = shorter + [(100 + i, t) for i, t in enumerate(STRANGE)] + [(200, STRANGE[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = align_documents(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    expected = plain_alignment(folder, [text for _, text in rows])
    assert Counter(tuple(r) for r in found.collect()) == Counter((i, *e) for (i, _), e in zip(rows, expected))
    assert expected[len(shorter)][:4] == (0, 0, 0, 0)  # The mark would come back as a space.


def test_extra_columns_and_empty_tables(spark, folder, odd_docs, no_docs):
    paths = os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)
    assert align_documents(odd_docs.withColumn("copies", F.lit(1)), *paths).count() == odd_docs.count()
    assert align_documents(no_docs, *paths).count() == 0


def test_query_returns_digests(spark, folder, tmp_path):
    texts = [None, "", prose(1, 50), prose(1, 50)]
    spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = plain_alignment(folder, texts)
    digests = [hashlib.sha256(e[-1].encode()).hexdigest() if e[0] else "" for e in expected]
    assert [tuple(r) for r in found] == [(i, *e[:-1], d) for i, (e, d) in enumerate(zip(expected, digests))]
