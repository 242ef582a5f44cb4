"""Near duplicates, token counts, mixing, shards and archives."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, prose
from txnrisk.llm import near_duplicates, source_mixing, token_counts, training_shards, web_archive
from txnrisk.llm.components import connected_components


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    # Made-up chains of edits: neighbours are similar, the ends are not. Small blocks make families span several.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    rows, text = [], prose(5, 150).split()
    for i in range(40):
        text = [*text]
        text[(i * 37) % 150] = f"edit{i}"
        rows.append((i * 7 % 41, " ".join(text)))
    rows += [(100 + i, t) for i, t in enumerate([None, "", "a b", "A  b", "a b c", prose(6, 100), prose(6, 100)])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in got.collect()} == brute_force_groups(rows)
    odd = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(odd) == len(odd_rows) and all(r.kept and r.component_id is None for r in odd if r.doc_id is None)
    assert {r.component_id for r in odd if r.doc_id in (6, 7)} == {6}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_families_around_several_texts_equal_all_pairs(spark, monkeypatch):
    # Made-up copies of one text with one to nine changed words: some are similar to the first copy, some only to others.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 5)
    rng, base, rows = random.Random(4), prose(8, 220).split(), []
    for i in range(90):
        text = [*base]
        for k in range(1 + i % 9):
            text[rng.randrange(60) * 3] = f"edit{rng.randrange(4)}"
        rows.append((i, " ".join(text)))
    want = brute_force_groups(rows)
    assert 1 < len({r[2] for r in want}) < 90
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (3, 2)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_components_around_hubs(spark):
    edges = [(5000, i) for i in range(1, 3000)] + [(6000, i) for i in range(3000, 4000)] + [(6000, 17)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in [*range(1, 4000), 5000, 6000]}


def test_token_counts_equal_the_library(odd_docs, odd_rows, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False))
    got = Counter(tuple(r) for r in token_counts.count_tokens(odd_docs, path).collect())
    assert got == Counter((r[0], len((r[1] or "").encode()), count(r[1])) for r in odd_rows)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_budgets_are_met_to_the_word():
    lengths, counts = np.array([3, 7, 20, 1000]), np.array([50, 40, 30, 9])
    for budget in (0, 1, 2, 3, 13, 997, 5000, 9999, 9809):
        taken = source_mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - taken @ lengths <= (2 if budget < 10 else 0)
    assert (source_mixing.fit_budget(lengths, counts, 10**6) == counts).all()


def test_short_and_long_texts_are_taken_alike():
    # Made-up counts: every length is rare, as in a small source, then common.
    lengths = np.unique(np.random.default_rng(0).lognormal(5.5, 0.8, 2000).astype(np.int64) + 10)
    for times in (1, 100):
        counts = np.full(len(lengths), times)
        taken = source_mixing.fit_budget(lengths, counts, budget := int(0.8 * times * lengths.sum()))
        assert taken @ lengths == budget
        for some in (lengths < 300, (lengths >= 300) & (lengths < 1000), lengths >= 1000):
            assert abs(taken[some].sum() / counts[some].sum() - 0.8) < 0.05


def test_mix_follows_weights_and_repeats(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(source_mixing, "ORDERED_ROWS", 5)
    rows = [(i, prose(i, 20 + i % 3), None, f"s{i % 4}", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_amounts(docs).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    sums = mixed.groupby(mixed.doc_id % 4).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    # No text has fewer than 20 words, so a source may stay less than one text short.
    assert (abs(sums.taken - sums.target) < 20).all() and (sums["size"] == sums.source_size).all()
    # Weights 5, 2, 1, 5: the first and last source stop at twice their size, the others share the rest 2 to 1.
    rest = 1.5 * sums["size"].sum() - 2 * (sums["size"][0] + sums["size"][3])
    assert np.allclose(sums.target, [2 * sums["size"][0], rest * 2 / 3, rest / 3, 2 * sums["size"][3]])
    assert mixed.sort_values("doc_id").equals(source_mixing.mix_amounts(docs.repartition(7)).toPandas().sort_values("doc_id").set_index(mixed.sort_values("doc_id").index))
    assert source_mixing.mix_amounts(odd_docs).count() == len(odd_rows)
    copies = Counter(r.doc_id for r in source_mixing.mix_documents(docs).collect())
    assert copies == Counter({int(r.doc_id): int(r.taken // r.size) for r in mixed.rename(columns={"size": "words"}).assign(size=mixed["size"]).itertuples() if r.taken})
    assert source_mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert source_mixing.mix_amounts(no_docs).count() == 0 and source_mixing.mix_documents(no_docs).count() == 0


def test_repeated_rows_are_taken_in_part(spark, monkeypatch):
    # Made-up sources of 30 words a text; in one of them a single row is repeated.
    monkeypatch.setattr(source_mixing, "ORDERED_ROWS", 5)
    rows = [(i if i % 3 else 0, prose(i if i % 3 else 0, 30), None, f"s{(i + 2) % 3}", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_amounts(docs).toPandas()
    repeated = mixed[mixed.doc_id == 0]
    assert len(repeated) == 100 and 0 <= repeated.target.iloc[0] - repeated.taken.sum() < 30
    copies = Counter(r.doc_id for r in source_mixing.mix_documents(docs).collect())
    assert copies[0] == repeated.taken.sum() // 30


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_draws_are_a_permutation(count):
    for key in (0, 5):
        assert sorted(training_shards.feistel_draws(np.arange(count), count, key)) == list(range(count))


def test_shards_hold_every_token_in_slot_order(spark, odd_docs, odd_rows, no_docs, tokenizer_dir):
    places = training_shards.shard_documents(odd_docs).orderBy("slot").collect()
    assert [p.slot for p in places] == list(range(len(places)))
    found = {}
    for r in training_shards.read_shards(spark, places[0].folder).collect():
        found.setdefault((r.shard, r.record), []).append((r.doc_id, r.nth, r.ids[: r.n_tokens]))
    assert all(len(x) == 1 for x in found.values()) and len(found) == len(places)
    encoding = training_shards.tiktoken.Encoding(
        "texts", pat_str=training_shards.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks=training_shards.read_ranks(os.path.join(tokenizer_dir, training_shards.TOKENIZER_FILE)),
    )
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = [*encoding.encode_ordinary(text or ""), training_shards.END_OF_TEXT]
        size = training_shards.SEQUENCE_TOKENS
        expected.update((doc_id, n, *ids[n * size : (n + 1) * size]) for n in range(-(-len(ids) // size)))
    assert Counter((d, n, *ids) for [(d, n, ids)] in found.values()) == expected
    assert training_shards.shard_documents(no_docs).count() == 0


def test_archives_round_trip(spark):
    # Made-up pages: long ones that need segments, equal ones, and text that looks like framing.
    long = "<p>é\r\n\r\nWARC/1.1\r\n0\r\n\r\n</p>" * 9000
    pages = [(5, "http://a/", long), (3, "http://b/\r\nX: y", long), (1, None, None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "x" * 100), (8, "u", "x" * 100), (None, "u", long), (7, "u", "x" * 100)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = web_archive.new_folder(spark, "test")
    web_archive.write_archives(df, folder)
    got = web_archive.read_archives(spark, folder).collect()
    first = {long: 3, "x" * 100: 7}
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        refers_to = None if first.get(html, page_id) == page_id else first[html]
        kind = "response" if refers_to is None else "revisit"
        expected[(page_id, kind, refers_to, len(payload), hashlib.sha256(payload).hexdigest())] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got) == expected
    assert {bytes(r.payload) for r in got if r.page_id == 3} == {long.encode()}
    web_archive.write_archives(df.limit(0), empty := web_archive.new_folder(spark, "test"))
    assert web_archive.read_archives(spark, empty).count() == 0


def test_broken_framing_is_refused():
    body = web_archive.to_chunks(b"abc" * 9000)
    assert web_archive.from_chunks(body) == b"abc" * 9000
    for broken in (body[:-5], body[:5000], b"zz\r\n"):
        with pytest.raises(ValueError):
            web_archive.from_chunks(broken)
