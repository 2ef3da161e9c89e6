"""Tokens, near duplicates, neighbours and packing against plain versions."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark import cloudpickle

import privlake
from privlake.llm import bpe, neighbours, packing, simhash, token_counts
from privlake.llm.components import connected_components
from privlake.llm.pretokens import build_splitter
from privlake.llm.texts import byte_blocks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SIGNS = ["'", "s", "re", "ll", "v", "e", "t", " ", "  ", "\n", "\t", "é", "1", "²", "!", "漢", "　", "👍", "don't", "\x1c"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def test_encoding_equals_the_public_tokeniser(ranks):
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    texts = ["".join(pick.choices(SIGNS, k=pick.randint(0, 40))) for _ in range(4000)]
    texts += ["", "a" * 3000, " " * 2000, "-" * 2001 + "'s", "<|endoftext|>"]
    # Two words that every polynomial hash modulo 2 ** 64 takes for one.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts += [word, word.translate({97: 98, 98: 97}), word]
    splitter, merges, known, found = build_splitter(), bpe.Merges(ranks), {}, []
    for data, offsets in byte_blocks(pa.array(texts), 10_000):
        ids, counts = bpe.encode_block(data, offsets, splitter, merges, known)
        found += [x.tolist() for x in np.split(ids, counts.cumsum()[:-1])]
    assert found == [public.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("function", [bpe.round_trip, token_counts.section_counter])
def test_token_functions_need_no_package_on_workers(spark, ranks, function, tmp_path):
    """Sent by value, a function works where the package can't be imported."""
    cloudpickle.register_pickle_by_value(privlake)
    try:
        (tmp_path / "function").write_bytes(cloudpickle.dumps(function(ranks).func))
    finally:
        cloudpickle.unregister_pickle_by_value(privlake)
    inputs = "pa.array(['two words'])" if function is bpe.round_trip else "(pa.array(['two words']), pa.array([[3, 6]]))"
    code = f"import pickle, pyarrow as pa\nprint(next(pickle.load(open('function', 'rb'))(iter([{inputs}]))).to_pylist())"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "[{" in done.stdout, done.stderr


def test_decoding_gives_the_bytes_back(spark, ranks):
    texts = [None, "", "don't é 漢字\n\n  x", "a" * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = bpe.decode_tokens(bpe.encode_texts(documents, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in decoded] == [(t or "").encode() for t in texts]


def test_tokens_count_for_the_section_of_their_first_character(spark, ranks):
    documents = spark.createDataFrame([(0, "one two\n\n\nthree é", [9, 1, 4]), (1, None, None), (2, "word", [0, 2, 2])],
                                      "doc_id long, text string, parts array<int>")
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = token_counts.count_tokens(documents, ranks, documents["parts"]).orderBy("doc_id").collect()
    for row in rows:
        expected, at, edges = [0] * len(row.parts or []), 0, np.cumsum([0, *(row.parts or [])])
        ids = public.encode_ordinary(row.text or "")
        for start in public.decode_with_offsets(ids)[1]:
            section = int(np.searchsorted(edges, start, "right")) - 1
            if section < len(expected):
                expected[section] += 1
        assert (row.counts.n_tokens, row.counts.by_section) == (len(ids), expected)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    base = [" ".join(pick.choices("abcdefghijklmnop", k=60)) for _ in range(8)]
    texts = [None, "", "A b", "a B", *base, *base[:3]]
    for text in base[:5]:
        words = text.split()
        texts += [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(0, 60, 4)]
    documents = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = {i * 7 % 101: _fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.first_of_each_group(documents)
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and kept.columns == documents.columns
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in ("first", "second", "third"))
    rows = [(1, a), (1, a), (2, b), (2, a), (None, a), (None, c), (None, c)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.first_of_each_group(documents).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, a), (2, b), (None, c)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id high", "id - 1 low").unionAll(spark.range(1).selectExpr("99L high", "99L low"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 60)}


def test_neighbours_find_what_all_pairs_find(spark):
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(40, 8)), 15, axis=0) + 0.1 * draw.normal(size=(600, 8))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (None, [1.0] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    hits = 0
    for query in range(0, 600, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:20]
        own = [r for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], [score[r.vec_id] for r in own], rtol=1e-12)
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(found) == 600 and hits >= 0.9 * 600


def test_queries_go_on_until_enough_rows_are_met():
    """Partition 0 is certain for the query but holds too few rows."""
    router = neighbours.Router(np.array([[50.0, 1.0, 2.0, 0.0]]), np.zeros(4), 0.9)
    probes = router.probes(np.ones((1, 1)), np.array([9, 30, 5, 100]), 21)
    assert probes[0].tolist() == [0, 2, 1]
    assert router.probes(np.ones((1, 1)), np.array([9, 1, 5, 2]), 21)[0].tolist() == [0, 2, 1, 3]


def test_every_query_gets_all_the_neighbours_it_asks_for(spark):
    """Most vectors are copies of one, so that other partitions hold few rows."""
    draw = np.random.default_rng(2)
    vectors = np.vstack([np.repeat(10 * draw.normal(size=(1, 6)), 600, axis=0), 10 * draw.normal(size=(200, 6))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, "vec_id % 10 = 0").groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 80
    assert neighbours.nearest(rows.where("vec_id < 15"), "vec_id % 10 = 0").count() == 2 * 14


def test_packing_places_every_word_once_without_conflicts(spark):
    pick = random.Random(7)
    rows = [(i, pick.choice("aaab"), pick.randint(0, 250), i // 3) for i in range(300)] + [(300, None, 950, None), (301, "a", None, 1)]
    items = spark.createDataFrame(rows, "doc_id long, source string, size long, cluster long")
    packed = packing.pack(items, capacity=300, shard_rows=100).collect()
    by_id = {r[0]: r for r in rows}
    bins, words = {}, {}
    for r in packed:
        bins.setdefault(r.bin_id, []).append(r)
        words.setdefault(r.doc_id, []).append((r.first, r.size))
    for parts in bins.values():
        parts.sort(key=lambda r: r.position)
        assert [r.position for r in parts] == [sum(x.size for x in parts[:i]) for i in range(len(parts))]
        assert sum(r.size for r in parts) <= 300
        for column in (1, 3):
            values = [by_id[r.doc_id][column] for r in parts if by_id[r.doc_id][column] is not None]
            assert len(values) == len(set(values))
    assert {i: sum(s for _, s in w) for i, w in words.items()} == {r[0]: r[2] for r in rows if r[2]}
    assert packing.pack(items.limit(0)).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(f"else{i}" for i in range(400))]
    rows = [(i, None, text) for i, text in enumerate(texts)] + [(None, None, texts[0])]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = packing.packed_documents(spark, str(tmp_path)).collect()
    bins = {r.doc_id: r.bin_id for r in packed}
    assert len(packed) == 4 and len({bins[0], bins[1], bins[None]}) == 3


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], ["a", "b", "a", "c"], [None] * 4, 10) == [0, 1, 1, 0]


def test_sequences_hold_no_more_tokens_than_they_should(spark, ranks):
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(8)
    texts = ["".join(pick.choices(SIGNS + ["word ", "漢字"], k=pick.randint(0, 400))) for _ in range(150)] + [None, "", "a b " * 2000]
    documents = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    rows = packing.pack_documents(documents, ranks, capacity=500).collect()
    bins, tokens = Counter(), Counter()
    for r in rows:
        bins[r.bin_id] += r.size
        tokens[r.doc_id] += r.size
    assert max(bins.values()) <= 500 and sum(bins.values()) > 0.9 * 500 * (len(bins) - 1)
    assert tokens == Counter({i: len(public.encode_ordinary(t or "")) for i, t in enumerate(texts)})
