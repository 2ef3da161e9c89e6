"""The Merkle manifest, whitening and web archives against plain versions."""

from __future__ import annotations

import gzip
import random
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from privlake.llm import manifest, warc, whitening
from privlake.llm.joins import join_groups
from privlake.session import new_work_dir


def _hash(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str | None]:
    found = []
    for level in levels[:-1]:
        found.append(level[at ^ 1] if at ^ 1 < len(level) else None)
        at >>= 1
    return found


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13])
def test_appended_nodes_have_the_siblings_of_the_finished_tree(size):
    digests = [_hash(str(i)) for i in range(size)]
    siblings, top = manifest.append_nodes(digests, (size - 1).bit_length())
    levels = _levels(digests)
    assert top == levels[-1][0]
    assert [row.tolist() for row in siblings] == [_siblings(levels, i) for i in range(size)]


def test_manifest_equals_one_built_in_memory(spark):
    """Blocks of four nodes, so that a tree takes several passes."""
    pick = random.Random(5)
    rows = [(i, pick.choice([None, "de", "en", "en", "en"]), _hash(str(i))) for i in range(150)]
    rows += [(900, "fr", _hash("x")), (None, "en", _hash("y")), (7, "en", _hash("z")), (7, "en", _hash("z"))]
    found = manifest.manifest(spark.createDataFrame(rows, "id long, lang string, digest string").repartition(3),
                              "lang", "id", levels=2).collect()
    groups = {lang: _levels([d for _, _, d in sorted((r for r in rows if r[1] == lang), key=lambda r: (-1 if r[0] is None else r[0], r[2]))])
              for lang in (None, "de", "en", "fr")}
    top = _levels([levels[-1][0] for levels in groups.values()])
    expected = Counter()
    for number, (lang, levels) in enumerate(groups.items()):
        for at, digest in enumerate(levels[0]):
            expected[lang, digest, levels[-1][0], top[-1][0], tuple(_siblings(levels, at) + _siblings(top, number))] += 1
    assert Counter((r.lang, r.digest, r.subroot, r.root, tuple(s.digest for s in r.witness)) for r in found) == expected


def test_changed_rows_fail_the_manifest(spark):
    digest = manifest.row_digest(F.col("id"), F.col("text"))
    rows = (spark.createDataFrame([(1, "a"), (2, None), (3, "é"), (4, "")], "id long, text string").withColumn("digest", digest)
            .withColumn("received", F.when(F.col("id") == 3, manifest.row_digest(F.col("id"), F.lit("e"))).otherwise(F.col("digest")))
            .withColumn("all", F.lit(1)).withColumn("root", F.lit("a column of the same name")))
    found = {r.id: r for r in manifest.check_rows(rows, "all", "id").collect()}
    assert {i: r.verified for i, r in found.items()} == {1: True, 2: True, 3: False, 4: True}
    assert found[3].digest == _hash("1:3", "2:é") and found[2].digest == _hash("1:2", "-")
    assert not manifest.check_rows(rows.where("id > 9"), "all", "id").collect()


def test_groups_of_every_size_are_joined(spark):
    """One key holds half of all rows, others have a single one."""
    keys = [None] * 3 + ["big"] * 1500 + [str(i) for i in range(1497)]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, row long")
    groups = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    found = join_groups(rows, groups.where("key is null or key != '7'"), "key").collect()
    assert sorted((r.row, r.first) for r in found) == [(i, keys.index(k)) for i, k in enumerate(keys) if k != "7"]


def _whitened(vectors: list[list[float]]):
    """Whole vectors, the distinct ones' number and sums, and the whitened rows."""
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)
    return x, n, sums, (x - sums / n) @ components[:, order] / np.sqrt(variances[order]), variances[order]


def test_whitening_equals_a_plain_covariance(spark):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(300, 5)) * [1, 2, 3, 4, 50]).tolist()
    vectors += vectors[:40] + [[0.0] * 5]
    odd = [(1000, None), (1001, [1.0, None, 2.0, 3.0, 4.0]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5),
           (1004, []), (1005, [1.0]), (1006, [1e300] * 5)]
    rows = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1))
    found = whitening.whitened(rows.repartition(4)).orderBy("vec_id", "component").collect()
    x, n, sums, white, variances = _whitened(vectors)
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(len(vectors)) for c in range(1, 6)]
    own = np.array([r.whitened for r in found]).reshape(-1, 5)
    assert np.allclose(np.abs(own), np.abs(white), atol=1e-8)
    assert np.allclose([r.explained for r in found[:5]], variances / variances.sum())
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert [int(r.deviation) for r in found[::5]] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]


def test_whitening_without_rows_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert not whitening.whitened(spark.createDataFrame([], schema)).collect()
    assert not whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()


def test_bit_counts_give_exact_products_of_large_numbers():
    pick = random.Random(2)
    values = [[pick.getrandbits(50), pick.getrandbits(3), 1] for _ in range(200)]
    bits = np.array([50, 3, 1])
    total = whitening.cross_products(iter([np.array(values[:130]), np.array(values[130:])]), bits)
    for i in range(3):
        for j in range(i, 3):
            assert sum(int(part[i, j]) << (31 * k) for k, part in enumerate(total)) == sum(v[i] * v[j] for v in values)


INNER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nrest"
PAGES = [(1, "http://a.example/x?q=1#f", "hi"), (2, None, None), (3, "http://a.example", "WARC/1.1\r\n"), (4, "x y\r\nz", INNER),
         (5, "u", "hi"), (6, "u", "\r\n\r\n"), (7, "u", "hi"), (8, "u", ""), (9, "u", "é\r\n" * 50_000), (7, "v", "hi"), (None, "u", "hi")]


def test_archives_give_back_every_capture(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    path = new_work_dir(spark, "test") + "/warc"
    warc.write_archives(pages.repartition(3), path)
    rows = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(rows) == len(PAGES) and all(r.complete and len(r.metadata) == 1 and r.request for r in rows)
    ids = [r.metadata[0].fields.get("page-id") for r in rows]
    assert Counter(ids) == Counter(p and str(p) for p, _, _ in PAGES)
    stored = {r.record_id: r for r in rows if r.record_type == "response"}
    texts = {str(p) if p else None: (t or "").encode() for p, _, t in PAGES}
    for page, row in zip(ids, rows):
        whole = stored[row.refers_to or row.record_id]
        assert bytes(whole.payload) == texts[page]
        assert (row.payload_bytes, row.payload_digest) == (len(texts[page]), b32encode(sha1(texts[page]).digest()).decode())
    assert Counter(r.record_type for r in rows) == {"response": 6, "revisit": 5}
    assert {i for i, r in zip(ids, rows) if r.record_type == "response"} == {"3", "4", "6", "7", "8", "9"}


def test_short_payloads_are_always_stored(spark):
    path = new_work_dir(spark, "test") + "/warc"
    warc.write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                              "page_id long, url string, html string"), path, least_revisit=3)
    kinds = warc.read_records(spark, path).where("record_type in ('response', 'revisit')").groupBy("record_type").count()
    assert dict(map(tuple, kinds.collect())) == {"response": 3, "revisit": 1}


def test_captures_whose_response_names_the_request_and_archives_cut_short(spark, tmp_path):
    """Made-up records in the order of another crawler, the last one truncated."""
    def record(kind, name, block, *lines):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *lines, f"Content-Length: {len(block)}"]
        return "WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n" + block + "\r\n\r\n"

    text = (record("warcinfo", "i", "") + record("request", "q", "GET /")
            + record("response", "r", "page", "WARC-Concurrent-To: <q>")
            + record("metadata", "m", "a: 1\r\n", "Content-Type: application/warc-fields", "WARC-Concurrent-To: <r>")
            + record("resource", "s", "cut off")[:-8])
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(text.encode()))
    rows = {r.record_id: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path), "WARC/1.0")).collect()}
    assert set(rows) == {"<r>", "<s>"}
    assert rows["<r>"].request.record_id == "<q>" and rows["<r>"].metadata[0].fields == {"a": "1"}
    assert (rows["<s>"].complete, bytes(rows["<s>"].payload), rows["<s>"].request) == (False, b"cut", None)


def test_refers_to_names_the_stored_page(spark):
    captures = spark.createDataFrame([("a", 5, None), ("b", 1, "a"), ("c", 2, "a"), ("d", 3, "gone")],
                                     "record_id string, page_id long, refers_to string")
    assert {(r.page_id, r.refers_to) for r in warc.resolve_revisits(captures).collect()} == {(5, None), (1, 5), (2, 5), (3, None)}


def test_captures_are_kept_small_until_they_are_archived(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "new_work_dir", lambda spark, name: str(tmp_path / f"{name}-1"))
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>made up</p>")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    files = list((tmp_path / "warc-1" / "captures").glob("part-*"))
    assert files and all(".zstd." in f.name for f in files)
