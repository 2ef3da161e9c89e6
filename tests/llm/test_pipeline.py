"""The document pipeline's stages on small documents made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from privlake.session import read_table

DOCUMENTS = "doc_id long, url string, source string, lang string, text string, n_chars long"
PLAIN = "the river runs past a quiet town where people read {} books and talk about weather number {}"
FILLERS = ("old", "new", "long", "short", "thick", "thin", "rare")
ODD = [None, "", " \n\t ", "one", "many different words " + " ".join(f"w{i}" for i in range(20_000)), "x" * 60_000]

#: Columns named like results or helpers of the stages.
CLASHING = {name: f"'own {name}' as {name}" for name in
            ("label", "score", "measures", "_words", "row", "kept", "number", "rule", "fingerprint", "component_id",
             "node", "size", "cluster", "first", "bin_id", "shard")}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good and poor documents, a copy in other letters, personal data, and odd texts."""
    folder = tmp_path_factory.mktemp("documents")
    rows, labels = [], []
    for i in range(200):
        text = PLAIN.format(" ".join(f"{x}{i}" for x in FILLERS), i * i)
        if i % 5 == 0:
            text = " ".join(word + "$$$" for word in text.split())
        rows.append((i, None, "hot" if i % 3 else None, "en", text, len(text)))
        labels.append((i, int(i % 5 != 0), 0))
    rows += [(500, None, "s", "en", rows[1][4].upper(), 1), (501, None, "s", None, rows[2][4] + " write to a.b@c.example", 1)]
    rows += [(600 + i, None, None, None, text, None) for i, text in enumerate(ODD)] + [(None, None, None, None, rows[3][4], None)]
    spark.createDataFrame(rows + rows[4:5], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_clean_documents(spark, root, tmp_path):
    documents = read_table(spark, root, "documents")
    docs = documents.selectExpr("*", *CLASHING.values())
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == columns, name
            assert docs.where("label != 'own label' or measures != 'own measures'").isEmpty()
        if name == "personal data":
            assert "a.b@c.example" not in docs.where("doc_id = 501").first().text
    good = {i for i in range(200) if i % 5}
    assert good <= ids["quality classifier"] and good <= ids["quality rules"]
    assert not {i for i in range(200) if i % 5 == 0} & ids["quality rules"]
    assert {600, 601, 602, 603} & ids["quality rules"] == set()
    assert 1 in ids["near duplicates"] and 500 not in ids["near duplicates"]
    assert ids["packing"] == ids["personal data"] == ids["near duplicates"]


def test_stages_take_no_documents(spark, root):
    nothing = read_table(spark, root, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, root).count() == 0, name
