"""Scores and rules on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from privlake.llm import language, personal_data, quality_classifier, quality_rules, toxicity
from privlake.llm.boosting import fit_trees

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, measures string"
FILLERS = ("old", "new", "long", "short", "thick", "thin", "rare")
ODD = [None, "", "   \n\t", "a", "12 34", "Ünïcode 　 text", "same same same same same same same", "x" * 60_000,
       "one two three four five six one two three four five\nline\nline\n\n line", "$$$ *** &&& " * 40]


@pytest.fixture(scope="module")
def corpus(spark):
    """Good and poor, toxic and plain documents in two languages, odd ones, a
    repeated row, and a column named like a result."""
    english = "the river runs past a quiet town where people read {} books and talk about weather"
    german = "der fluss fliesst an einer ruhigen stadt vorbei wo leute {} lesen und ueber das wetter reden"
    rows, labels = [], []
    for i in range(240):
        text = (german if i % 2 else english).format(" ".join([*FILLERS[:i % 7], str(i)]))
        poor, toxic = i % 5 == 0, i % 3 == 0
        text = " ".join(w + "$$$" for w in text.split()) if poor else text
        text += " you dreadful fool" if toxic else ""
        rows.append((i, text, "de" if i % 2 else "en", "s", len(text), "own"))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(1000 + i, text, None, None, None, None) for i, text in enumerate(ODD)] + [(None, "no id", "en", "s", 5, None)]
    return (spark.createDataFrame(rows + rows[:1], DOCUMENTS).repartition(3).cache(),
            spark.createDataFrame(labels + [(5000, None, None)], "doc_id long, quality int, toxic int"))


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = fit_trees(rows[:1500], labels[:1500])
    assert ((trees.probability(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.97
    assert np.ptp(fit_trees(rows, np.ones(2000)).probability(rows)) == 0


def test_quality_classifier(corpus):
    documents, labels = corpus
    scored = quality_classifier.score_quality(documents, quality_classifier.fit_quality(documents, labels))
    assert scored.columns == [*documents.columns, "score"] and scored.count() == documents.count()
    wrong = scored.join(labels, "doc_id").where("(score >= 0.3) != (quality = 1)").count()
    assert wrong <= 5
    empty = quality_classifier.score_quality(documents.limit(0), quality_classifier.fit_quality(documents, labels.limit(0)))
    assert empty.count() == 0


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_measures_equal_a_plain_count(corpus):
    documents, _ = corpus
    measured = quality_rules.measure(documents.drop("measures")).collect()
    for r in measured:
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == _measures(r.text or ""), r.doc_id


def test_rules_reject_poor_documents_only(corpus):
    documents, labels = corpus
    rules = quality_rules.fit_rules(documents, labels)
    assert rules
    kept = {r.doc_id for r in quality_rules.keep_good(documents, rules).select("doc_id").collect()}
    assert {i for i in range(240) if i % 5} == {i for i in kept if i is not None and i < 240}
    assert quality_rules.fit_rules(documents, labels.limit(0)) == []
    assert quality_rules.keep_good(documents.limit(0), rules).columns == documents.columns


def test_disguised_words_are_restored(corpus):
    documents, labels = corpus
    model = toxicity.fit_toxicity(documents, labels)
    for disguised in ("f00l", "f.o.o.l", "dr3adful", "dreadfuuul"):
        assert model.spelling.restore(disguised).replace(" ", "") in ("fool", "dreadful"), disguised
    score = {r.doc_id: r.score for r in documents.select("doc_id", toxicity.toxicity_score(model)("text").alias("score")).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(240))
    assert all(0 <= x <= 1 for x in score.values()) and score[1000] == score[1001] < 0.5
    found = toxicity.Evidence(model.evidence, model.spelling)
    assert found.of_text("what a f o o l he is")[0] > 1
    assert found.of_text("yoou")[0] > 1 and found.of_text("what a f o o l.")[0] > 1


def test_language(corpus):
    documents, _ = corpus
    trees = language.fit_languages(documents)
    assert trees.languages == ["de", "en"]
    names, chances = language.identify(pa.array(["wo leute lesen", "people read", None, "", "12 !", "é"]), trees)
    assert names[:5] == ["de", "en", "und", "und", "und"] and names[5] != "und"
    assert all(0 <= c <= 1 for c in chances)
    # A context's code lengths leave no more than one in chance over all bytes.
    grams = (ord("t") << 24 | ord("h") << 16 | ord("e") << 8) + np.arange(256, dtype=np.uint32)
    assert (np.exp2(-trees.bits(grams).astype(float)).sum(axis=0) <= 1.001).all()
    assert language.identify(pa.array(["text"]), language.fit_languages(documents.limit(0)))[0] == ["und"]


def test_statistics_cover_all_texts_and_stay_bounded(corpus):
    documents, _ = corpus
    words = Counter(w for r in documents.collect() for w in (r.text or "").lower().split())
    spelling = toxicity.fit_spelling(documents)
    assert spelling.trigrams["  q"] == sum(n for w, n in words.items() if w.strip("$") == "quiet")
    assert 0 < len(toxicity.fit_spelling(documents, rarest=50).trigrams) <= 50
    assert 0 < len(language.fit_languages(documents, rarest=50).costs[3]) - 1 <= 2 * 50


def test_personal_data(corpus, spark):
    texts = ["mail x.y@ab-c.example.org, ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (377) 555-0271 now", None, "", "é +49 30 1234567890 x@y", "9" * 50_000, "a@b.c%x@d.e"]
    found = [personal_data.exact_spans(t or "") for t in texts]
    assert found == [[(5, 25, 0), (30, 40, 1)], [(5, 24, 2)], [(5, 22, 3)], [], [], [(2, 19, 3)], [],
                     [(0, 5, 0), (5, 11, 0)]]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts * 40)], "doc_id long, text string, n_chars long")
    selector = personal_data.fit_selector(documents)
    clean = [tuple(r) for r in personal_data.redact_documents(documents, selector).orderBy("doc_id").limit(4).collect()]
    assert clean[2][1:] == ("call <phone> now", 16) and clean[3][1:] == (None, None)
    assert "<email>" in clean[0][1] and "<ip>" in clean[0][1] and "4111 1111" not in clean[1][1]
    assert personal_data.fit_selector(documents.limit(0)).added("call 030 1234567", []) == []


#: The exact formats as plain patterns, with what a match must also fulfil.
PLAIN = {
    0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    2: (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(re.sub("[ -]", "", m))),
    3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}


def test_exact_formats_equal_plain_patterns():
    pick = random.Random(11)
    pieces = [*"0123456789.-+@ (a%é", "4111 1111 1111 1111", "10.0.0.", "255", "256", "+49 30 ", "x@y.z", "00000000"]
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 14)))
        expected = [(m.start(), m.end(), kind) for kind, (pattern, fits) in PLAIN.items()
                    for m in re.finditer(pattern, text) if fits(m[0])]
        assert personal_data.exact_spans(text) == sorted(expected, key=lambda x: (x[0], x[2])), text


def test_written_out_addresses_are_found(spark):
    """Made-up addresses among ordinary words; the trees see only exact ones."""
    pick = random.Random(3)
    words = "we looked at one dot and then left home by noon with red paint for them".split()
    texts = [f"{' '.join(pick.choices(words, k=30))} {pick.choice(words)}.{i}@mail{i % 9}.example.com {' '.join(pick.choices(words, k=9))} "
             f"{pick.randint(1, 255)}.{pick.randint(0, 255)}.0.{i % 256} {' '.join(pick.choices(words, k=30))}" for i in range(400)]
    selector = personal_data.fit_selector(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    find = lambda text: [text[a:b] for a, b, _ in selector.added(text, personal_data.exact_spans(text))]
    for address in ("jane (AT) example (DOT) com", "jane at example dot com", "jane [at] mail.example.com", "10.0.0[.]7"):
        assert find(f"please ask {address} about it") == [address], address
    for text in ("we looked at one dot and then left", "at noon by the dot", "we met at example.com", "part 300[.]1[.]2[.]3",
                 "a" * 100_000 + " at " + "b" * 100_000, " " * 100_000 + "at" + " dot" * 20_000):
        assert find(text) == []
