"""Toxicity scores of texts whose disguised words are restored first.

A disguised word is read as the noisy copy of a plain one: signs stand for
letters, letters repeat, separators split the word.  Each character spans a
lattice of readings, and a Viterbi search under a character language model finds
the likeliest plain spelling.  Words of plain letters are kept as they are; where a
letter is repeated, their likeliest plain spelling is judged besides.  Restored words are scored by character sequences that are
commoner in toxic documents, and boosted trees turn a document's strongest words
into a calibrated chance.

Defined results: null and empty texts have no words and get the chance of a
document without toxic evidence; without labels of both classes, all documents
get the labels' smoothed share; equal texts get equal scores."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.boosting import Trees, fit_trees
from privlake.llm.labelled import fold, training_rows
from privlake.llm.texts import plain_texts
from privlake.session import checkpointed, new_work_dir, read_table

#: Labelled documents to learn from, about.
TRAINING_ROWS = 8000

#: A letter sequence is left out of the language model where it makes up less than
#: one in this many sequences.  So the model never holds more than this.
RAREST = 1_000_000

#: Letters that signs may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}

#: Signs that may be put between letters to split a word.
SEPARATORS = " .-_*~'/\\,"

#: What a sign read as a letter, a dropped repetition and a dropped separator cost, in nats.
SIGN_COST, REPEAT_COST, SEPARATOR_COST = 1.0, 2.0, 0.5

#: A sequence counts as evidence from this many times the usual odds, as a logarithm.
EVIDENCE = 1.0

#: Words whose evidence a task remembers before it starts afresh.
CACHED_WORDS = 300_000

_EDGE = ".,;:?\"'()[]{}<>*#%&|!-_~$"
#: Edges that never stand for a letter.
_MARKS = "".join(x for x in _EDGE if x not in LOOKALIKES)
_REPEAT = re.compile(r"(.)\1")


@dataclass(frozen=True)
class Spelling:
    """Character trigram model; a blank stands before and after each word."""

    trigrams: dict[str, int]
    pairs: dict[str, int]
    letters: int

    def cost(self, before: str, letter: str) -> float:
        """Nats for a letter after two characters."""
        return log((self.pairs.get(before, 0) + 0.05 * self.letters) / (self.trigrams.get(before + letter, 0) + 0.05))

    def restore(self, text: str) -> str:
        """The likeliest plain spelling of a disguised word or spaced-out run.
        States are the last two characters written; each keeps its best path."""
        states = {"  ": (0.0, "")}
        previous = ""
        for sign in text:
            readings = [(letter, SIGN_COST) for letter in LOOKALIKES.get(sign, "")]
            if sign.isalpha():
                readings.append((sign, 0.0))
            if sign == previous:
                readings.append(("", REPEAT_COST))
            if sign in SEPARATORS:
                readings += [("", SEPARATOR_COST), (" ", 0.0)]
            following: dict[str, tuple[float, str]] = {}
            for last, (cost, path) in states.items():
                for letter, extra in readings or [(" ", 0.0)]:
                    total, state = cost + extra, last
                    if letter and not (letter == " " and last[1] == " "):
                        total += self.cost(last, letter)
                        state = last[1] + letter
                    if state not in following or total < following[state][0]:
                        following[state] = total, path + letter
            states, previous = following, sign
        return min((cost + self.cost(last, " "), path) for last, (cost, path) in states.items())[1]


def spaced_words(text: str, spelling: Spelling) -> Iterator[str]:
    """Runs of single characters that may be a spaced-out word, restored.
    Punctuation around a character does not end its run."""
    words = [word if len(word) == 1 else word.strip(_EDGE) or word.strip(_MARKS) for word in text.split()]
    singles = [i for i, word in enumerate(words) if len(word) == 1]
    first = 0
    for at in range(1, len(singles) + 1):
        if at == len(singles) or singles[at] != singles[at - 1] + 1:
            if at - first > 2:
                yield from spelling.restore(" ".join(words[singles[first]:singles[at - 1] + 1])).split()
            first = at


def restored(word: str, spelling: Spelling) -> str:
    """A word without signs at its edges, restored if it may be disguised.  A
    repeated letter may belong there, so such a word comes in both spellings."""
    bare = word.strip(_EDGE)
    if bare.isalpha():
        return f"{bare} {spelling.restore(bare)}" if _REPEAT.search(bare) else bare
    opened = word.rstrip(_EDGE)
    if opened[:1] in LOOKALIKES and not opened[:2] == opened[:1] * 2:
        bare = opened
    if not any(map(str.isalpha, bare)):
        return ""
    return spelling.restore(bare)


def sequences(word: str) -> set[str]:
    """The character sequences by which a word is judged."""
    marked = f"^{word}$"
    return {marked[i:i + 5] for i in range(max(1, len(marked) - 4))}


class Evidence(dict):
    """Strongest evidence of a word, found when first asked for."""

    def __init__(self, known: dict[str, float], spelling: Spelling) -> None:
        super().__init__()
        self.known, self.spelling = known, spelling

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = 0.0
        for part in restored(word, self.spelling).split():
            found = max(found, *(self.known.get(x, 0.0) for x in sequences(part)))
        self[word] = found
        return found

    def of_text(self, text: str) -> tuple[float, float, float, float]:
        """The three strongest words and the number of words with evidence."""
        text = text.lower()
        words = set(text.split())
        words.update(spaced_words(text, self.spelling))
        found = sorted(filter(None, map(self.__getitem__, words)), reverse=True)
        return (*(found + [0.0] * 3)[:3], float(len(found)))


@dataclass(frozen=True)
class ToxicityModel:
    spelling: Spelling
    evidence: dict[str, float]
    trees: Trees


def _counted(rows: DataFrame, counter) -> DataFrame:
    """Sum what ``counter`` counts in batches of rows: ``key``, ``toxic``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, toxic = Counter(), Counter()
            for text, label in zip(plain_texts(batch.column("text")), batch.column("label").to_pylist()):
                found = counter(text.lower())
                n.update(found)
                if label:
                    toxic.update(found)
            yield pa.record_batch([pa.array(list(n), pa.string()), pa.array([toxic[x] for x in n], pa.int64()),
                                   pa.array(list(n.values()), pa.int64())], ["key", "toxic", "n"])

    return (rows.select("text", "label").mapInArrow(count, "key string, toxic long, n long")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))


def fit_spelling(documents: DataFrame, rarest: int = RAREST) -> Spelling:
    """Count the letter sequences of the plain words of all documents.  Each
    batch takes its distinct words apart once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = Counter(), Counter()
            for text in plain_texts(batch.column("text")):
                words.update(text.lower().split())
            for word, n in words.items():
                word = word.strip(_EDGE)
                if word.isalpha():
                    marked = f"  {word} "
                    for i in range(len(marked) - 2):
                        found[marked[i:i + 3]] += n
            yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                  ["trigram", "n"])

    counted = checkpointed(documents.select("text").mapInArrow(count, "trigram string, n long")
                           .groupBy("trigram").agg(F.sum("n").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    trigrams = {r["trigram"]: r["n"] for r in counted.where(F.col("n") * rarest >= total).collect()}
    pairs: Counter = Counter()
    for trigram, n in trigrams.items():
        pairs[trigram[:2]] += n
    return Spelling(trigrams, dict(pairs), len({x[2] for x in trigrams}) or 1)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn spellings from all documents, and toxicity from about ``rows`` with
    ``toxic`` labels.  Evidence comes from one half of them and is calibrated on
    the other."""
    spelling = fit_spelling(documents)
    spark = documents.sparkSession
    work = new_work_dir(spark, "toxicity") + "/known"
    training_rows(documents, labels, "toxic", rows).write.parquet(work)
    known = spark.read.parquet(work)
    half = F.crc32(F.concat(F.lit("half"), F.col("doc_id").cast("string"))) % 2 == 0
    total = known.where(half).agg(F.count("*"), F.sum("label")).first()
    share = ((total[1] or 0) + 1) / (total[0] + 2)

    def judged(text: str) -> set[str]:
        words = {restored(word, spelling) for word in set(text.split())} | set(spaced_words(text, spelling))
        return {x for word in words for part in word.split() for x in sequences(part)}

    chance = (F.col("toxic") + 5 * share) / (F.col("n") + 5)
    weight = F.log(chance / (1 - chance)) - log(share / (1 - share))
    evidence = {r["key"]: r["weight"] for r in _counted(known.where(half), judged)
                .where("toxic >= 3").select("key", weight.alias("weight")).where(F.col("weight") > EVIDENCE).collect()}

    @arrow_udf("array<double>")
    def strongest(texts: pa.Array) -> pa.Array:
        found = Evidence(evidence, spelling)
        return pa.array([found.of_text(text) for text in plain_texts(texts)], pa.list_(pa.float64()))

    rest = (known.where(~half).select("doc_id", "label", strongest("text").alias("found")).toPandas()
            .sort_values(["doc_id", "label"]))
    inputs = np.stack(rest["found"]) if len(rest) else np.zeros((0, 4))
    return ToxicityModel(spelling, evidence, fit_trees(inputs, rest["label"].to_numpy(float), n_trees=30, depth=2))


def toxicity_score(model: ToxicityModel):
    """A function of a text column: the chance that the text is toxic."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = Evidence(model.evidence, model.spelling)
        for texts in batches:
            inputs = np.array([found.of_text(text) for text in plain_texts(texts)]).reshape(-1, 4)
            yield pa.array(model.trees.probability(inputs))

    return score


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, read_table(spark, root, "labels"))
    return (documents.select("doc_id", toxicity_score(model)("text").alias("score"))
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
