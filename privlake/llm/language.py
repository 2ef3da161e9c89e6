"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes holds how often
each next byte followed.  A byte not seen in a context costs an escape and is
predicted from the next shorter one, down to a uniform byte.  The statistics
are frozen after training; a text's language is the one that gives it the
shortest exact code.

Defined results: a text that is null or has no letter is ``und`` with score 0;
ties go to the alphabetically first language; without training texts every
document is ``und``; equal texts get equal results."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.labelled import fold
from privlake.llm.lookup import KeyTable
from privlake.llm.texts import byte_blocks, sums_by_row
from privlake.session import checkpointed, read_table

#: A byte with its context is left out of the trees where it makes up less than
#: one in this many bytes of its language.  So no language has more than this.
RAREST = 10_000_000

UNDETERMINED = "und"

_LETTER = np.zeros(256, np.bool_)
_LETTER[list(range(65, 91)) + list(range(97, 123))] = True


def _with_contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte below its three predecessors in one number; a text begins
    after line breaks."""
    padded = np.concatenate([np.full(3, 10, np.uint8), data]).astype(np.uint32)
    grams = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back, mask in ((0, 0x0A0A0A00), (1, 0x0A0A0000), (2, 0x0A000000)):
        at = starts + back
        at = at[at < np.append(starts[1:], len(data))]
        keep = np.uint32(0xFFFFFFFF >> (8 * (3 - back)))
        grams[at] = (grams[at] & keep) | np.uint32(mask)
    return grams


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths in bits, one column for each language.  ``costs[k]`` holds
    what a byte costs after k known bytes, for all (context, byte) pairs seen in
    any language; ``escapes[k]`` what it costs to leave a context."""

    languages: list[str]
    pairs: list[KeyTable]
    costs: list[np.ndarray]
    contexts: list[KeyTable]
    escapes: list[np.ndarray]

    def bits(self, grams: np.ndarray, order: int = 3) -> np.ndarray:
        """Code length of each byte after its context, for each language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        keys = grams if order == 3 else grams & np.uint32((1 << (8 * (order + 1))) - 1)
        found = self.pairs[order].find(keys)
        bits = self.costs[order][found]
        missing = np.flatnonzero(found < 0)
        if len(missing):
            left = self.contexts[order].find(keys[missing] >> np.uint32(8))
            bits[missing] = self.escapes[order][left] + self.bits(grams[missing], order - 1)
        return bits


def build_trees(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Freeze the statistics of (language, context and byte, count) rows."""
    width, parts = len(languages), []
    shorter = None
    for order in range(4):
        keys = grams & np.uint32((1 << (8 * (order + 1))) - 1) if order < 3 else grams
        pairs, pair = np.unique(keys, return_inverse=True)
        seen = np.zeros((len(pairs), width))
        np.add.at(seen, (pair, language), counts)
        contexts, context = np.unique(pairs >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            direct = -np.log2(seen / (total + kinds)[context])
        if shorter is None:
            lower = np.full((len(pairs), width), 8.0)
        else:
            lower = ContextTrees(languages, *shorter).bits(pairs, order - 1)
        costs = np.where(seen > 0, direct, escape[context] + lower)
        parts.append((KeyTable(pairs), np.vstack([costs, np.zeros(width)]).astype(np.float32),
                      KeyTable(contexts), np.vstack([escape, np.zeros(width)]).astype(np.float32)))
        shorter = tuple(list(x) for x in zip(*parts))
    return ContextTrees(languages, *shorter)


def fit_languages(texts: DataFrame, rarest: int = RAREST) -> ContextTrees:
    """Build the trees from all texts with a language.  ``texts``: ``text`` and
    ``lang``.  Bytes are counted where the texts are; the driver gets the counts
    of contexts only, whose number ``rarest`` bounds at any input size."""
    known = texts.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return build_trees([UNDETERMINED], np.zeros(0, int), np.zeros(0, np.uint32), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.uint64)
            first = 0
            for data, offsets in byte_blocks(batch.column("text")):
                owner = np.repeat(language[first:first + len(offsets) - 1], np.diff(offsets))
                first += len(offsets) - 1
                keys, counts = np.unique((owner << np.uint64(32)) | _with_contexts(data, offsets), return_counts=True)
                yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    counted = checkpointed(known.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    language = F.shiftright("pair", 32)
    sizes = {r["language"]: r["n"] for r in counted.groupBy(language.alias("language")).agg(F.sum("n").alias("n")).collect()}
    if sizes:
        size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[language]
        counted = counted.where(F.col("n") * rarest >= size)
    counted = counted.toPandas().sort_values("pair")
    pairs = counted["pair"].to_numpy()
    return build_trees(languages, pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.uint32), counted["n"].to_numpy())


def identify(texts: pa.Array, trees: ContextTrees) -> tuple[list[str], np.ndarray]:
    """The language of each text and its chance, given equal chances before."""
    names, chances, first = [], [], 0
    for data, offsets in byte_blocks(texts):
        n, filled = len(offsets) - 1, np.diff(offsets) > 0
        bits = np.zeros((n, len(trees.languages)))
        if len(data):
            bits[filled] = np.add.reduceat(trees.bits(_with_contexts(data, offsets)), offsets[:-1][filled],
                                           axis=0, dtype=np.float64)
        best = bits.argmin(axis=1)
        chance = 1 / np.exp2(np.clip(bits.min(axis=1)[:, None] - bits, -1000, 0)).sum(axis=1)
        letters = sums_by_row(_LETTER[data], offsets) > 0
        for at in np.flatnonzero(~letters & filled):
            letters[at] = any(c.isalpha() for c in texts[first + int(at)].as_py())
        names += [trees.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        chances.append(np.where(letters, chance, 0.0))
        first += n
    return names, np.concatenate([np.zeros(0), *chances])


def language_of(trees: ContextTrees):
    """A function of a text column: ``lang_pred`` and ``score``."""

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, chances = identify(texts, trees)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances)], ["lang_pred", "score"])

    return predict


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, root, "documents")
    trees = fit_languages(documents.where(fold("doc_id", 4) != 2))
    return (documents.select("doc_id", language_of(trees)("text").alias("found"))
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "found.lang_pred", "found.score"))
