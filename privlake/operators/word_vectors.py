"""Skip-gram word vectors, trained in parallel and equal in every run.

Texts are dealt over groups by a hash of their words, and the copies of a text
in turn, so that groups are of like size and do not depend on how a table is
partitioned.  Each group trains in a task of its own,
from start vectors that all groups share, and the groups' vectors are averaged
by word, again in tasks.  Averages are sums of whole numbers, which come out the
same in any order.  No task sees all rows, and the driver holds no more than a slice of the
vectors at a time."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.session import checkpointed

#: Vector entries are multiples of this fraction, so that their sums are exact.
UNIT = 2.0 ** -20

#: Words whose vectors are sent to the tasks at once.
SLICE_WORDS = 150_000

#: Consecutive words that are learned from together.
_BATCH = 512

#: Random words that all pairs of a batch are contrasted with.
_NOISE = 64


@dataclass(frozen=True)
class SkipGramSettings:
    """``negatives`` counts the words that each pair is contrasted with;
    ``least_groups`` and ``group_tokens`` set how many groups there are."""

    vector_size: int = 250
    min_count: int = 5
    window: int = 5
    seed: int = 11
    epochs: int = 2
    step: float = 0.05
    negatives: int = 5
    least_groups: int = 8
    group_tokens: int = 2_000_000


def start_vectors(words: list[str], size: int, seed: int) -> np.ndarray:
    """Small vectors that depend on the word alone."""
    vectors = np.empty((len(words), size), np.float32)
    for first in range(0, len(words), 4096):
        keys = np.array([crc32(w.encode(), seed) for w in words[first:first + 4096]], np.uint64)
        x = (keys[:, None] << np.uint64(20)) + np.arange(1, size + 1, dtype=np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        vectors[first:first + 4096] = ((x >> np.uint64(40)).astype(np.float32) / 2 ** 24 - 0.5) / size
    return vectors


def _learn(table: np.ndarray, slopes: np.ndarray, at: np.ndarray, old: np.ndarray, rows: np.ndarray, step: float) -> None:
    """Move different vectors (``old``) along their slopes, each by a step that
    shrinks with the slopes it has seen (``slopes``)."""
    seen = slopes[at] + np.einsum("ij,ij->i", rows, rows) / rows.shape[1]
    slopes[at] = seen
    rows *= (step / np.sqrt(seen + 1e-8))[:, None]
    rows += old
    table[at] = rows


def train_skip_gram(words: np.ndarray, texts: np.ndarray, start: np.ndarray, settings: SkipGramSettings) -> np.ndarray:
    """Vectors of the words (numbers from 0) of consecutive texts, learned by
    telling real neighbours from words drawn at random.

    Neighbours count by nearness, from 1 for the next word down to 1 / window.
    The pairs of a batch are counted in a table of its different words, so that
    a few matrix products learn from all of them and no vector is read twice.
    One draw of random words serves a whole batch."""
    draw = np.random.default_rng(settings.seed)
    vectors, context = start.copy(), np.zeros_like(start)
    weight = np.bincount(words, minlength=len(start)) ** 0.75
    weight = weight.cumsum() / weight.sum()
    slopes = np.zeros((2, len(start)), np.float32)
    window = settings.window
    left = np.repeat(np.arange(_BATCH), window)
    right = left + np.tile(np.arange(1, window + 1), _BATCH)
    nearness = np.tile(np.arange(window, 0, -1) / window, _BATCH)
    # What follows the last text belongs to none and has no neighbours.
    end = 0, -len(words) % _BATCH + window
    words, texts = np.pad(words, end), np.pad(texts, end, constant_values=-1)
    for _ in range(settings.epochs):
        for at in range(0, len(words) - window, _BATCH):
            noise = np.searchsorted(weight, draw.random(_NOISE)).clip(max=len(start) - 1)
            own, places = np.unique(words[at:at + _BATCH + window], return_inverse=True)
            # Random words are only ever contrasted with, so they need no row of their own.
            others, columns = np.unique(np.concatenate([own, noise]), return_inverse=True)
            owner = texts[at:at + _BATCH + window]
            near = np.flatnonzero((owner[left] == owner[right]) & (owner[left] >= 0))
            one, two = places[left[near]], places[right[near]]
            cells = np.concatenate([one * len(others) + columns[two], two * len(others) + columns[one]])
            pairs = np.bincount(cells, np.tile(nearness[near], 2), len(own) * len(others))
            pairs = pairs.astype(np.float32).reshape(len(own), -1)
            drawn = np.bincount(columns[-_NOISE:], minlength=len(others)).astype(np.float32) * np.float32(settings.negatives / _NOISE)
            x, y = vectors[own], context[others]
            odds = x @ y.T
            np.exp(np.negative(odds.clip(-30, 30, out=odds), out=odds), out=odds)
            odds += 1
            pull = pairs.sum(axis=1)[:, None] * drawn
            pull += pairs
            pull /= odds
            np.subtract(pairs, pull, out=pull)
            _learn(vectors, slopes[0], own, x, pull @ y, settings.step)
            _learn(context, slopes[1], others, y, pull.T @ x, settings.step)
    return vectors


def _vector_table(words: pa.Array, counts: np.ndarray, units: np.ndarray) -> pa.Table:
    edges = pa.array(np.arange(len(words) + 1) * units.shape[1], pa.int32())
    return pa.table({"word": words, "n": pa.array(counts, pa.int64()),
                     "vector": pa.ListArray.from_arrays(edges, pa.array(units.ravel(), pa.int32()))})


def _group_trainer(settings: SkipGramSettings):
    """A function of one group's texts: its words, how often each occurs, and
    their vectors in units."""

    def train(rows: pa.Table) -> pa.Table:
        tokens = rows.sort_by("order")["tokens"].combine_chunks()
        found = pc.drop_null(tokens.flatten()).dictionary_encode()
        numbers = found.indices.to_numpy().astype(np.int64)
        texts = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy())
        start = start_vectors(found.dictionary.to_pylist(), settings.vector_size, settings.seed)
        vectors = train_skip_gram(numbers, texts, start, settings)
        vectors *= np.float32(1 / UNIT)
        return _vector_table(found.dictionary, np.bincount(numbers, minlength=len(start)),
                             np.rint(vectors, out=vectors).astype(np.int32))

    return train


def _add_runs(total: np.ndarray, to: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the total it belongs to; rows of one total stand together."""
    edges = np.flatnonzero(np.diff(to, prepend=-1, append=-1)).tolist()
    for first, end in zip(edges, edges[1:]):
        total[to[first]] += rows[first:end].sum(axis=0, dtype=np.int64)


def _group_averager(settings: SkipGramSettings):
    """A function of some words' vectors from all groups: each word that is
    frequent enough, with its mean vector over all its occurrences."""

    def average(rows: pa.Table) -> pa.Table:
        found = rows["word"].combine_chunks().dictionary_encode()
        numbers, n = found.indices.to_numpy(), rows["n"].to_numpy()
        units = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, settings.vector_size)
        counts, total = np.zeros(len(found.dictionary), np.int64), np.zeros((len(found.dictionary), settings.vector_size), np.int64)
        np.add.at(counts, numbers, n)
        order = np.argsort(numbers, kind="stable")
        for first in range(0, len(order), 1 << 13):
            part = order[first:first + (1 << 13)]
            _add_runs(total, numbers[part], units[part] * n[part, None])
        kept = np.flatnonzero(counts >= settings.min_count)
        return _vector_table(found.dictionary.take(pa.array(kept)), counts[kept],
                             np.rint(total[kept] / counts[kept, None]).astype(np.int32)).drop_columns("n")

    return average


@dataclass(frozen=True)
class WordVectors:
    """A table of ``word`` and ``vector`` (whole numbers, in units)."""

    table: DataFrame
    size: int

    def mean_vectors(self, rows: DataFrame, tokens: str = "tokens", out: str = "vector") -> DataFrame:
        """The rows with the sum of their known words' vectors, divided by the
        number of all their words.  Every slice of the vectors takes one pass."""
        slices = max(1, -(-self.table.count() // SLICE_WORDS))
        sums = F.lit(None).cast("array<long>")
        for number in range(slices):
            part = self.table.where(F.pmod(F.xxhash64("word"), F.lit(slices)) == number).toArrow()
            if number == slices - 1:
                return rows.withColumn(out, array_to_vector(_vector_adder(part, self.size, True)(tokens, sums)))
            rows = checkpointed(rows.withColumn(out, _vector_adder(part, self.size, False)(tokens, sums)))
            sums = F.col(out)


def _vector_adder(part: pa.Table, size: int, last: bool):
    """A function of tokens and sums so far that adds the vectors of ``part``;
    the ``last`` one gives means over all tokens."""
    words = part["word"].combine_chunks()
    vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.int32)

    @arrow_udf("array<double>" if last else "array<long>")
    def add(tokens: pa.Array, sums: pa.Array) -> pa.Array:
        total = np.zeros((len(tokens), size), np.int64)
        known = np.flatnonzero(sums.is_valid().to_numpy(zero_copy_only=False))
        if len(known):
            total[known] = sums.drop_null().flatten().to_numpy().reshape(-1, size)
        at = pc.fill_null(pc.index_in(tokens.flatten(), words), -1).to_numpy()
        row = pc.list_parent_indices(tokens).to_numpy()[at >= 0]
        at = at[at >= 0]
        for first in range(0, len(at), 1 << 12):
            _add_runs(total, row[first:first + (1 << 12)], vectors[at[first:first + (1 << 12)]])
        if last:
            count = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy().clip(min=1)
            total = total * UNIT / count[:, None]
        edges = pa.array(np.arange(len(tokens) + 1) * size, pa.int32())
        return pa.ListArray.from_arrays(edges, pa.array(total.ravel()))

    return add


def _dealt(rows: DataFrame, tokens: str, groups: int) -> DataFrame:
    """``group``, ``order`` in it and ``tokens`` of every text that has words; a
    partition for each group."""
    texts = (rows.where(F.size(tokens) > 0).groupBy(F.col(tokens).alias("tokens")).agg(F.count(F.lit(1)).alias("n"))
             .select("tokens", F.xxhash64("tokens").alias("order"), F.explode(F.sequence(F.lit(1), "n")).alias("copy")))
    group = F.pmod(F.pmod("order", F.lit(groups)) + F.col("copy"), F.lit(groups)).cast("int")
    return texts.select(group.alias("group"), "order", "tokens").repartitionById(groups, "group")


def fit_word_vectors(rows: DataFrame, tokens: str = "tokens", settings: SkipGramSettings = SkipGramSettings()) -> WordVectors:
    """Vectors of the words that occur ``min_count`` times or more."""
    total = rows.agg(F.sum(F.size(tokens))).first()[0] or 0
    groups = max(settings.least_groups, -(-total // settings.group_tokens))
    trained = _dealt(rows, tokens, groups).groupBy("group").applyInArrow(
        _group_trainer(settings), "word string, n long, vector array<int>")
    means = (trained.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)))
             .applyInArrow(_group_averager(settings), "word string, vector array<int>"))
    return WordVectors(checkpointed(means), settings.vector_size)
