"""SimHash near-duplicate groups, linked through BK-trees.

Each text gets a 64-bit fingerprint of its word shingles.  Equal fingerprints
are collapsed first, so thousands of copies cost one row.  Two fingerprints
that differ in at most ``radius`` bits agree on whole blocks of bits; rows that
agree on such blocks meet in a shard, where a BK-tree finds the neighbours.
Shards are tasks' sorted runs: nothing is gathered on the driver.

Defined results: a text without words (null and empty ones too) has fingerprint
zero and is linked like any other; fewer words than a shingle make one shingle
of all words; rows without an id get a null component; an empty table gives an
empty result."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.components import connected_components
from privlake.session import new_work_dir, read_table

#: Words in a shingle, and the bits in which linked fingerprints may differ.
SHINGLE, RADIUS = 3, 3

#: Equal parts of a fingerprint; linked ones agree on all but ``radius`` parts.
BLOCKS = 5

SEED = 42

#: Shingles whose bits are counted at once.
_AT_ONCE = 1 << 15


def text_fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = starts[shingle:] if len(words) >= shingle else starts[-1:]
    digest = xxhash.xxh64_digest
    hashed = b"".join([digest(joined[a:b - 1], SEED) for a, b in zip(starts, last)])
    bits = np.zeros(64, np.int64)
    octets = np.frombuffer(hashed, np.uint8).reshape(-1, 8)
    for first in range(0, len(octets), _AT_ONCE):
        bits += np.unpackbits(octets[first:first + _AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > len(octets)).tobytes())


def fingerprint(shingle: int = SHINGLE):
    """A function of a text column: its fingerprint as a long with these bits."""

    @arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                 for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of_text


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their
    distance to it, so a search follows only edges within the radius."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        at, new = 0, len(self.values) - 1
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Places of the stored values within the radius."""
        waiting = [0] if self.values else []
        while waiting:
            at = waiting.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            if children:
                waiting += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what lies within the radius in one shard: one for each
    value that is not the first of its group, however dense the group is."""
    tree, group = BKTree(), list(range(len(values)))

    def first(at: int) -> int:
        while group[at] != at:
            group[at] = group[group[at]]
            at = group[at]
        return at

    for new, value in enumerate(values):
        for at in tree.near(value, radius):
            a, b = first(at), first(new)
            group[max(a, b)] = min(a, b)
        tree.add(value)
    return ((at, first(at)) for at in range(len(values)) if first(at) != at)


def _shard_keys(bits: Column, radius: int, blocks: int) -> Column:
    """One key for each choice of blocks that two near fingerprints may share."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(n), *chosen)
                     for n, chosen in enumerate(combinations(parts, blocks - radius))))


def near_links(fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``high``, ``low`` between ids of distinct fingerprints that join
    all those within ``radius`` bits.  ``fingerprints``: ``id``, ``fingerprint``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; a shard may go on in the next batch."""
        left = None
        for batch in _and_end(batches):
            rows = left if batch is None else np.column_stack([c.to_numpy() for c in batch.columns])
            if batch is not None and left is not None:
                rows = np.concatenate([left, rows])
            if rows is None or not len(rows):
                continue
            edges = np.flatnonzero(np.diff(rows[:, 0])) + 1
            if batch is not None:
                whole = edges[-1] if len(edges) else 0
                left, rows, edges = rows[whole:], rows[:whole], edges[:-1]
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(rows)]])
            found = []
            for a, b in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends))):
                ids = rows[a:b, 1].tolist()
                values = rows[a:b, 2].view(np.uint64).tolist()
                found += [(ids[x], ids[y]) for x, y in shard_links(values, radius)]
            if found:
                high, low = zip(*found)
                yield pa.record_batch([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    return (fingerprints
            .select(F.explode(_shard_keys(F.col("fingerprint"), radius, blocks)).alias("shard"), "id", "fingerprint")
            .repartition("shard").sortWithinPartitions("shard", "id")
            .mapInArrow(search, "high long, low long"))


def _and_end(batches: Iterator) -> Iterator:
    """The batches and then None."""
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                    blocks: int = BLOCKS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest id reachable over links) of every document."""
    spark = documents.sparkSession
    work = new_work_dir(spark, "simhash") + "/fingerprints"
    documents.select("doc_id", fingerprint(shingle)("text").alias("fingerprint")).write.parquet(work)
    prints = spark.read.parquet(work)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    groups = connected_components(near_links(distinct, radius, blocks))
    component = (distinct.join(groups, distinct["id"] == groups["node"], "left")
                 .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(component, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def fingerprint_groups(fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Every distinct ``fingerprint`` and its ``near_group``: the smallest
    fingerprint reachable over links.  Needs no ids."""
    distinct = fingerprints.select("fingerprint").distinct().withColumn("id", F.col("fingerprint"))
    groups = connected_components(near_links(distinct, radius, blocks))
    return (distinct.join(groups, distinct["id"] == groups["node"], "left")
            .select("fingerprint", F.coalesce("component", "id").alias("near_group")))


def first_of_each_group(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near duplicates: each group keeps one row, that
    with its smallest id.  Rows get keys of their own, since ids may be repeated
    or null; a row without an id is kept only where its group has no id."""
    spark = documents.sparkSession
    work = new_work_dir(spark, "simhash") + "/rows"
    (documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key"),
                      fingerprint(shingle)("text").alias("fingerprint")).write.parquet(work))
    rows = spark.read.parquet(work)
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "key")
    firsts = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (firsts.join(fingerprint_groups(firsts, radius), "fingerprint")
            .groupBy("near_group").agg(F.min("first").alias("first")).select("first.key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
