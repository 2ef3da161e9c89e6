"""Token counts of a text's sections from one encoding of the whole text.

Encoding sections apart would change their tokens, because a token may cross an
edge.  So each document is encoded once, its tokens' character spans are joined
to the sections' spans, and a token that crosses an edge counts for the section
that holds its first character.

Defined results: a null or empty text has no tokens; an empty section has none;
characters after the last section count for the document only; null section
lengths mean no sections."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.bpe import Merges, encode_block, read_ranks, token_sizes
from privlake.llm.pretokens import build_splitter
from privlake.llm.texts import byte_blocks
from privlake.session import read_table


def line_lengths(text: str = "text") -> Column:
    """Lines as sections: characters of each, its line break included."""
    return F.transform(F.split(text, "\n"), lambda line: F.length(line) + 1)


def join_sections(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval join of sorted token spans with sections that begin at
    ``edges``: each token's section, and whether it reaches into another."""
    section = np.searchsorted(edges, starts, "right") - 1
    return section, np.searchsorted(edges, ends - 1, "right") - 1 != section


def section_counter(ranks: dict[bytes, int]):
    """A function of a text and the lengths of its consecutive sections:
    ``n_tokens``, ``n_crossing`` and ``by_section``."""
    splitter, merges, sizes = build_splitter(), Merges(ranks), token_sizes(ranks)

    @arrow_udf("struct<n_tokens: bigint, n_crossing: bigint, by_section: array<bigint>>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[int, ...]] = {}
        for texts, lengths in batches:
            n_tokens, n_crossing, by_section = [], [], []
            first = 0
            for data, offsets in byte_blocks(texts):
                n = len(offsets) - 1
                ids, counts = encode_block(data, offsets, splitter, merges, known)
                leads = np.flatnonzero((data & 0xC0) != 0x80)
                token_ends = sizes[ids].cumsum()
                token_starts = token_ends - sizes[ids]
                starts = np.searchsorted(leads, token_starts, "right") - 1
                ends = np.searchsorted(leads, token_ends - 1, "right")
                text_starts = np.searchsorted(leads, offsets)
                parts = [np.array(x.as_py() or [], np.int64) for x in lengths[first:first + n]]
                # Each text has one section more than given: what lies after the last.
                edges = np.concatenate([a + np.append(0, p.cumsum()) for a, p in zip(text_starts, parts)])
                kept = np.cumsum([len(p) + 1 for p in parts])
                last = np.repeat(text_starts[1:], np.diff(np.append(0, kept)))
                section, crossing = join_sections(starts, ends, np.minimum(edges, last))
                found = np.bincount(section, minlength=len(edges))
                by_section += [x[:-1] for x in np.split(found, kept[:-1])]
                owner = np.repeat(np.arange(n), counts)
                n_crossing.append(np.bincount(owner[crossing], minlength=n))
                n_tokens.append(counts)
                first += n
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (n_tokens, n_crossing)]
                + [pa.array(by_section, pa.list_(pa.int64()))], ["n_tokens", "n_crossing", "by_section"])

    return count


def count_tokens(documents: DataFrame, ranks: dict[bytes, int], lengths: Column, counts: str = "counts") -> DataFrame:
    """The documents with token counts of the sections that ``lengths`` gives."""
    return documents.withColumn(counts, section_counter(ranks)("text", lengths))


def document_line_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    ranks = read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return (count_tokens(documents, ranks, line_lengths())
            .select("doc_id", "counts.n_tokens", "counts.n_crossing", F.col("counts.by_section").alias("line_tokens")))
