"""Byte-level BPE encoding and decoding by public rank files.

Piece boundaries come from array scans (see ``pretokens``); pieces feed a merge
cache, so that a frequent piece is merged once.  Each text keeps its ids and
where each token ends in its bytes, which places tokens when decoding.

Defined results: a null or empty text has no tokens and decodes to no bytes;
special tokens are ordinary text; decoding gives back a text's exact bytes."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.lookup import KeyTable
from privlake.llm.pretokens import Splitter, build_splitter
from privlake.llm.texts import byte_blocks, distinct_spans
from privlake.session import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces whose ids a task remembers before it starts afresh.
CACHED_PIECES = 150_000

#: Text that is encoded at once, about, in bytes.
ENCODED_BYTES = 1 << 19

#: Bytes from which a piece is merged by itself.
LONG_PIECE = 48

_NO_RANK = np.iinfo(np.int64).max


def read_ranks(folder: str, name: str = RANKS_FILE) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids."""
    with open(os.path.join(folder, name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Token pairs that join into a token, and the ids of pieces merged so far."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.octets = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        joined = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = KeyTable(np.array(list(joined), np.uint64))
        self.rank = np.append(np.array(list(joined.values()), np.int64), _NO_RANK)

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of many pieces: each round joins, in every piece, the pair of
        lowest rank, leftmost first, until no piece has a pair with a rank."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.octets[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            pairs = (ids[:-1] << 32) | ids[1:]
            rank = np.append(self.rank[self.pairs.find(pairs)], _NO_RANK)
            rank[:-1][owner[:-1] != owner[1:]] = _NO_RANK
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.append(firsts, len(ids))))
            over = lowest == _NO_RANK
            done.append((owner[over], ids[over]))
            at = np.flatnonzero((rank == lowest) & ~over)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            ids[at] = rank[at]
            keep = ~over
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        edges = np.append(0, np.bincount(owner, minlength=len(pieces)).cumsum()).tolist()
        ids = ids[order].tolist()
        return [tuple(ids[a:b]) for a, b in zip(edges, edges[1:])]

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for one long piece, with a heap of pairs.  ``ends[i]`` is
        where the part that begins at i ends, ``begins[i]`` where the part
        before it begins."""
        ranks, n = self.ranks, len(piece)
        ends, begins = list(range(1, n + 1)), list(range(-1, n))
        alive = bytearray(b"\1") * n
        waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, a, end = heapq.heappop(waiting)
            b = ends[a]
            if not alive[a] or b >= n or ends[b] != end:
                continue
            ends[a], alive[b] = end, 0
            if end < n:
                begins[end] = a
                if (rank := ranks.get(piece[a:ends[end]])) is not None:
                    heapq.heappush(waiting, (rank, a, ends[end]))
            if a and (rank := ranks.get(piece[begins[a]:end])) is not None:
                heapq.heappush(waiting, (rank, begins[a], end))
        return tuple(ranks[piece[i:ends[i]]] for i in range(n) if alive[i])

    def learn(self, pieces: list[bytes], known: dict[bytes, tuple[int, ...]]) -> None:
        """Add the ids of pieces that aren't known yet."""
        new = [piece for piece in pieces if piece not in known]
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = pieces
        short = []
        for piece in new:
            if (rank := self.ranks.get(piece)) is not None:
                known[piece] = (rank,)
            elif len(piece) > LONG_PIECE:
                known[piece] = self.merge_long(piece)
            else:
                short.append(piece)
        if short:
            known.update(zip(short, self.merge_all(short)))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Rows of ``counts`` consecutive values."""
    edges = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=edges[1:])
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(values, pa.int32()))


def encode_block(data: np.ndarray, offsets: np.ndarray, splitter: Splitter, merges: Merges,
                 known: dict[bytes, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block, and how many each text has.  Equal pieces
    of the block are looked up once."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = leads[splitter.piece_starts(points, np.searchsorted(leads, offsets))]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    first, piece = distinct_spans(data, starts, ends)
    distinct = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    merges.learn(distinct, known)
    groups = [known[x] for x in distinct]
    sizes = np.fromiter(map(len, groups), np.int64, len(groups))
    begins = np.append(0, sizes.cumsum())
    flat = np.fromiter(chain.from_iterable(groups), np.int32, int(begins[-1]))
    before = np.append(0, sizes[piece].cumsum())
    ids = flat[np.repeat(begins[piece] - before[:-1], sizes[piece]) + np.arange(before[-1])]
    return ids, np.diff(before[np.searchsorted(starts, offsets)])


def token_sizes(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of each id's token."""
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return sizes


def _encode_blocks(ranks: dict[bytes, int]):
    """A function of a text array that yields its tokens a block at a time, so
    that no more than a block's results wait in memory."""
    splitter, merges, sizes = build_splitter(), Merges(ranks), token_sizes(ranks)

    def encode(texts: pa.Array, known: dict[bytes, tuple[int, ...]]) -> Iterator[pa.StructArray]:
        for data, offsets in byte_blocks(texts, ENCODED_BYTES):
            ids, counts = encode_block(data, offsets, splitter, merges, known)
            ends = sizes[ids].cumsum() - np.repeat(offsets[:-1], counts)
            yield pa.StructArray.from_arrays([_lists(ids, counts), _lists(ends, counts)], ["ids", "ends"])

    return encode


def _decode_block(ranks: dict[bytes, int]):
    """A function of encoded texts: their bytes, each token's copied to where
    it lies in the text."""
    tokens = sorted(ranks, key=ranks.get)
    begins = np.zeros(max(ranks.values()) + 1, np.int64)
    begins[sorted(ranks.values())] = np.cumsum([0, *map(len, tokens)])[:-1]
    body = np.frombuffer(b"".join(tokens), np.uint8)

    def placed(ids: pa.ListScalar, ends: pa.ListScalar) -> bytes:
        if not ids.is_valid or not len(ids.values):
            return b""
        ids, ends = ids.values.to_numpy(), ends.values.to_numpy()
        starts = np.append(0, ends[:-1])
        return body[np.repeat(begins[ids] - starts, ends - starts) + np.arange(ends[-1])].tobytes()

    return lambda encoded: pa.array([placed(*x) for x in zip(encoded.field("ids"), encoded.field("ends"))], pa.binary())


def encoder(ranks: dict[bytes, int]):
    """A function of a text column: ``ids`` and ``ends`` (bytes) of its tokens."""
    encode_blocks = _encode_blocks(ranks)

    @arrow_udf("struct<ids: array<int>, ends: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[int, ...]] = {}
        for texts in batches:
            yield from encode_blocks(texts, known)

    return encode


def token_counter(ranks: dict[bytes, int]):
    """A function of a text column: how many tokens each text has."""
    splitter, merges = build_splitter(), Merges(ranks)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[int, ...]] = {}
        for texts in batches:
            counts = [encode_block(data, offsets, splitter, merges, known)[1] for data, offsets in byte_blocks(texts, ENCODED_BYTES)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count


def decoder(ranks: dict[bytes, int]):
    """A function of the encoder's result: the bytes of the text."""
    decode_block = _decode_block(ranks)

    @arrow_udf("binary")
    def decode(encoded: pa.Array) -> pa.Array:
        return decode_block(encoded)

    return decode


def round_trip(ranks: dict[bytes, int]):
    """A function of a text column: its tokens and, as ``decoded``, the bytes
    that they decode to.  One worker does both, a block at a time."""
    encode_blocks, decode_block = _encode_blocks(ranks), _decode_block(ranks)

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[int, ...]] = {}
        for texts in batches:
            for encoded in encode_blocks(texts, known):
                yield pa.StructArray.from_arrays([encoded.field("ids"), decode_block(encoded)], ["ids", "decoded"])

    return there_and_back


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """The documents with ids and ends of their tokens as a further column."""
    return documents.withColumn(tokens, encoder(ranks)("text"))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens",
                  decoded: str = "decoded") -> DataFrame:
    """The encoded documents with the bytes that their tokens stand for."""
    return encoded.withColumn(decoded, decoder(ranks)(tokens))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and of decoded bytes for every document."""
    ranks = read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokens = read_table(spark, root, "documents").select("doc_id", round_trip(ranks)("text").alias("tokens"))
    return tokens.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
