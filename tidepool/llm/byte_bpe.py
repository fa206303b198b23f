"""Byte-level BPE: texts to token ids by merge rank, and back to bytes.

Merges are scheduled by a queue with one bucket of positions per
rank. A bitmap over the ranks, with a smaller bitmap above it, finds the lowest rank
that waits in two find-first-set steps, so a pre-token of a million bytes costs a few
steps per merge instead of a scan of all pairs.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import small_batches
from tidepool.llm.token_counts import model_bytes

# How texts fall into pre-tokens: English contractions, then letters, digits or other
# signs with one space before them, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokens a worker remembers before it starts afresh; it bounds memory, not results.
REMEMBERED = 500_000

# The queue's bitmap of ranks is kept in groups of 256 bits.
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1

PARTING = b"\xff"  # stands between pre-tokens that are merged together


class RankQueue:
    """Positions waiting per rank, found by a bitmap of the ranks that have any."""

    def __init__(self, rank_at: list[int | None]):
        """Queue every position that has a rank."""
        self.buckets: defaultdict[int, list[int]] = defaultdict(list)
        self.groups: defaultdict[int, int] = defaultdict(int)  # a bit per waiting rank
        self.top = 0  # a bit per group that has waiting ranks
        buckets = self.buckets
        for at, rank in enumerate(rank_at):
            if rank is not None:
                buckets[rank].append(at)
        for rank in buckets:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        group = rank >> GROUP_BITS
        self.groups[group] |= 1 << (rank & GROUP_MASK)
        self.top |= 1 << group

    def push(self, rank: int, position: int) -> None:
        if rank not in self.buckets:
            self._mark(rank)
        heappush(self.buckets[rank], position)

    def lowest(self) -> tuple[int, list[int]]:
        """The lowest rank that waits and its positions, a heap."""
        group = (self.top & -self.top).bit_length() - 1
        ranks = self.groups[group]
        rank = (group << GROUP_BITS) + (ranks & -ranks).bit_length() - 1
        return rank, self.buckets[rank]

    def drop(self, rank: int) -> None:
        """Forget a rank whose positions are used up."""
        del self.buckets[rank]
        group = rank >> GROUP_BITS
        self.groups[group] ^= 1 << (rank & GROUP_MASK)
        if not self.groups[group]:
            self.top ^= 1 << group


class BytePairCodec(dict):
    """Packed ids (little-endian unsigned 32-bit) per pre-token, found on first use."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ranks = [ranks.get(bytes([byte])) for byte in range(256)]
        # UTF-8 never holds the byte that parts pre-tokens, so no text needs a token with it.
        self.ranks = {token: rank for token, rank in ranks.items() if PARTING not in token}
        self.pair_ranks = {tuple(token): rank for token, rank in self.ranks.items() if len(token) == 2}

    def learn(self, pre_tokens: set[str]) -> None:
        """Find the ids of those pre-tokens that are not known yet."""
        if len(self) > REMEMBERED:
            self.clear()
        merged = []
        for word in pre_tokens:
            if word not in self:
                rank = self.ranks.get(word.encode())
                if rank is None:
                    merged.append(word)
                else:
                    self[word] = struct.pack("<I", rank)
        pieces = [word.encode() for word in merged]
        ids, start = self.merge(PARTING.join(pieces)), 0
        for word, piece in zip(merged, pieces, strict=True):
            own = [i for i in ids[start : start + len(piece)] if i is not None]
            self[word] = struct.pack(f"<{len(own)}I", *own)
            start += len(piece) + 1

    def merge(self, data: bytes) -> list[int | None]:
        """The id of the token that starts at each byte; None where none starts.

        The lowest-ranked pair is merged first, the leftmost of equal ones, until none
        is left. Pre-tokens parted by ``PARTING`` never merge, so one queue serves many.
        """
        n, rank_of = len(data), self.ranks.get
        ids = [*map(self.byte_ranks.__getitem__, data)]
        # A linked list of parts: a part starts at its position and ends where the next starts.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # The rank of the pair that starts at each part; other entries of the queue are stale.
        rank_at = [*map(self.pair_ranks.get, zip(data, data[1:], strict=False)), None]
        queue = RankQueue(rank_at)
        while queue.top:
            rank, waiting = queue.lowest()
            lower = False
            while waiting and not lower:
                at = heappop(waiting)
                if rank_at[at] != rank:
                    continue
                ids[at] = rank
                gone, left = after[at], before[at]
                after[at] = end = after[gone]
                ids[gone] = rank_at[gone] = rank_at[at] = None
                if end < n:
                    before[end] = at
                    rank_at[at] = new = rank_of(data[at : after[end]])
                    if new is not None:
                        queue.push(new, at)
                        lower = new < rank
                if left >= 0:
                    rank_at[left] = new = rank_of(data[left:end])
                    if new is not None:
                        queue.push(new, left)
                        lower = lower or new < rank
            if not waiting:
                queue.drop(rank)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [SPLIT.findall(text) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> bytes:
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def encode_texts(
    docs: DataFrame,
    rank_file: bytes,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``<id_col>``, ``ids`` and, with ``decode``, ``decoded``.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit integers.
    ``decoded`` holds the bytes that those ids stand for, which are the text's own.
    ``rank_file`` is the content of a file of base64 tokens and ranks. Strings that
    look like special tokens are ordinary text. A null text counts as empty and has
    no ids. Repeated rows are encoded each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in small_batches(batches, size=1 << 20):
            packed = codec.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            columns = [batch.column("id"), pa.array(packed, pa.binary())]
            if decode:
                columns.append(pa.array(map(codec.decode, packed), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decoded"][: len(columns)])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_ids(rows: DataFrame, rank_file: bytes, ids_col: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the packed ids stand for; null stays null."""

    @F.pandas_udf("binary")
    def decoded(ids):
        codec = _codec(rank_file)
        return ids.map(lambda packed: None if packed is None else codec.decode(packed))

    return rows.withColumn("decoded", decoded(ids_col))


def encoded_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: its number of tokens and the digests of its ids and of their decoding."""
    return encode_texts(docs, rank_file, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_digests_job(spark, tables_dir: str, rank_name: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoded_digests(docs, model_bytes(rank_name))
