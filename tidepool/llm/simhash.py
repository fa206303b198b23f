"""Near-duplicates by SimHash: fingerprints within a few differing bits are linked.

Links are found by a self-join of a binary trie over the fingerprints. Pairs of
nodes are visited together from the top; each pair carries the bits in which its
two paths differ, and is dropped when they exceed the limit. To spread the trie
over tasks, fingerprints first meet in groups that agree on certain blocks of bits:
with at most three differing bits, two of them always agree on one block in four,
and within the rest again on one block in four.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import component_roots
from tidepool.llm.texts import lowered, single_spaced, small_batches, stored, text_view

SEED = 42
BITS = 64
# Node pairs that a task visits at once; more wait their turn.
FRONTIER = 1 << 20


def shingle_hashes(data: bytes, width: int) -> list[int]:
    """XXH64 of each run of ``width`` words of a single-spaced text; of all words if fewer."""
    data = data.strip(b" ")
    if not data:
        return []
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(data)]
    digest = xxhash.xxh64_intdigest
    if len(starts) < width:
        return [digest(data, SEED)]
    return [digest(data[s:e], SEED) for s, e in zip(starts, ends[width - 1 :], strict=False)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per row, the bits set in over half of its hashes; rows without hashes give zero."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(sizes) - sizes)[full]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        over = counts * 2 > sizes[full, None]
        out[full] = np.packbits(over, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(
    docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, fingerprint as a signed 64-bit number) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=2 << 20):
            raw, offsets = text_view(batch.column("text"))
            raw, offsets = single_spaced(lowered(raw), offsets)
            data, at = raw.tobytes(), offsets.tolist()
            hashed = [shingle_hashes(data[s:e], shingle) for s, e in zip(at, at[1:], strict=False)]
            sizes = np.fromiter(map(len, hashed), np.int64, len(hashed))
            flat = np.fromiter((h for own in hashed for h in own), np.uint64, int(sizes.sum()))
            found = majority_bits(flat, sizes).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _layouts(distance: int) -> list[list[tuple[int, int]]]:
    """Ways to read a fingerprint: bit ranges (low bit, width), those to agree on first.

    Each layout puts one of ``distance + 1`` blocks first, then one of as many blocks
    of the rest, then what remains.
    """
    parts = distance + 1

    def split(bits: list[int]) -> list[list[int]]:
        return [bits[len(bits) * i // parts : len(bits) * (i + 1) // parts] for i in range(parts)]

    found = []
    for block in split(list(range(BITS))):
        rest = [b for b in range(BITS) if b not in block]
        for inner in split(rest):
            found.append((block + inner, [b for b in rest if b not in inner]))
    return found


def _gather(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The named bits of each value, packed into the low end in the given order."""
    out, at, i = np.zeros(len(values), np.uint64), 0, 0
    while i < len(bits):
        width = 1
        while i + width < len(bits) and bits[i + width] == bits[i] + width:
            width += 1
        mask = np.uint64((1 << width) - 1)
        out |= (values >> np.uint64(bits[i]) & mask) << np.uint64(at)
        at, i = at + width, i + width
    return out


def trie_links(group: np.ndarray, rest: np.ndarray, bits: int, distance: int) -> np.ndarray:
    """Join a binary trie with itself; returns, per row, the first row of its linked set.

    Rows are sorted by (group, rest) and unique; ``group`` names the trie, ``rest`` is
    the path of ``bits`` bits. A node is a range of rows. Links are merged as they are
    found, so a dense group costs no memory for its pairs.
    """
    root = np.arange(len(rest))
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(group)]
    keep = ends - starts > 1
    # A pair of nodes: first range, second range, differing bits so far.
    same = np.stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)])[:, keep]
    waiting = [(bits, same)] if same.size else []
    ones: dict[int, np.ndarray] = {}
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        if level == 0:
            _merge(root, pairs[0], pairs[2])
            continue
        level -= 1
        if level not in ones:
            ones[level] = np.r_[0, np.cumsum(rest >> np.uint64(level) & np.uint64(1), dtype=np.int64)]
        a, a_end, b, b_end, differ = pairs
        a_mid = a_end - (ones[level][a_end] - ones[level][a])
        b_mid = b_end - (ones[level][b_end] - ones[level][b])
        apart = a != b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, apart],
            ],
            axis=1,
        )
        sizes = children[1] - children[0], children[3] - children[2]
        alone = (children[0] == children[2]) & (sizes[0] == 1)
        children = children[:, (sizes[0] > 0) & (sizes[1] > 0) & ~alone & (children[4] <= distance)]
        if children.size:
            waiting.append((level, children))
    return _flat(root)


def _flat(root: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := root[root], root):
        root[:] = up
    return root


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        ra, rb = _flat(root)[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits."""
    layouts = _layouts(distance)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for i, (block, _) in enumerate(layouts):
                keys = _gather(values, block).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), i, np.int32)), pa.array(keys), batch.column("fingerprint")],
                    names=["layout", "key", "fingerprint"],
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*((b["layout"], b["key"], b["fingerprint"]) for b in batches), strict=True))
        if not columns:
            return
        layout, key, value = (np.concatenate([c.to_numpy(zero_copy_only=False) for c in own]) for own in columns)
        for i in np.unique(layout).tolist():
            of = layout == i
            keys, values = key[of], value[of]
            rest_bits = layouts[i][1]
            rest = _gather(values.view(np.uint64), rest_bits)
            order = np.lexsort((rest, keys))
            keys, values, rest = keys[order], values[order], rest[order]
            root = trie_links(keys, rest, len(rest_bits), distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"]
            )

    spread_out = prints.select("fingerprint").mapInArrow(spread, "layout int, key long, fingerprint long")
    return spread_out.repartition("layout", "key").mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``<id_col>``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Words are what stands between white space, A to Z in lower case. A fingerprint bit
    is set when it is set in over half of the hashes of all ``shingle``-word runs,
    repeats included. Documents whose fingerprints differ in at most ``distance`` bits
    are linked; ``component_id`` is the smallest id reachable over such links.

    * Null and empty texts have fingerprint zero and are linked like any other.
    * Equal fingerprints are joined as one, whatever their number.
    * Repeated rows and null ids are returned each; a null id never names a component
      unless it has no other. Other columns are ignored. No rows give no rows.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = component_roots(near_links(distinct, distance))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["u"], "left").select(
        "fingerprint", "id", F.coalesce("v", "fingerprint").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    named = placed.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group, all columns kept.

    Ids must be unique and not null.
    """
    groups = near_duplicates(docs, shingle, distance, id_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select("component_id")
    return docs.join(kept, docs[id_col] == kept["component_id"], "left_semi")


def near_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
