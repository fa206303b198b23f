"""Remove passages that occur more than once, to the byte.

Every string of ``LENGTH`` bytes that also starts anywhere else is removed. Sorting the
suffixes of a whole corpus would shuffle each byte many times over, so only suffixes at
anchors are sorted: places chosen by their own bytes such that every string of that
length holds one. Equal strings hold the same anchor at the same place.

1. Anchors are counted; only those that occur twice can lie in a repeat.
2. Around each of these the text is cut out, and equal surroundings become one.
3. Suffixes and reversed prefixes at equal anchors are sorted (multikey sort, then
   blind tries); two strings are equal when they lie in one run of both orders.
   An anchor with too many surroundings for one task has its strings counted by digest.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.blind_trie import sorted_rows
from tidepool.llm.texts import discard, small_batches, stored, text_view

LENGTH = 200
GRAM = 32  # bytes that are hashed at each place
BEFORE = LENGTH - GRAM  # an anchor's string starts this much earlier at most
NONE = np.uint64(2**64 - 1)

# Surroundings a task remembers before it starts afresh; it bounds memory, not results.
REMEMBERED = 500_000
# Surroundings of one anchor that a task may sort; more are counted over all tasks.
CROWD = 50_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest of ``width`` values from each place on; shorter by ``width`` - 1."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the least of any ``BEFORE`` + 1 in a row."""
    window = BEFORE + 1
    if len(raw) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashed = raw.astype(np.uint64) + np.uint64(1)
    span, base = 1, 0x9E3779B97F4A7C15
    while span < GRAM:
        hashed = hashed[:-span] * np.uint64(base) + hashed[span:]
        span, base = span * 2, base * base % 2**64
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(29)
    for end in offsets[1:-1].tolist():  # grams that reach into the next row
        hashed[max(0, end - GRAM + 1) : end] = NONE
    least = _sliding(hashed, window, np.minimum)
    padded = np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)])
    at = np.flatnonzero((_sliding(padded, window, np.maximum) == hashed) & (hashed != NONE))
    return at, hashed[at]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, size=4 << 20):
        raw, offsets = text_view(batch.column("text"))
        at, key = anchors(raw, offsets)
        row = np.searchsorted(offsets, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(row)), pa.array(at - offsets[row]), pa.array(key.view(np.int64))],
            names=["row", "at", "key"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that any string over an anchor can hold, zero-filled to one length.

    Equal surroundings leave a task with their bytes twice, which shows that they
    repeat; further ones carry only the digest.
    """
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for row, text, found in zip(*(batch.column(c) for c in ("row", "text", "found")), strict=True):
            if not found.is_valid:
                continue
            data = text.as_buffer().to_pybytes()
            out = []
            for place in found.as_py():
                at = place["at"]
                before, after = data[max(0, at - BEFORE) : at], data[at : at + LENGTH]
                whole = before.rjust(BEFORE, b"\0") + after.ljust(LENGTH, b"\0")
                digest = hashlib.blake2b(whole + bytes([len(before), len(after)]), digest_size=16).digest()
                seen[digest] += 1
                shown = whole if seen[digest] <= 2 else None
                out.append((row.as_py(), at, place["key"], digest, len(before), len(after), shown))
            if len(seen) > REMEMBERED:
                seen.clear()
            for i in range(0, len(out), 20_000):
                columns = zip(*out[i : i + 20_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, AROUND.types, strict=True)], schema=AROUND
                )


AROUND = pa.schema(
    [
        ("row", pa.int64()),
        ("at", pa.int64()),
        ("key", pa.int64()),
        ("digest", pa.binary()),
        ("before", pa.int32()),
        ("after", pa.int32()),
        ("bytes", pa.binary()),
    ]
)


def repeated_reach(
    key: np.ndarray, around: np.ndarray, before: np.ndarray, after: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated strings over each anchor reach to its left and right; 0 if none is.

    A string that starts ``left`` bytes before two equal anchors is the same when the
    anchors' suffixes share ``LENGTH`` - left bytes and their prefixes share ``left``.
    """
    size = len(key)
    to_left, to_right = np.zeros(size, np.int64), np.zeros(size, np.int64)
    suffixes, shared_after = sorted_rows(key, around[:, BEFORE:])
    prefixes, shared_before = sorted_rows(key, around[:, :BEFORE][:, ::-1])
    run_after, run_before = np.empty(size, np.int64), np.empty(size, np.int64)
    for left in range(BEFORE + 1):
        run_after[suffixes] = np.cumsum(shared_after < LENGTH - left)
        run_before[prefixes] = np.cumsum(shared_before < left)
        inside = np.flatnonzero((before >= left) & (after >= LENGTH - left))
        together = np.bincount(run_after[inside], times[inside], size + 1)[run_after[inside]] > 1
        inside = inside[together]
        _, which = np.unique(run_after[inside] * (size + 1) + run_before[inside], return_inverse=True)
        hit = inside[np.bincount(which, times[inside])[which] > 1] if len(inside) else inside
        to_left[hit] = left
        to_right[hit] = np.maximum(to_right[hit], LENGTH - left)
    return to_left, to_right


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    del parts
    around = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    key, before, after, times = (table.column(c).to_numpy() for c in ("key", "before", "after", "times"))
    left, right = repeated_reach(key, around.reshape(-1, BEFORE + LENGTH), before, after, times)
    hit = np.flatnonzero(right)
    yield pa.RecordBatch.from_arrays(
        [table.column("digest").chunk(0).take(pa.array(hit)), pa.array(left[hit]), pa.array(right[hit])],
        names=["digest", "left", "right"],
    )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every string of ``LENGTH`` bytes over an anchor.

    It covers the anchor's place too: a string that holds two anchors is met at both,
    which must not count as a repeat.
    """
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            strings, lefts, rows = [], [], []
            spans = zip(*(part.column(c).to_pylist() for c in ("bytes", "before", "after")), strict=True)
            for i, (whole, before, after) in enumerate(spans):
                for left in range(max(0, LENGTH - after), before + 1):
                    string = whole[BEFORE - left : BEFORE - left + LENGTH] + bytes([left])
                    strings.append(hashlib.blake2b(string, digest_size=16).digest())
                    lefts.append(left)
                    rows.append(i)
            own = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings, pa.binary()), pa.array(lefts, pa.int64()), *(part.column(c).take(own) for c in ("digest", "times"))],
                names=["string", "left", "digest", "times"],
            )


def distinct_surroundings(shown: DataFrame) -> DataFrame:
    return shown.groupBy("key", "digest", "before", "after", "bytes").agg(F.count("*").alias("times"))


def crowded_reach(distinct: DataFrame) -> DataFrame:
    """(digest, left, right) as ``repeated_reach`` finds them, with no anchor's rows in one task."""
    strings = distinct.select("digest", "before", "after", "bytes", "times").mapInArrow(
        _strings, "string binary, left long, digest binary, times long"
    )
    repeated = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    repeated = stored(repeated, "strings")  # lets Spark split the join at a frequent string
    return (
        strings.join(repeated, "string")
        .groupBy("digest")
        .agg(F.max("left").alias("left"), F.max(LENGTH - F.col("left")).alias("right"))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = text.as_buffer().to_pybytes()
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(e for span in merged for e in span), len(data)]
            kept = b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(kept), len(merged), kept))
        columns = zip(*out, strict=True) if out else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``<id_col>``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the UTF-8 bytes that no repeated string of ``LENGTH`` bytes covers;
    ``n_spans`` counts the removed runs. Strings never cross documents, may overlap, may
    repeat within one document, and are judged on the input. Cuts can split a character.

    * Null counts as empty. Texts shorter than ``LENGTH`` bytes stay whole.
    * Repeated rows are texts of their own, so both lose what they share.
    * Other columns are ignored. No rows give no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "id", "text"
    )
    # Another scan may split or order the rows differently and so number them anew.
    rows = stored(rows, "texts", "zstd")
    found = stored(rows.mapInArrow(_find_anchors, "row long, at long, key long"), "anchors", "zstd")
    twice = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    twice = stored(twice, "keys")  # a table of its own lets Spark split the join at a frequent key
    places = (
        found.join(twice, "key").groupBy("row").agg(F.collect_list(F.struct("at", "key")).alias("found"))
    )
    schema = "row long, at long, key long, digest binary, before int, after int, bytes binary"
    around = rows.join(places, "row").select("row", "text", "found").mapInArrow(_surroundings, schema)
    around = stored(around, "surroundings", "zstd")
    discard(found, twice)
    shown = around.where("bytes IS NOT NULL")
    crowds = shown.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("key")
    crowds = stored(crowds, "crowds")
    crowded = not crowds.isEmpty()
    few = distinct_surroundings(shown.join(crowds, "key", "left_anti") if crowded else shown)
    reach = few.repartition("key").mapInArrow(_solve, "digest binary, left long, right long")
    reaches = [stored(reach, "reach")]
    if crowded:
        many = distinct_surroundings(shown.join(crowds, "key", "left_semi"))
        reaches.append(stored(crowded_reach(many), "crowded-reach"))
    spans = (
        around.select("row", "at", "digest")
        .join(functools.reduce(DataFrame.union, reaches), "digest")
        .groupBy("row")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))).alias("spans"))
    )
    spans = stored(spans, "spans")
    discard(around, crowds, *reaches)
    kept = rows.join(spans, "row", "left").select("id", "text", "spans")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return kept.select(F.col("id").cast("long").alias("id"), "text", "spans").mapInArrow(_remove, schema).withColumnRenamed("id", id_col)


def remove_repeats_job(spark, tables_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table; texts come as digests."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("*", F.sha2("kept", 256).alias("kept_sha256")).drop("kept")
