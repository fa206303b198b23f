"""Exact de-duplication through content-defined chunk recipes.

A text is cut where its own bytes say so, which turns it into a short ordered list
of chunk identifiers, its recipe. Two texts are equal exactly when their recipes
are. Only identifiers and digests are shuffled; a document's text is read once, in
the task that scans it, and never moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import single_spaced, small_batches, stored, text_view

# A cut follows a byte when the hash of the 32 bytes that end there has its top
# CUT_BITS bits clear, so chunks are about 4 KB long.
CUT_BITS = 12
HASHED_BYTES = 32
# Hits closer to the previous hit than this are no cuts; it keeps runs of one
# repeated character from falling into one-byte chunks.
LEAST_GAP = 64

RECIPE_SCHEMA = "row long, id long, text_sha256 string, keys array<long>, digests array<binary>"


def _byte_weights() -> np.ndarray:
    mixed = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


BYTE_WEIGHTS = _byte_weights()


def cut_points(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chunk ends over all rows, each row's end included; a function of each row alone."""
    rolling = BYTE_WEIGHTS[raw]
    span = 1
    while span < HASHED_BYTES:  # doubles the number of bytes each hash covers
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
        span *= 2
    hits = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    row = np.searchsorted(offsets, hits, side="left") - 1
    inside = hits - offsets[row] >= HASHED_BYTES
    hits, row = hits[inside], row[inside]
    apart = np.ones(len(hits), bool)
    apart[1:] = (np.diff(hits) >= LEAST_GAP) | (np.diff(row) > 0)
    return np.union1d(hits[apart], offsets[1:])


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        raw, offsets = single_spaced(*text_view(batch.column("text")))
        ends = cut_points(raw, offsets)
        data = raw.tobytes()
        firsts = np.searchsorted(ends, offsets, side="right")
        shas, keys, digests = [], [], []
        for i in range(batch.num_rows):
            start, stop = int(offsets[i]), int(offsets[i + 1])
            own_keys, own_digests = [], []
            at = start
            for end in ends[firsts[i] : firsts[i + 1]].tolist() if stop > start else ():
                chunk = data[at:end]
                own_keys.append(xxhash.xxh64_intdigest(chunk) - (1 << 63))
                own_digests.append(hashlib.sha256(chunk).digest())
                at = end
            shas.append(hashlib.sha256(data[start:stop]).hexdigest())
            keys.append(own_keys)
            digests.append(own_digests)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("id"),
                pa.array(shas, pa.string()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(digests, pa.list_(pa.binary())),
            ],
            names=["row", "id", "text_sha256", "keys", "digests"],
        )


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its SHA-256 and the keys and digests of its chunks, in order."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
    )
    return rows.mapInArrow(_recipes, RECIPE_SCHEMA)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose texts are equal but for the amount and kind of white space.

    Returns one row per input row: ``<id_col>``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    * The 64-bit chunk key is verified against the chunk's SHA-256. Keys that stand
      for several contents get a variant number each, so an identifier, (key,
      variant), names one content only.
    * A null text counts as empty; all empty texts form one group.
    * The smallest id stays; of repeated rows with that id one stays. A null id
      stays only when its group has no other.
    * Other columns are ignored, whatever their names. No rows give no rows.
    """
    recipes = stored(chunk_recipes(docs, id_col, text_col), "recipes")
    chunks = recipes.select(
        "row", F.posexplode(F.arrays_zip("keys", "digests")).alias("at", "chunk")
    ).select("row", "at", "chunk.keys", "chunk.digests")
    contents = chunks.select("keys", "digests").distinct()
    variant = F.row_number().over(Window.partitionBy("keys").orderBy("digests"))
    clashes = contents.withColumn("variant", variant).where("variant > 1")
    marked = (
        chunks.join(clashes, ["keys", "digests"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "variant"))).alias("variants"))
    )
    listed = recipes.drop("digests").join(marked, "row", "left")
    texts = listed.groupBy("keys", "variants").agg(
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    same = [F.col("d.keys") == F.col("t.keys"), F.col("d.variants").eqNullSafe(F.col("t.variants"))]
    return (
        listed.alias("d")
        .join(texts.alias("t"), same)
        .select(
            F.col("d.id").alias(id_col),
            F.col("t.first.id").alias("keep_id"),
            "t.group_size",
            (F.col("d.row") == F.col("t.first.row")).alias("kept"),
            "d.text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Ids must be unique; rows with a null id are kept only as the sole holder of a text.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_keep"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_keep"]), "left_semi")


def exact_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
