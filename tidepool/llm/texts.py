"""Helpers shared by the text operators: byte views of Arrow columns, work tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidepool import session

# The six ASCII white-space bytes: space, tab, line feed, vertical tab, form feed,
# carriage return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))

# Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows back to back, and the n + 1 row offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    size = int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, size) if size else np.empty(0, np.uint8)
    return raw[offsets[0] :], offsets - offsets[0]


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text, one longer row at the least."""
    for batch in batches:
        _, offsets = text_view(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def lowered(raw: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    return raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)


def single_spaced(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace every run of white space within a row by one space."""
    space = IS_SPACE[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    starts = offsets[:-1]
    keep[starts[starts < len(raw)]] = True
    moved = np.concatenate(([0], np.cumsum(keep)))[offsets]
    out = np.where(space, np.uint8(32), raw)[keep]
    return out, moved


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The copy cuts the lineage, survives lost executors and lets several later
    steps read only the columns they need. Shuffle files that led to it are deleted.
    ``compression`` names a Parquet codec; the session's own is the default.
    """
    spark = df.sparkSession
    path = session.scratch_path(spark, purpose)
    with session.scoped_conf(spark, DROP_SHUFFLES):
        df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables of :func:`stored` once no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(table.inputFiles()[0]).getParent()
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
