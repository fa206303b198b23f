"""Event files as gzip bytes: their lines, or the finding that a file is damaged."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 10_000
BLOCK = 1 << 20


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """All ``<root>/YYYYMMDD/*.json.gz`` files: ``generation`` (when written), ``object_name`` and ``body``.

    Spark leaves out files of zero bytes.
    """
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*.json.gz")
    return files.select(
        F.unix_micros("modificationTime").alias("generation"), F.col("path").alias("object_name"), F.col("content").alias("body")
    )


def is_whole(body: bytes) -> bool:
    """True when all gzip members decompress and match their checksums."""
    try:
        with gzip.open(io.BytesIO(body)) as file:
            while file.read(BLOCK):
                pass
    except (EOFError, OSError, zlib.error):
        return False
    return bool(body)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["generation", "object_name", "damaged", "line"]

    def rows(generation: int, name: str, damaged: bool, lines: list[str | None]) -> pa.RecordBatch:
        n = len(lines)
        columns = [pa.array([generation] * n, pa.int64()), pa.array([name] * n), pa.array([damaged] * n), pa.array(lines, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        for generation, name, body in zip(*(batch.column(c) for c in ("generation", "object_name", "body")), strict=True):
            key, data = (generation.as_py(), name.as_py()), body.as_py()
            whole = is_whole(data)
            yield rows(*key, not whole, [None])
            if not whole:
                continue
            with gzip.open(io.BytesIO(data)) as file:
                while lines := [line.decode("utf-8", "replace").rstrip("\n") for line in file.readlines(BLOCK)]:
                    for i in range(0, len(lines), LINES_PER_BATCH):
                        yield rows(*key, False, lines[i : i + LINES_PER_BATCH])


def event_file_lines(files: DataFrame) -> DataFrame:
    """The lines of whole files: ``generation``, ``object_name``, ``dt_folder``, ``damaged``, ``line``.

    Each file first gives one row with a NULL line, so files without lines stay
    visible; of a damaged file this is the only row. A file is checked to its end before
    its first line leaves, and is decompressed in blocks.
    """
    lines = files.select("generation", "object_name", "body").mapInArrow(
        _lines, "generation long, object_name string, damaged boolean, line string"
    )
    folder = F.regexp_extract("object_name", r"/(\d{8})/[^/]*$", 1)
    return lines.select("generation", "object_name", folder.alias("dt_folder"), "damaged", "line")
