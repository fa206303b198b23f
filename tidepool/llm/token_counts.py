"""Token counts of whole documents without producing token ids.

A subword model never merges across the start of a word, so a document's count is
the sum of its words' counts. Each distinct word (with the spaces before it) is
encoded once per worker; documents are then summed by look-up.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spaces followed by a word, or spaces that end the text.
SPACED_WORDS = re.compile(" *[^ ]+| +$")

# Look-ups a worker remembers before it starts afresh; it bounds memory, not results.
REMEMBERED = 1_000_000


class PieceCounts(dict):
    """Number of pieces of a pre-token, found on first use.

    Keys are pre-tokens without their first space, which the model itself puts
    before every text it encodes.
    """

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lone_space = len(self.encoder.encode("a ")) - len(self.encoder.encode("a"))

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, map(len, self.encoder.encode(new, num_threads=1)), strict=True))
        self[""] = self.lone_space

    def total(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace("▁", " ").split(" ")  # the model writes a space as U+2581
        if "" in words:
            words = [w[1:] for w in SPACED_WORDS.findall(" " + " ".join(words))]
        self.learn(set(words))
        return sum(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(
    docs: DataFrame,
    model: bytes,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``<id_col>``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model`` is a sentencepiece model without user-defined symbols, whose pieces
    hold spaces only at their start. A null text counts as empty and has no tokens.
    Repeated rows are counted each; other columns are ignored. No rows give no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            totals = [counts.total(text.as_py()) for text in texts]
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, pa.array(totals, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "id long, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_counts_job(spark, tables_dir: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Token counts of the whole ``documents`` table under a sentencepiece model."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, model_bytes(model_file))
