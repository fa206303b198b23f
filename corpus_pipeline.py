"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; the
last one returns their tokens. ``run`` applies them in order, each result written to
the shared work folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import encode_texts
from tidepool.llm.exact_dedup import drop_exact_duplicates
from tidepool.llm.mixing import mix_sources
from tidepool.llm.simhash import drop_near_duplicates
from tidepool.llm.texts import stored
from tidepool.llm.token_counts import model_bytes
from tidepool.llm.toxicity import held_out, learn_toxicity

# Small sources are read at most this often; the largest is read once.
MOST_PASSES = 2.0


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out()))
    return docs.withColumn("_toxic", model.score()).where("_toxic < 0.5").drop("_toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, one row per reading; none is left out."""
    schedule = mix_sources(docs, most_passes=MOST_PASSES).select(F.col("doc_id").alias("_id"), "place")
    return (
        docs.join(schedule, docs["doc_id"] == schedule["_id"])
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .select(*docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to."""
    return encode_texts(docs, model_bytes("byte_bpe_50k.tiktoken"), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
