"""Score texts with a probabilistic suffix tree over words.

The tree's contexts are the last one to ``DEPTH`` words. A context is kept only where it
changes the prediction of the next word; each kept one is smoothed towards the next
shorter, and a word is scored in the longest kept context that ends before it.

A text counts as its words, A to Z in lower case, and an end mark. Words are also scored
one by one by their corpus frequency, as a baseline.

The tree is never gathered in one place. It is spread over buckets by the hash of a
context and its next word, and each block of texts asks the buckets for what it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import IS_SPACE, small_batches, stored, text_view

DEPTH = 2  # 1 to 3: two bits of a run's key hold its length
END = np.uint64(0x5DEECE66D1CE4E5B)  # stands for the end of a text among the words' hashes
# Bits by which a context must improve the prediction of the words after it, on average.
LEAST_DIVERGENCE = 0.01
# Weight, in words, of the shorter context's prediction within a longer one's.
SHORTER_WEIGHT = 300.0

BLOCK_BYTES = 6 << 20  # text that asks as one; there are as many buckets as blocks

# A word's hash is the sum of its bytes' values, each times a power of the base that tells its place.
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[IS_SPACE] = 0

ASKED = "block long, bucket long, keys binary, numbers binary"
ANSWERED = "block long, bucket long, sums binary, n_words long, n_distinct long"
SCORED = "id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text ended by ``END``, and the number of them in each text.

    Words are what stands between ASCII white space, A to Z in lower case.
    """
    raw, offsets = text_view(column)
    solid = ~IS_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    starts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[starts] = solid[starts]
    first = np.flatnonzero(begins)
    ends = np.searchsorted(first, offsets[1:])
    hashes = np.empty(0, np.uint64)
    if len(first):
        length = np.diff(np.append(first, len(raw)))
        place = np.arange(first[0], len(raw)) - np.repeat(first, length)
        factor = np.cumprod(np.full(length.max(), BASE))[place]
        hashes = np.add.reduceat(BYTE_VALUES[raw[first[0] :]] * factor, first - first[0])
    return np.insert(hashes, ends, END), np.diff(ends, prepend=0) + 1


@dataclass
class Runs:
    """All runs of 1 to ``DEPTH + 1`` words of some texts.

    ``keys`` are the distinct runs' hashes in order. ``at[k]`` gives, for each word, the
    place in ``keys`` of the run of k + 1 words that ends with it, ``before[k]`` that of
    the k + 1 words before it. A text is preceded by one end mark; runs that would reach
    further back have place 0, which stands for no run.
    """

    keys: np.ndarray
    at: np.ndarray
    before: np.ndarray
    starts: np.ndarray


def runs_of(columns: Iterable[pa.Array]) -> Runs:
    hashes, sizes = zip(*map(word_hashes, columns), strict=True)
    word, sizes = np.concatenate([[END], *hashes]), np.concatenate(sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(word) - 1) - np.repeat(starts, sizes)

    run, keys = word, []
    for k in range(DEPTH + 1):
        if k:
            run = np.r_[np.uint64(0), (run[:-1] ^ run[:-1] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word[1:]]
            run = (run ^ run >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        key = run & ~np.uint64(3) | np.uint64(k)
        if k:
            key[0] = 0
            key[1:][place < k - 1] = 0
        keys.append(key)
    distinct, at = np.unique(np.concatenate([np.zeros(1, np.uint64), *keys]), return_inverse=True)
    at = at[1:].astype(np.int32).reshape(DEPTH + 1, -1)
    before = at[:DEPTH, :-1].copy()
    before[1:, starts] = 0
    return Runs(distinct, at[:, 1:], before, starts)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes: all first bytes, then all second ones and so on, which compresses well."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _question(block: int, keys: np.ndarray, numbers: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket that holds any of the ordered ``keys``."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    first = np.unique(bucket, return_index=True)[1]
    parts = [slice(s, e) for s, e in zip(first, np.append(first, len(keys))[1:], strict=True)]
    return pa.table(
        {
            "block": pa.array([block] * len(parts), pa.int64()),
            "bucket": pa.array(bucket[first].astype(np.int64)),
            "keys": pa.array([_packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "numbers": pa.array([_packed(numbers[p]) for p in parts], pa.binary()),
        }
    )


def _sums(asked: pa.Table, signs: bool) -> pa.Table:
    """Add up each key's numbers over all blocks; every block gets its keys' sums, or their signs, in order."""
    parts = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
    numbers = np.concatenate([_unpacked(n) for n in asked.column("numbers").to_pylist()])
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    sums = np.bincount(at, numbers, len(keys))
    words = sums[(keys & np.uint64(3) == 0) & (sums > 0)]
    if signs:
        sums = np.sign(sums)
    ends = np.cumsum([len(p) for p in parts])
    told = [_packed(sums[at[e - len(p) : e]]) for p, e in zip(parts, ends, strict=True)]
    once = [0] * (len(parts) - 1)
    return pa.table(
        {
            "block": asked.column("block"),
            "bucket": asked.column("bucket"),
            "sums": pa.array(told, pa.binary()),
            "n_words": pa.array([round(words.sum()), *once], pa.int64()),
            "n_distinct": pa.array([len(words), *once], pa.int64()),
        }
    )


def _answer(answers: pa.Table, step: int) -> np.ndarray:
    rows = answers.filter(pc.equal(answers.column("step"), step)).sort_by("bucket")
    return np.concatenate([np.empty(0), *map(_unpacked, rows.column("sums").to_pylist())])


def _counted_in(step: int, runs: Runs, counts: np.ndarray) -> np.ndarray:
    """Places of the runs that a step counts: of one and two words first, then of one more each time.

    A context seen once is never kept, so longer runs count only where their context was seen again.
    """
    held = np.zeros(len(runs.keys), bool)
    held[runs.at[:2] if step == 1 else runs.at[step][counts[runs.before[step - 1]] > 1]] = True
    held[0] = False
    return np.flatnonzero(held)


def _counts(steps: int, runs: Runs, answers: pa.Table) -> np.ndarray:
    """How often each run was learned, as the answers to the first ``steps`` steps say."""
    counts = np.zeros(len(runs.keys))
    for step in range(1, steps + 1):
        counts[_counted_in(step, runs, counts)] = _answer(answers, step)
    return counts


def _contexts(runs: Runs, counts: np.ndarray) -> np.ndarray:
    """Places of the contexts that may be kept."""
    held = np.zeros(len(counts), bool)
    held[runs.before] = True
    return np.flatnonzero(held & (counts > 1))


def predictions(
    runs: Runs, counts: np.ndarray, vocabulary: tuple[int, int], kept: np.ndarray | None = None, own: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Each word's probability without context, then in its contexts of one word, two words and so on.

    ``vocabulary`` is the number of words learned and of distinct ones. A context that is
    not ``kept`` predicts as the next shorter one. ``own`` is 1 for words to be predicted
    from all others: their own occurrence is taken off the counts.
    """
    n_words, n_distinct = vocabulary
    p = (counts[runs.at[0]] - own + 1) / (n_words - own + n_distinct + 1)
    yield p
    for longer, context in zip(runs.at[1:], runs.before, strict=True):
        seen = counts[context]
        off = np.minimum(own, counts[longer])
        mixed = (counts[longer] - off + SHORTER_WEIGHT * p) / (seen - off + SHORTER_WEIGHT)
        p = mixed if kept is None else np.where(kept[context], mixed, p)
        yield p


def gains(runs: Runs, counts: np.ndarray, learned: np.ndarray, vocabulary: tuple[int, int]) -> np.ndarray:
    """Bits that each context saves, over its learned occurrences here, beyond what it must to be kept.

    It is compared with the next shorter one. Each occurrence is predicted from all
    others, so the average is an estimate of the divergence of the two distributions that
    chance repeats don't raise. Results are rounded to 1/1024 bit.
    """
    saved = np.zeros(len(runs.keys))
    shorter = None
    for k, p in enumerate(predictions(runs, counts, vocabulary, own=learned.astype(int))):
        if k:
            saved += np.bincount(runs.before[k - 1], (np.log2(p / shorter) - LEAST_DIVERGENCE) * learned, len(saved))
        shorter = p
    return np.round(saved * 1024) / 1024


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows``, compressed, one row a block: about ``BLOCK_BYTES`` of text or one longer text."""

    def packed(block: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in batches:
                stream.write_batch(batch)
        columns = [pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["block", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in small_batches(batches, size=BLOCK_BYTES // 4):
            own = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if held and size + own > BLOCK_BYTES:
                yield packed(block, held)
                block, size, held = block + 1, 0, []
            size += own
            held.append(batch)
        if held:
            yield packed(block, held)

    return rows.mapInArrow(run, "block long, rows binary")


def _opened(data: bytes) -> tuple[pa.Table, Runs, np.ndarray]:
    """A block's rows, the runs of their texts, and for each word whether it is learned from."""
    rows = pa.ipc.open_stream(data).read_all()
    runs = runs_of(part.column("text") for part in small_batches(rows.to_batches(), size=1 << 20))
    sizes = np.diff([*runs.starts, runs.at.shape[1]])
    return rows, runs, np.repeat(rows.column("learned").to_numpy().astype(bool), sizes)


def suffix_tree_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document; learn from those for which ``learn`` is true.

    Returns ``<id_col>``, ``learned``, ``n_tokens`` (words and the end mark),
    ``n_known`` (those seen in learning), ``train_tokens``, ``base_score`` (sum of the
    words' log10 frequencies, each count raised by one) and ``score``, the tree's log10
    probability of the text. Both scores give every unseen word the same chance.

    * Null and empty texts are an end mark alone. A null ``learn`` counts as false.
    * Repeated rows are learned and scored each; other columns are ignored.
    * No rows give no rows. With nothing to learn every word has probability 1.

    Runs of words are told apart by 62 bits of their hashes.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
    )
    blocks = stored(_in_blocks(rows), "blocks")
    buckets = max(blocks.count(), 1)

    def learned_runs(step: int, block: int, data: bytes, answers: pa.Table | None) -> pa.Table:
        _, runs, learned = _opened(data)
        at = _counted_in(step, runs, _counts(step - 1, runs, answers))
        own = sum(np.bincount(places, learned, len(runs.keys)) for places in runs.at)
        return _question(block, runs.keys[at], own[at], buckets)

    def ask_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield from learned_runs(1, block, data, None).to_batches()

    def summed(asked: DataFrame, step: int) -> DataFrame:
        sums = asked.groupBy("bucket").applyInArrow(lambda own: _sums(own, signs=step > DEPTH), ANSWERED)
        return stored(sums, "run-sums").withColumn("step", F.lit(step))

    def with_answers(answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        told = answers.select("block", "bucket", "step", "sums")
        return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(answer, schema)

    answers = summed(blocks.mapInArrow(ask_first, ASKED), 1)
    vocabulary = n_words, n_distinct = [n or 0 for n in answers.agg(F.sum("n_words"), F.sum("n_distinct")).first()]

    def ask_longer(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda block, told: learned_runs(step, *(c[0].as_py() for c in block.columns), told)

    for step in range(2, DEPTH + 1):
        answers = answers.union(summed(with_answers(ask_longer(step), ASKED), step))

    def ask_gains(block: pa.Table, told: pa.Table) -> pa.Table:
        number, data = (c[0].as_py() for c in block.columns)
        _, runs, learned = _opened(data)
        counts = _counts(DEPTH, runs, told)
        at = _contexts(runs, counts)
        return _question(number, runs.keys[at], gains(runs, counts, learned, vocabulary)[at], buckets)

    answers = answers.union(summed(with_answers(ask_gains, ASKED), DEPTH + 1))

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        rows, runs, _ = _opened(block.column("rows")[0].as_py())
        counts = _counts(DEPTH, runs, told)
        at = _contexts(runs, counts)
        kept = np.zeros(len(counts), bool)
        kept[at] = _answer(told, DEPTH + 1) >= 0
        base, *_, best = predictions(runs, counts, vocabulary, kept)
        total = lambda each: np.add.reduceat(each, runs.starts)
        return pa.table(
            {
                "id": rows.column("id"),
                "learned": rows.column("learned"),
                "n_tokens": pa.array(total(np.ones(len(base), np.int64))),
                "n_known": pa.array(total((counts[runs.at[0]] > 0).astype(np.int64))),
                "base_score": pa.array(total(np.log10(base))),
                "score": pa.array(total(np.log10(best))),
            }
        )

    scored = with_answers(score, SCORED)
    return scored.select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        "n_known",
        F.lit(n_words).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def suffix_tree_scores_job(spark, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a seventh of it, by checksum, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = suffix_tree_scores(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
