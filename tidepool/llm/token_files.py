"""Documents as files of entropy-coded token ids, and back.

The files are two Parquet tables in one folder. ``frequencies`` holds the frequency
table that all blocks share. A row of ``runs`` holds whole documents in ascending order:
their ids, the lengths of their token sequences, and the blocks of
:mod:`tidepool.llm.rans` with checkpoints and checksums. Rows are decoded on their own,
so any number of tasks can read.
"""

from __future__ import annotations

import functools
import re
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool import session
from tidepool.llm.byte_bpe import SPLIT
from tidepool.llm.rans import Block, Coder, scaled_frequencies
from tidepool.llm.texts import DROP_SHUFFLES, small_batches, stored, text_view
from tidepool.llm.token_counts import model_bytes

# Parts of words a worker remembers before it starts afresh; it bounds memory, not results.
REMEMBERED = 400_000
# Rows in an Arrow batch of documents, and bytes of text encoded at a time.
BATCH_ROWS = 2000
SLICE = 8 << 20
# Codes whose ids are put together at a time.
GATHERED = 1 << 16
# A run is closed once it holds this many ids.
RUN_IDS = 1 << 20

BLOCK_TYPE = "struct<n_ids: int, states: binary, starts: binary, words: binary, checksum: long>"
RUN_FIELDS = "shard int, place long, start long, doc_ids array<long>, lengths array<long>"

# Byte-level models write each byte as a letter: the printable bytes of Latin-1 as
# themselves, the others in turn from U+0100.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
unprintable = iter(range(256, 512))
LETTERS = "".join(chr(byte if byte in PRINTABLE else next(unprintable)) for byte in range(256))
SPACE_LETTER = LETTERS[32]
# Bytes that may belong to a letter.
IN_LETTERS = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def word_parts(words: pa.Array) -> pa.Array:
    """Two parts of each word in turn: the letters that begin it, with a space before them, and the rest.

    A word has no first part if other signs outside ASCII stand among those letters.
    """
    raw, offsets = text_view(pc.binary_join_element_wise(" ", words, ""))
    others = np.append(np.flatnonzero(~IN_LETTERS[raw]), len(raw))
    starts, ends = offsets[:-1], offsets[1:]
    cuts = np.minimum(others[np.searchsorted(others, starts + 1)], ends)

    def parted() -> pa.Array:
        bounds = np.append(np.column_stack((starts, cuts)).reshape(-1), len(raw))
        return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), pa.py_buffer(raw))

    letters = pc.match_substring_regex(parted().take(pa.array(np.arange(len(words)) * 2)), r"^ \p{L}+$")
    cuts = np.where(letters.to_numpy(zero_copy_only=False), cuts, starts)
    return parted()


class WordIds:
    """Token ids of whole texts, with each distinct part of a word encoded once.

    No token reaches across a space that a word follows, nor from the letters that begin a
    word into the rest. So texts are cut there; a text with other spaces is encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) if special else r"(?!)")
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Start with code 0, which has no ids, and code 1, the end; the known parts' codes follow."""
        self.known = pa.array([], pa.large_string())
        self.code_of = np.empty(0, np.int32)
        self.ids = np.array([self.end_id], np.uint32)
        self.ends = np.array([0, 1], np.int32)

    def _add(self, found: list[list[int]]) -> np.ndarray:
        """Codes of new entries with these ids."""
        new = np.cumsum([len(ids) for ids in found], dtype=np.int32) + self.ends[-1]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        self.ends = np.concatenate((self.ends, new))
        return np.arange(len(self.ends) - len(new), len(self.ends), dtype=np.int32)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, text: str) -> list[int]:
        """Ids of a part of a word."""
        tokens = self.tokenizer.model.tokenize
        if text[:1] == " " and text[1:].isalpha():  # one piece
            if text.isascii():  # only its space is written otherwise
                return [token.id for token in tokens(SPACE_LETTER + text[1:])]
            if max(text) < "\u0250":  # Latin letters, which every version of Unicode has
                return [token.id for token in tokens(charmap_decode(text.encode(), "strict", LETTERS)[0])]
        if self.special.search(text):
            return self._whole(text)
        found = []
        for piece in SPLIT.findall(text):
            found += [token.id for token in tokens(charmap_decode(piece.encode(), "strict", LETTERS)[0])]
        return found

    def _codes_of(self, parts: pa.Array) -> np.ndarray:
        """The code of each part."""
        found = pc.index_in(parts, self.known)
        places = pc.fill_null(found, -1).to_numpy().copy()
        if found.null_count:
            unknown = parts.filter(found.is_null())
            new = pc.unique(unknown)
            places[places < 0] = pc.index_in(unknown, new).to_numpy() + len(self.known)
            self.code_of = np.concatenate((self.code_of, self._add([*map(self._ids_of, new.to_pylist())])))
            self.known = pa.concat_arrays([self.known, new])
        return self.code_of[places]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, each text's followed by the end id, and their numbers."""
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if len(self.known) > REMEMBERED:
            self._forget()
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        at = words.indices.to_numpy()
        codes = self._codes_of(word_parts(distinct)).reshape(-1, 2)[at]
        # A word that is empty or starts with white space can't be parted from what is before it.
        joined = pc.or_(pc.equal(distinct, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(distinct, 0, 1)))
        joined = joined.to_numpy(zero_copy_only=False)[at]
        sizes = pc.list_value_length(split).to_numpy()
        ends = np.cumsum(sizes)
        firsts = ends - sizes
        joined[firsts] = False
        whole = np.logical_or.reduceat(joined, firsts)
        for i in np.flatnonzero(whole).tolist():
            codes[firsts[i] : ends[i]] = 0
        openings = distinct.take(pa.array(at[firsts])).to_pylist()  # these have no space before them
        found = [self._whole(texts[i].as_py()) if whole[i] else self._ids_of(opening) for i, opening in enumerate(openings)]
        codes[firsts, 0], codes[firsts, 1] = self._add(found), 0
        del split, words, at, joined
        codes = np.insert(codes.reshape(-1), 2 * ends, 1)
        lengths = np.diff(self.ends, prepend=0)[codes]
        pieces = [slice(i, i + GATHERED) for i in range(0, len(codes), GATHERED)]
        ids = np.concatenate([self._gathered(codes[piece], lengths[piece]) for piece in pieces])
        return ids, np.add.reduceat(lengths, 2 * firsts + np.arange(len(firsts)), dtype=np.int64)

    def _gathered(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ids of these codes back to back."""
        upto = np.cumsum(lengths, dtype=np.int64)
        return self.ids[np.repeat(self.ends[codes] - upto, lengths) + np.arange(upto[-1])]


@functools.lru_cache(maxsize=2)
def _words(tokenizer_json: str, end_id: int) -> WordIds:
    return WordIds(tokenizer_json, end_id)


def _forget_words() -> None:
    """Free what a worker that has encoded texts remembers; later steps need the memory."""
    _words.cache_clear()
    pa.default_memory_pool().release_unused()


def _runs_of_ids(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Runs in ascending order of documents: ``ids`` packed, ``start`` counted within the shard."""
    size = np.dtype(np.min_scalar_type(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)).newbyteorder("<")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer_json, end_id)
        shard, place, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            packed = np.concatenate(ids).astype(size).tobytes()
            row = [shard, place, start, list(chain.from_iterable(doc_ids)), np.concatenate(lengths), packed]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in small_batches(batches, size=SLICE):
            found, counts = words.encode(pc.fill_null(batch.column("text"), ""))
            doc_ids.append(batch.column("id").to_pylist())
            lengths.append(counts)
            ids.append(found)
            held += len(found)
            pa.default_memory_pool().release_unused()  # what strings took would add up with the JVM's memory
            if held >= RUN_IDS:
                yield closed()
                place, start = place + 1, start + held
                doc_ids, lengths, ids, held = [], [], [], 0
        if held:
            yield closed()

    names = ["shard", "place", "start", "doc_ids", "lengths", "ids"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    # Rows that share an id spread over tasks too: their texts' hashes and places part them.
    keyed = docs.withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = keyed.repartitionByRange("id", "tie", "row").sortWithinPartitions("id", "tie", "row")
    return ordered.select("id", "text").mapInArrow(run, f"{RUN_FIELDS}, ids binary"), size


def _frequencies(runs: DataFrame, size: np.dtype) -> DataFrame:
    """Occurrences of every id: ``id``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column("ids"):
                found = np.bincount(np.frombuffer(packed.as_buffer(), size), minlength=len(total))
                found[: len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["id", "n"])

    return runs.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the files into the new folder ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library,
    which treats special tokens inside texts as usual. Documents are in ascending order of
    ``id_col``, null first; rows that repeat an id follow each other. A null text counts as
    empty and has just the end id. No rows give files without runs. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded, size = _runs_of_ids(rows, tokenizer_json, end_id)
    with session.scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}):
        runs = stored(encoded, "token_ids", "zstd")
    # One row for each different id, and one for each task: both are small.
    counted = _frequencies(runs, size).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"]] = counted["n"]
    frequencies = scaled_frequencies(counts)
    spark.createDataFrame(
        [(i, int(f)) for i, f in enumerate(frequencies) if f], "id long, frequency long"
    ).coalesce(1).write.parquet(f"{path}/frequencies")
    per_shard = runs.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)))
    before, total = {}, 0
    for shard, n in sorted(tuple(row) for row in per_shard.collect()):
        before[shard] = total
        total += n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), size)
                blocks = [block._asdict() for block in coder.encode(ids)]
                start = before[row.column("shard")[0].as_py()] + row.column("start")[0].as_py()
                columns = dict(zip(row.schema.names, row.columns, strict=True))
                columns["start"] = pa.array([start], pa.int64())
                columns["blocks"] = pa.array([blocks], pa.list_(BLOCK_ARROW))
                del columns["ids"]
                yield pa.RecordBatch.from_pydict(columns)

    with session.scoped_conf(spark, DROP_SHUFFLES):
        coded = runs.mapInArrow(encode, f"{RUN_FIELDS}, blocks array<{BLOCK_TYPE}>")
        coded.write.parquet(f"{path}/runs", compression="none")


BLOCK_ARROW = pa.struct(
    {"n_ids": pa.int32(), "states": pa.binary(), "starts": pa.binary(), "words": pa.binary(), "checksum": pa.int64()}
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_token_files`: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, and ``ids``, packed as little-endian unsigned
    32-bit integers. A damaged block raises."""
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(table["id"].max()) + 1 if len(table) else 0, np.uint64)
    frequencies[table["id"]] = table["frequency"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = coder.decode([Block(**block) for block in row["blocks"].as_py()])
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                packed = memoryview(ids.astype("<u4").tobytes())
                texts = [packed[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(row["start"].as_py() + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    runs = spark.read.parquet(f"{path}/runs").select("start", "doc_ids", "lengths", "blocks")
    return runs.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_file: str = "byte_bpe_50k.json") -> DataFrame:
    """Write the whole ``documents`` table as token files, read them back and give each
    document's place, length and the CRC-32 of its ids."""
    session.configure(spark)
    path = session.scratch_path(spark, "token_files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, path, model_bytes(tokenizer_file).decode())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
