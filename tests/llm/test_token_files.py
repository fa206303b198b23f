"""Token files: exact round trips, random access, damage."""

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool import session
from tidepool.llm.rans import BLOCK, SPAN, Coder, CorruptBlock, scaled_frequencies
from tidepool.llm.token_counts import model_bytes
from tidepool.llm.token_files import WordIds, read_token_files, write_token_files

TOKENIZER = "byte_bpe_50k.json"


def coder_for(ids):
    return Coder(scaled_frequencies(np.bincount(ids, minlength=300)))


@pytest.mark.parametrize("n", [0, 1, 63, 65, SPAN, SPAN + 1, BLOCK, 2 * BLOCK + 77])
def test_ids_survive_coding(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, 299)
    coder = coder_for(ids)
    blocks = coder.encode(ids)
    assert np.array_equal(coder.decode(blocks), ids)
    for first, last in ((n // 3, n // 2), (n - 1, n), (n // 2, n + 9)):
        first = max(first, 0)
        assert np.array_equal(coder.decode(blocks, first, last), ids[first:last])


def test_size_is_near_the_entropy():
    ids = np.random.default_rng(0).choice(4, 4 * BLOCK, p=[0.7, 0.1, 0.1, 0.1])
    size = sum(len(b.words) + len(b.states) + len(b.starts) for b in coder_for(ids).encode(ids))
    assert size < 1.05 * len(ids) * 1.357 / 8 + 600 * 16


def test_frequencies_fill_the_scale_and_keep_rare_ids():
    scaled = scaled_frequencies(np.array([10**15, 0, 1, 3]))
    assert scaled.sum() == 1 << 20 and scaled[1] == 0 and scaled[2] >= 1


def test_damage_is_noticed():
    ids = np.arange(250)
    coder = coder_for(ids)
    block = coder.encode(ids)[0]
    with pytest.raises(CorruptBlock):
        coder.decode([block._replace(words=b"\0" + block.words[1:])])


# Made-up texts: odd spaces, special tokens, other scripts, a long word.
ODD = [
    "", None, " ", "  a", "a  b", "a \n b", "x<|endoftext|>y <|endoftext|> z", "a\n b", "it's 'll  12 3",
    "é日本語 ok\t\tgo ", " lead", "a b ", "\x1c b \x1cc", "A" * 5000,
]


def test_files_hold_what_the_tokenizer_gives(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rows = [(None if i == 3 else i % 9, text, "other") for i, text in enumerate(ODD * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = session.scratch_path(spark, "token_files")
    write_token_files(docs, path, model_bytes(TOKENIZER).decode())
    got = read_token_files(spark, path).orderBy("start").collect()

    def key(row):
        return (row[0] is not None, row[0] or 0, row[1])

    expected = [(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t, _ in rows]
    found = [(r["doc_id"], struct.unpack(f"<{r['n_tokens']}I", r["ids"])) for r in got]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert [key((i, ()))[:2] for i, _ in found] == sorted(key((i, ()))[:2] for i, _ in found)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]


def test_words_met_again_are_not_encoded_again():
    """Text goes on bringing words seen long before: 200,000 made-up ones are all remembered."""
    words = WordIds(model_bytes(TOKENIZER).decode(), 0)
    texts = pa.array([" ".join(np.base_repr(n, 36) for n in range(i, i + 2000)) for i in range(50_000, 250_000, 2000)])
    ids, _ = words.encode(texts)
    words._ids_of = lambda part: pytest.fail(f"{part!r} was encoded again") if part[:1] == " " else [0]
    again, _ = words.encode(texts[:1])
    assert len(ids) > 200_000 and len(again) > 2000


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = session.scratch_path(spark, "token_files")
    write_token_files(docs, path, model_bytes(TOKENIZER).decode())
    assert read_token_files(spark, path).count() == 0
