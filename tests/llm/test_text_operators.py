"""Text operators against plain Python over small made-up rows.

The rows hold nulls, empty texts, repeated rows, a long text, ties and extra columns
with names that the operators use themselves.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import (
    byte_bpe,
    exact_dedup,
    mixing,
    repeats,
    revisits,
    simhash,
    suffix_tree,
    syncmers,
    token_counts,
    toxicity,
)
from tidepool.llm.blind_trie import sorted_rows
from tidepool.llm.components import component_roots

SCHEMA = "doc_id long, text string, source string, id string, row int, tokens int"


def made_up_texts():
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "kmprst" for b in ("a", "ei", "o", "un", "ür")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(70)
    texts = [None, "", " ", "One", "one  two", "one\ttwo", text(40), text(6000), "a" * 900]
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(4)]
    base = text(300)
    return texts + [base, base, base.replace(" ", "\n", 5), base + " end", base[:900] + "日本é" + base[900:]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "big" if i % 3 else None, "x", 1, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[ \t-\r]+", " ", t)].append(i)
    got = by_id(exact_dedup.exact_duplicates(docs))
    for text, ids in groups.items():
        for i in ids:
            want = (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i]) == want
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    twice = exact_dedup.exact_duplicates(docs.union(docs))
    assert twice.count() == 2 * len(texts) and twice.where("kept").count() == len(groups)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def test_near_duplicates(docs, texts, no_docs):
    def fingerprint(text):
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    got = by_id(simhash.near_duplicates(docs))
    reach = {i: i for i in texts}
    for _ in texts:
        reach = {i: min(reach[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", reach[i]) for i in texts
    }
    assert simhash.near_duplicates(no_docs).count() == 0


def test_trie_links_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**20, 40)
    values = np.unique(np.concatenate([centres ^ (1 << rng.integers(0, 20, 40)) for _ in range(8)])).astype(np.uint64)
    root = simhash.trie_links(np.zeros(len(values), np.int64), values, 20, 3)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    want = np.arange(len(values))
    for _ in want:
        want = np.where(near, want, len(want)).min(axis=1)
    assert np.array_equal(root, want)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    roots = component_roots(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in roots} == {(i, 0) for i in range(1, 31)} | {(100 + i, 100) for i in range(1, 20)}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_token_counts(docs, texts, no_docs):
    model = token_counts.model_bytes("piece_bpe_32k.model")
    encoder = token_counts.PieceCounts(model)
    got = by_id(token_counts.token_counts(docs, model, limit=50))
    for i, t in texts.items():
        n = len(encoder.encoder.encode(t))
        assert tuple(got[i]) == (i, len(t.encode()), n, n > 50)
    for odd in (" ", "a ", "  a   b  ", "▁▁x ▁", "<s> </s>", " " * 37 + "k" + " " * 19):
        assert encoder.total(odd) == len(encoder.encoder.encode(odd)), odd
    assert token_counts.token_counts(no_docs, model).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, texts):
    import tiktoken

    ranks = token_counts.model_bytes("byte_bpe_50k.tiktoken")
    codec = byte_bpe.BytePairCodec(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks={token: rank for rank, token in codec.tokens.items()}, special_tokens={})
    for row in byte_bpe.encode_texts(docs, ranks, decode=True).collect():
        text = texts[row["doc_id"]]
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    for odd in ("<|endoftext|>", "ab" * 2000, "\x1c\x85 　x", "It's  10€"):
        assert list(memoryview(codec.encode([odd])[0]).cast("I")) == library.encode_ordinary(odd)


def without_repeats(texts):
    """What ``remove_repeats`` must return, by comparing every string of 200 bytes."""
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[i : i + 200] for t in data.values() for i in range(len(t) - 199))
    want = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - 199):
            if seen[t[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want[i] = (i, len(t), int(gone.sum()), runs, kept)
    return want


def test_repeats_are_removed_to_the_byte(docs, texts, no_docs):
    got = by_id(repeats.remove_repeats(docs))
    assert {i: tuple(row) for i, row in got.items()} == without_repeats(texts)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_repeats_of_rows_that_each_scan_orders_anew(docs, texts):
    def reordered(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    moving = docs.select("doc_id", "text").coalesce(1).mapInArrow(reordered, "doc_id long, text string")
    got = by_id(repeats.remove_repeats(moving))
    assert {i: tuple(row) for i, row in got.items()} == without_repeats(texts)


def test_repeats_at_an_anchor_with_too_many_surroundings_for_a_task(spark, docs, texts, monkeypatch):
    rng = random.Random(11)
    line = "a line that very many documents hold, each with other text around it"
    more = [" ".join(str(rng.random()) for _ in range(20)) for _ in range(60)]
    crowd = {100 + i: f"{t} {line} {more[i // 2]}" for i, t in enumerate(more)}
    both = docs.select("doc_id", "text").union(spark.createDataFrame(list(crowd.items()), "doc_id long, text string"))

    most = []
    solve = repeats.distinct_surroundings

    def watched(shown):
        most.append(shown.groupBy("key").count().agg(F.max("count")).first()[0] or 0)
        return solve(shown)

    monkeypatch.setattr(repeats, "CROWD", 10)
    monkeypatch.setattr(repeats, "distinct_surroundings", watched)
    got = by_id(repeats.remove_repeats(both))
    assert {i: tuple(row) for i, row in got.items()} == without_repeats(texts | crowd)
    assert most[0] <= 10 < most[1]  # the sorted part first, then the counted one


def test_deep_shallow_sort():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (300, 96)).astype(np.uint8)
    rows[:200, :90] = rows[0, :90]  # long common prefixes, some rows equal
    group = rng.integers(0, 3, 300)
    order, shared = sorted_rows(group, rows)
    keys = [(int(group[i]), rows[i].tobytes()) for i in order]
    assert keys == sorted(keys)
    for i in range(1, 300):
        a, b = keys[i - 1], keys[i]
        same = next((k for k in range(96) if a[1][k] != b[1][k]), 96)
        assert shared[i] == (same if a[0] == b[0] else -1)


def test_fingerprints_of_half_edited_texts(docs, no_docs):
    half = F.concat(F.expr("left(text, length(text) div 2)"), F.lit(" "), F.reverse(F.expr("right(text, length(text) div 2)")))
    both = syncmers.with_fingerprint(syncmers.with_fingerprint(docs.withColumn("edited", half), "text", "a"), "edited", "b")
    near = by_id(both.select("doc_id", syncmers.likeness(F.col("a"), F.col("b")).alias("near"), "a"))
    assert 0.2 < near[7]["near"] < 0.5
    assert near[4]["a"] == near[5]["a"] and near[0]["a"] == near[1]["a"] == []
    assert syncmers.with_fingerprint(no_docs, "text", "a").count() == 0


def test_likeness_sees_short_shared_passages_and_their_order(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    a, b, passage = text(2000), text(2000), text(40)
    rows = [(0, f"{a} {b}", f"{b} {a}"), (1, f"{a} {passage}", f"{passage} {b}"), (2, a, a), (3, "", None), (4, a, b), (5, f"{a} {a}", a)]
    pairs = spark.createDataFrame(rows, "doc_id long, one string, other string")
    both = syncmers.with_fingerprint(syncmers.with_fingerprint(pairs, "one", "x"), "other", "y")
    near = {i: r["near"] for i, r in by_id(both.select("doc_id", syncmers.likeness(F.col("x"), F.col("y")).alias("near"))).items()}
    assert near[0] == pytest.approx(1 / 3, abs=0.02)  # one of two halves is in order
    assert 0.004 < near[1] < 0.02
    assert (near[2], near[3], near[4]) == (1, 1, 0)
    assert near[5] == pytest.approx(0.5, abs=0.01)


def tree_scores(words, learned):
    """What ``suffix_tree_scores`` must return as ``score``, from plain dictionaries."""
    depth, weight = suffix_tree.DEPTH, suffix_tree.SHORTER_WEIGHT
    contexts = lambda own, i: [tuple((["\n"] + own)[i + 1 - d : i + 1]) for d in range(min(depth, i + 1) + 1)]
    following = defaultdict(Counter)
    for key in learned:
        for i, word in enumerate(words[key]):
            for context in contexts(words[key], i):
                following[context][word] += 1
    total, distinct = following[()].total(), len(following[()])

    def chances(own, i, off, kept):
        p = (following[()][own[i]] - off + 1) / (total - off + distinct + 1)
        yield (), p
        for context in contexts(own, i)[1:]:
            if kept is None or context in kept:
                seen = following[context]
                p = (seen[own[i]] - off + weight * p) / (seen.total() - off + weight)
            yield context, p

    saved = Counter()
    for key in learned:
        for i in range(len(words[key])):
            steps = list(chances(words[key], i, 1, None))
            for (_, shorter), (context, p) in zip(steps, steps[1:], strict=False):
                saved[context] += math.log2(p / shorter)
    kept = {c for c, bits in saved.items() if bits >= suffix_tree.LEAST_DIVERGENCE * following[c].total()}
    assert {len(c) for c in kept} == set(range(1, depth + 1))
    return {
        key: sum(math.log10(list(chances(own, i, 0, kept))[-1][1]) for i in range(len(own))) for key, own in words.items()
    }


def test_suffix_tree_scores_equal_a_tree_of_dictionaries(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 20_000)  # several blocks and buckets
    got = by_id(suffix_tree.suffix_tree_scores(docs, F.col("doc_id") % 4 != 0))
    words = {i: re.findall("[^ \t-\r]+", t.replace("O", "o")) + ["\n"] for i, t in texts.items()}
    known = Counter(w for i, own in words.items() if i % 4 for w in own)
    total = sum(known.values())
    scores = tree_scores(words, [i for i in words if i % 4])
    for i, own in words.items():
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in known for w in own), total)
        assert got[i]["base_score"] == pytest.approx(base)
        assert got[i]["score"] == pytest.approx(scores[i])
    assert suffix_tree.suffix_tree_scores(no_docs, F.lit(True)).count() == 0
    unlearned = suffix_tree.suffix_tree_scores(docs, F.lit(None).cast("boolean")).select("score", "n_known").distinct()
    assert [tuple(r) for r in unlearned.collect()] == [(0, 0)]


def test_suffix_tree_predictions_sum_to_one():
    texts = ["a b a b", "a b b a", "a b a b", "a b"] * 9
    # Every word after the same beginning: the learned texts come first and are the only ones counted.
    runs = suffix_tree.runs_of([pa.array(texts + ["a b a", "a b b", "a b", "a b unseen"])])
    learned = np.arange(runs.at.shape[1]) < runs.starts[len(texts)]
    counts = sum(np.bincount(at, learned, len(runs.keys)) for at in runs.at)
    counts[0] = 0
    kept = np.ones(len(counts), bool)
    third = runs.starts[len(texts) :] + 2
    for p in suffix_tree.predictions(runs, counts, (int(learned.sum()), 3), kept):
        assert p[third].sum() == pytest.approx(1)


def test_mixing_meets_its_limits(spark, no_docs):
    rows = [(i, "w " * 9, "large" if i >= 40 else f"small{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs, most_passes=3.0, block_tokens=200).toPandas()
    counts = plan.groupby("source").doc_id.count()
    assert counts["large"] == 360 and all(counts[f"small{i}"] == 30 for i in range(4))
    assert plan.place.between(0, 1).all() and set(plan.doc_id) == set(range(400))
    sources = docs.groupBy("source").agg(F.sum(F.lit(10)).alias("tokens")).withColumn("share", F.col("tokens") / 4000)
    found = mixing.find_temperature(sources, entropy=1.5)
    assert mixing._shape(sources, found.exponent)[1] == pytest.approx(1.5, abs=1e-6)
    assert mixing.mix_sources(no_docs, most_passes=2.0).count() == 0


def test_revisits(spark):
    stamp = lambda h: f"2024-01-01 {h:02}:30:00"
    page = "https://www.Example.org/a/?utm_source=x&b=1#top"
    rows = [
        (1, page, stamp(1), "response", 200, {"etag": '"a"', "content-length": "9", "x": "old"}),
        (2, "http://example.org/a?b=1", stamp(5), "revisit", 304, {"etag": 'W/"a"', "content-length": "0", "x": "new"}),
        (3, page, stamp(6), "revisit", 304, {"etag": '"b"'}),
        (4, page, stamp(0), "revisit", 304, {}),
        (5, page, stamp(1), "revisit", 304, {}),  # at the response's own time: not earlier
        (6, page, stamp(7), "revisit", 304, None),
        (7, None, stamp(7), "revisit", 304, None),
        (8, page, stamp(3), "response", 404, {}),
    ]
    schema = "record_id long, url string, date string, type string, status int, headers map<string,string>"
    captures = spark.createDataFrame(rows, schema).withColumn("date", F.to_timestamp("date"))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(captures).collect()}
    outcomes = {i: (r["outcome"], r["response_id"]) for i, r in got.items()}
    assert outcomes == {
        2: ("matched", 1), 3: ("changed", 1), 4: ("missing", None), 5: ("missing", None), 6: ("unchecked", 1), 7: ("missing", None),
    }
    assert got[2]["headers"] == {"etag": 'W/"a"', "content-length": "9", "x": "new"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_toxicity_learns_unlisted_insults(spark):
    # Made-up words; "zorbel" and its forms stand for an insult no list has.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [rng.choice("mal tir von sel kru pan dor lim fas") for _ in range(30)]
        words = "".join(words).split()
        toxic = i % 5 == 0
        if toxic:
            words += ["zorbel" + rng.choice(["en", "t", "ung", "ig"]) for _ in range(3)]
        rows.append((i, " ".join(words), int(toxic)))
    rows.append((600, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(toxicity.toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    held = [(r["predicted"], rows[i][2]) for i, r in got.items() if r["held_out"] and i < 600]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert got[600]["predicted"] == 0 and all(0 <= r["score"] <= 1 for r in got.values())
