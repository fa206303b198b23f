"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

from tidepool.llm.spelling import spelling_variants


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(texts, least_length, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(w.translate(lower) for w in runs if len(w) >= least_length)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: sorted((u for u in n if is_near(w, u)), key=lambda u: (-n[u], u)) for w in n}
    form = {w: near[w][0] for w in n if near[w] and n[near[w][0]] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_equals_brute_force(spark):
    draw = random.Random(3)
    words = ["aaaa", "aaaaa", "aaaaaa", "ÀBCDé", "Àbcdé", "àbcdé", "×bcd÷", "x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    words += ["".join(draw.choices("abc", k=draw.randint(3, 6))) for _ in range(120)]
    # Frequencies from 1 to 4,096, so that forms lead on over several steps.
    texts = [" ".join([w] * 4 ** draw.randint(0, 6)) if len(w) < 9 else f"{w}, {w}" for w in words]
    texts += [None, "", "abc1abc-abc", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(docs, least_length=4, ratio=3)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 4, 3)


def test_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words only")], "doc_id long, text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
