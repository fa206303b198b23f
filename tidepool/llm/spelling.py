"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

Words are paths in two tries, one read forwards and one backwards. A word with a letter
skipped is a pair of nodes: the prefix before the letter and the suffix after it. Words
that share such a pair differ in that letter. A whole word, cut at the same place, shares
the pair when the letter is missing. A pair has at most one word for each letter of the
alphabet, so no frequent word or prefix makes a large group.

A node's number is worked out from its parent's number and its letter, so the tries are
never stored. Numbers have 64 bits and may coincide; the letters themselves are compared
before two words count as near.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import stored

# How a cut of a word is meant: nothing skipped, or one letter. Of a run of equal letters
# any could be the missing one, so only the last stands for it.
WHOLE, SKIPPED, SKIPPED_LAST = 0, 1, 2
FORWARD_ROOT, BACKWARD_ROOT = 1, 2


def count_words(docs: DataFrame, least_length: int = 7, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: maximal runs of Latin letters (A to Z in lower case) and their numbers."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\u00c0-\u00ff]{{{least_length},}}"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    # Case is settled among the distinct runs, which are far fewer.
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))


def _child(node: int, letter: int) -> int:
    """The number of the node that a letter leads to."""
    return ((node ^ letter) * 0x9E3779B97F4A7C15 + (node >> 29)) & 0xFFFFFFFFFFFFFFFF


def node_pairs(words: DataFrame) -> DataFrame:
    """Every cut of every word: ``before`` and ``after`` (the nodes), ``place``, ``kind`` and ``id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, places, kinds, sizes = [], [], [], [], []
            for word in batch.column("word").to_pylist():
                letters, n = [*map(ord, word)], len(word)
                prefixes = [*accumulate(letters, _child, initial=FORWARD_ROOT)]
                suffixes = [*accumulate(reversed(letters), _child, initial=BACKWARD_ROOT)][::-1]
                before += prefixes + prefixes[:-1]
                after += suffixes + suffixes[1:]
                places += [*range(n + 1), *range(n)]
                kinds += [WHOLE] * (n + 1)
                kinds += [SKIPPED if a == b else SKIPPED_LAST for a, b in zip(letters, [*letters[1:], None], strict=True)]
                sizes.append(2 * n + 1)
            nodes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (before, after)]
            ids = np.repeat(batch.column("id").to_numpy(), sizes)
            rest = [pa.array(places, pa.int32()), pa.array(kinds, pa.int8()), pa.array(ids)]
            yield pa.RecordBatch.from_arrays([*nodes, *rest], ["before", "after", "place", "kind", "id"])

    return words.select("word", "id").mapInArrow(cut, "before long, after long, place int, kind byte, id long")


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``id``, ``word``, ``n``) with a near one: ``id``,
    ``n_near``, and ``best`` with ``minus_n`` and ``id`` of the most frequent near word, of
    equal ones the least id."""

    def members(kind: int) -> F.Column:
        return F.size(F.filter("cuts", lambda c: c.kind == kind))

    shared = (
        node_pairs(words)
        .groupBy("before", "after")
        .agg(F.collect_list(F.struct("id", "place", "kind")).alias("cuts"))
        .where(F.size("cuts") > 1)
        .where((members(WHOLE) < F.size("cuts") - 1) | ((members(SKIPPED_LAST) > 0) & (members(WHOLE) > 0)))
    )
    # What is left of the word tells true groups from nodes whose numbers coincide.
    left = F.expr("concat(substr(word, 1, place), substr(word, place + if(kind = 0, 1, 2)))")
    named = shared.select(F.inline("cuts")).join(words, "id").select("place", left.alias("left"), -F.col("n"), "id", "kind")
    groups = (
        named.toDF("place", "left", "minus_n", "id", "kind")
        .groupBy("place", "left")
        .agg(F.sort_array(F.collect_list(F.struct("minus_n", "id", "kind"))).alias("cuts"))
    )

    def near(own: F.Column, other: F.Column) -> F.Column:
        """Two skipped letters differ; a whole word lacks the letter of the other."""
        both = (own.kind != WHOLE) & (other.kind != WHOLE)
        return (own.id != other.id) & (both | (own.kind + other.kind == SKIPPED_LAST))

    found = F.transform("cuts", lambda own: F.struct(own.id.alias("id"), F.filter("cuts", lambda other: near(own, other)).alias("near")))
    return (
        groups.select(F.inline(found))
        .where(F.size("near") > 0)
        .groupBy("id")
        .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.get("near", F.lit(0))).alias("best"))
    )


def spelling_variants(docs: DataFrame, least_length: int = 7, least_n: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """Each word of the texts with its usual form.

    Words are runs of Latin letters (U+00C0 to U+00FF too, A to Z in lower case) of at least
    ``least_length`` letters that occur ``least_n`` times or more. Words are near if one
    inserted, deleted or replaced letter parts them. A word's ``form`` is its most frequent
    near word, of equal ones the first in code-point order, if that is at least ``ratio``
    times as frequent; else null. ``root`` is the last word that forms lead to, or the word
    itself. Further columns are ``n``, ``n_near`` (near words) and ``form_n``. Null and empty texts
    have no words, repeated rows count each, no rows give no words; other columns are ignored.
    """
    counted = count_words(docs, least_length, text_col).where(F.col("n") >= least_n)
    # Ids ascend with the words, so that the least id is the first word.
    words = stored(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = stored(near_words(words), "near_words")
    usual = F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best"))
    judged = words.join(near, "id", "left").select("*", usual.alias("usual"))
    forms = judged.where("usual IS NOT NULL").select("id", F.col("usual.id").alias("to"))
    # Frequencies grow by the ratio at each step, which bounds the steps; each join doubles them.
    steps = math.log(max(1, words.agg(F.max("n")).first()[0] or 1), ratio)
    forms = stored(forms, "forms")
    roots = forms
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("id").alias("to"), F.col("to").alias("further"))
        roots = stored(roots.join(further, "to", "left").select("id", F.coalesce("further", "to").alias("to")), "roots")
    names = words.select("id", "word")
    return (
        judged.join(forms.join(names.toDF("to", "form"), "to").select("id", "form"), "id", "left")
        .join(roots.join(names.toDF("to", "root"), "to").select("id", "root"), "id", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            (-F.col("usual.minus_n")).alias("form_n"),
        )
    )
