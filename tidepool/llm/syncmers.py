"""Document fingerprints from closed syncmers, built-in SQL functions only.

A window of words is a closed syncmer when the least of its words, by hash, is its
first or its last. Whether a window is chosen depends on its own words alone, so an
edit elsewhere never moves an anchor, as it may with windows chosen by their
neighbours; equal passages of two texts have equal anchors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 4  # words of a window
KEPT = 64  # least anchors that make the printed fingerprint


def one_row(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often later steps use it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def word_hashes(text: Column) -> Column:
    """Hash of every word, in order; null counts as empty."""
    plain = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def syncmer_anchors(hashes: Column) -> Column:
    """Array of (at, anchor): position and hash of each closed syncmer of a word-hash column.

    Shorter texts than one window have an anchor per word. ``hashes`` must be a plain
    column: each window looks into it.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda first, at: F.struct(
            at.alias("at"),
            F.when(
                F.least(first, F.get(hashes, at + WINDOW - 1))
                <= F.least(*(F.get(hashes, at + i) for i in range(1, WINDOW - 1))),
                F.xxhash64(first, *(F.get(hashes, at + i) for i in range(1, WINDOW))),
            ).alias("anchor"),
        ),
    )
    single = F.transform(hashes, lambda h, at: F.struct(at.alias("at"), h.alias("anchor")))
    return F.when(F.size(hashes) < WINDOW, single).otherwise(F.filter(windows, lambda w: w["anchor"].isNotNull()))


def least_anchors(anchors: Column) -> Column:
    """The ``KEPT`` least distinct anchors: a fixed-size sample of the whole text."""
    return F.slice(F.sort_array(F.array_distinct(anchors["anchor"])), 1, KEPT)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbered(anchors: Column) -> Column:
    """Array of (id, at): an anchor's second and later places in a text get ids of their own."""

    def number(places: Column, keys: Column) -> Column:
        return F.transform(
            places,
            lambda a, i: F.struct(
                F.when(
                    F.get(keys, i - 1) == a["anchor"],
                    F.xxhash64(a["anchor"], i - F.array_position(keys, a["anchor"])),
                )
                .otherwise(a["anchor"])
                .alias("id"),
                a["at"].alias("at"),
            ),
        )

    places = F.sort_array(F.transform(anchors, lambda a: F.struct(a["anchor"].alias("anchor"), a["at"].alias("at"))))
    return _let(places, lambda p: _let(p["anchor"], lambda keys: number(p, keys)))


def _matches(one: Column, other: Column) -> Column:
    """Array of (a, b): the places of each common anchor in both texts, in the first one's order."""

    def tagged(anchors: Column, side: int) -> Column:
        return F.transform(
            _numbered(anchors),
            lambda x: F.struct(x["id"].alias("id"), F.lit(side).alias("side"), x["at"].alias("at")),
        )

    def pairs(both: Column) -> Column:
        found = F.transform(
            both,
            lambda x, i: F.when(
                (x["side"] == 1) & (F.get(both, i - 1)["id"] == x["id"]),
                F.struct(F.get(both, i - 1)["at"].alias("a"), x["at"].alias("b")),
            ),
        )
        return F.sort_array(F.filter(found, lambda x: x.isNotNull()))

    return _let(F.sort_array(F.concat(tagged(one, 0), tagged(other, 1))), pairs)


def _in_order(matches: Column) -> Column:
    """Most matches whose blocks follow each other in both texts.

    A block is a run of matches at one distance between the texts.
    """

    def blocks(m: Column) -> Column:
        shift = lambda i: F.get(m, i)["b"] - F.get(m, i)["a"]
        at = F.transform(m, lambda x, i: F.when(F.coalesce(shift(i) != shift(i - 1), F.lit(True)), i))
        return F.filter(at, lambda i: i.isNotNull())

    def chain(m: Column, starts: Column) -> Column:
        runs = F.transform(
            starts,
            lambda first, k: F.struct(
                F.get(m, first)["b"].alias("start"),
                F.get(m, F.coalesce(F.get(starts, k + 1), F.size(m)) - 1)["b"].alias("end"),
                (F.coalesce(F.get(starts, k + 1), F.size(m)) - first).alias("n"),
            ),
        )
        none = F.array().cast("array<struct<end:int,best:int>>")
        before = lambda done, run: F.array_max(F.filter(done, lambda d: d["end"] < run["start"])["best"])
        add = lambda done, run: F.concat(
            done, F.array(F.struct(run["end"].alias("end"), (run["n"] + F.coalesce(before(done, run), F.lit(0))).alias("best")))
        )
        return F.aggregate(runs, none, add, lambda done: F.coalesce(F.array_max(done["best"]), F.lit(0)))

    return _let(matches, lambda m: _let(blocks(m), lambda starts: chain(m, starts)))


def likeness(one: Column, other: Column) -> Column:
    """Share of anchors that two texts have in common and in the same order, 0 to 1.

    Two empty texts give 1.
    """
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(_let(_in_order(_matches(one, other)), lambda n: n / (total - n)))


def as_text(sample: Column) -> Column:
    """A sample as a string, 16 hex digits an anchor."""
    return F.array_join(F.transform(sample, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def with_fingerprint(docs: DataFrame, text_col: str, to: str) -> DataFrame:
    """Add ``to``, the array of all of a text's anchors with their positions.

    Equal texts have equal arrays, and so have texts that differ in white space only.
    Null and empty texts have none. Each row is handled alone: repeated rows, no rows
    and further columns need no care.
    """
    hashed = one_row(docs, "_hashes", word_hashes(F.col(text_col)))
    return one_row(hashed, to, syncmer_anchors(F.col("_hashes"))).drop("_hashes")
