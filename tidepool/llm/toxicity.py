"""Toxicity scores by weak supervision.

Many cheap voters (word lists and typographic patterns) look at every document. A
generative model of their votes estimates, without labels, how often each voter
fires on toxic and on clean text and which voters repeat one another, and turns a
document's votes into a probability. A linear classifier over single terms learns
those probabilities and scores every text.

Labels enter once: a bounded sample of labelled documents shows which terms the word
lists should hold and where the vote model starts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import stored

WORDS = re.compile(r"[^\W\d_]+")

# Insults that need no labels to be known, in English, German, French and Spanish.
KNOWN_INSULTS = """
idiot moron stupid dumb loser scum trash worthless pathetic disgusting
idioten dummkopf trottel abschaum arschloch widerlich versager
imbécile crétin connard salaud ordure débile
imbécil estúpido idiota basura inútil asqueroso cabrón
""".split()

# A term is a word or, marked by a star, a word's first letters: insults are inflected.
PREFIXES = (4, 5, 6, 7, 8)

LEXICONS = 12  # word lists that vote; terms are dealt over them
PATTERNS = 5  # voters on typography and on how many telling words a text holds
VOTERS = LEXICONS + PATTERNS  # at most 2 ** VOTERS different ballots exist

# Bounds of what is learned from labels, whatever the size of the corpus.
LABELLED_SAMPLE = 20_000
MOST_TERMS = 20_000


def terms_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def pattern_votes(text: str, telling: int) -> int:
    """Bits of the pattern voters: shouting, piled-up marks, masked words, two and four telling words."""
    shouting = text.isupper() and len(text) > 20
    piled = "!!!" in text or "?!" in text
    masked = re.search(r"\w[*#@$]{2,}\w", text) is not None
    return shouting | piled << 1 | masked << 2 | (telling >= 2) << 3 | (telling >= 4) << 4


class TermIndex(dict):
    """Positions, in a list of terms, of the terms that a word stands for."""

    def __init__(self, terms: list[str]):
        self.at = {term: i for i, term in enumerate(terms)}
        # Terms that begin alike go to one list, so one word casts one vote. The most
        # frequent eighth of the terms has lists of its own, which err less.
        half = LEXICONS // 2
        self.lexicon = [
            zlib.crc32(term[: PREFIXES[0]].encode()) % half + half * (i * 8 >= len(terms))
            for i, term in enumerate(terms)
        ]

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.at[t] for t in terms_of(word) if t in self.at)
        if len(self) < 1_000_000:
            self[word] = found
        return found

    def hits(self, text: str) -> list[tuple[int, ...]]:
        """The terms of each distinct word that stands for any."""
        return [own for word in set(WORDS.findall(text.lower())) if (own := self[word])]

    def of(self, text: str) -> list[int]:
        return sorted({i for own in self.hits(text) for i in own})

    def ballot(self, text: str) -> int:
        """One bit per voter: the word lists that the text's terms belong to, then the patterns."""
        hits = self.hits(text)
        votes = pattern_votes(text, len(hits)) << LEXICONS
        for i in {i for own in hits for i in own}:
            votes |= 1 << self.lexicon[i]
        return votes


@dataclass
class VoteModel:
    """Two classes of documents, each with its rate of fire per voter.

    ``weight`` discounts voters that fire together beyond what the classes explain.
    """

    prior: float
    rates: np.ndarray  # [clean or toxic, voter]
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on = np.log(self.rates) * self.weight
        off = np.log1p(-self.rates) * self.weight
        fit = votes @ (on - off).T + off.sum(axis=1) + np.log([1 - self.prior, self.prior])
        return 1 / (1 + np.exp(np.clip(fit[:, 0] - fit[:, 1], -500, 500)))


def as_votes(ballots: np.ndarray) -> np.ndarray:
    return (ballots[:, None] >> np.arange(VOTERS) & 1).astype(float)


def fit_votes(ballots: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> VoteModel:
    """Expectation maximisation over the counted ballots.

    ``known`` [clean or toxic, ballot] counts the ballots of labelled documents. They
    hold the two classes in place and weigh as much as all others together. Without
    any, ballots with two or more votes start as toxic.

    Once the classes' rates of fire are settled, the correlation of each two voters
    within a class is measured; a voter whose votes others repeat counts for less.
    """
    votes = as_votes(ballots)
    toxic = np.where(votes.sum(axis=1) > 1, 0.9, 0.1)
    if known.sum():
        toxic = (known[1] + 0.1) / (known.sum(axis=0) + 1)
        known = known * counts.sum() / known.sum()
    for _ in range(rounds):
        mass = np.stack([(1 - toxic) * counts, toxic * counts]) + known
        size = mass.sum(axis=1, keepdims=True)
        rates = (mass @ votes + 0.5) / (size + 1)
        prior = float(np.clip(size[1, 0] / max(size.sum(), 1e-9), 1e-6, 1 - 1e-6))
        model = VoteModel(prior, rates, np.ones(VOTERS))
        toxic = model.posterior(votes)
    shared = np.zeros((VOTERS, VOTERS))
    for own, rate in zip(mass, rates, strict=True):
        spread = (votes - rate) / np.sqrt(rate * (1 - rate))
        shared += (spread * own[:, None]).T @ spread / max(mass.sum(), 1e-9)
    np.fill_diagonal(shared, 0)
    model.weight = 1 / (1 + np.clip(shared, 0, 1).sum(axis=1))
    return model


def _mapped(batches, of):
    for batch in batches:
        yield batch, [of(t.as_py()) for t in pc.fill_null(batch.column("text"), "")]


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms that toxic documents of the labelled sample hold far more often than clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _mapped(batches, lambda text: set(WORDS.findall(text.lower()))):
            seen = {0: Counter(), 1: Counter()}
            for label, own in zip(batch.column("toxic").to_pylist(), words, strict=True):
                seen[label].update({t for w in own for t in terms_of(w)})
            for label, counter in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(counter.keys(), pa.string()),
                        pa.array([n * label for n in counter.values()], pa.int64()),
                        pa.array([n * (1 - label) for n in counter.values()], pa.int64()),
                    ],
                    names=["term", "toxic", "clean"],
                )

    sizes = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic = sizes[0] or 0
    clean = sizes[1] - toxic
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (
        sample.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 5) & (odds > 3))
        .orderBy(F.desc("toxic"), "term")
        .limit(MOST_TERMS)
    )
    terms = [row.term for row in found.select("term").collect()]
    return terms + [w for w in KNOWN_INSULTS if w not in terms]


def vote_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """How many of ``docs`` cast each ballot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TermIndex(terms)
        for _, found in _mapped(batches, index.ballot):
            cast, counts = np.unique(np.array(found, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cast), pa.array(counts)], names=["ballot", "n"])

    return docs.select("text").mapInArrow(run, "ballot long, n long").groupBy("ballot").agg(F.sum("n").alias("n"))


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, text_col: str = "text") -> Column:
        """Chance, 0 to 1, that a text is toxic; null text counts as empty."""
        terms, weights, intercept = self.terms, self.weights, self.intercept

        @F.pandas_udf("double")
        def chance(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = TermIndex(terms)
            for texts in parts:
                margins = np.array([weights[index.of(t)].sum() for t in texts], float) + intercept
                yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

        return chance(F.coalesce(F.col(text_col), F.lit("")))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit voters, vote model and classifier.

    ``labels`` holds (doc_id, toxic 0 or 1), only rows that may be learned from; at
    most ``LABELLED_SAMPLE`` of them, evenly drawn by hash, are used. Votes are
    counted over all of ``docs``. Rows with a null id or label teach nothing, and
    repeated texts teach once. Without labels the known insults alone decide.
    """
    drawn = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_SAMPLE)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(drawn), "doc_id").dropDuplicates(["text"]), "labelled")
    terms = telling_terms(sample)

    everywhere, *labelled = (
        {row.ballot: row.n for row in vote_counts(own, terms).collect()}
        for own in (docs, sample.where("toxic = 0"), sample.where("toxic = 1"))
    )
    ballots = np.array(sorted({b for counts in (everywhere, *labelled) for b in counts}), np.int64)
    counts, *known = ([own.get(b, 0) for b in ballots.tolist()] for own in (everywhere, *labelled))
    model = fit_votes(ballots, np.array(counts, float), np.array(known, float))

    chance = dict(zip(ballots.tolist(), model.posterior(as_votes(ballots)).tolist(), strict=True))

    def believe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TermIndex(terms)
        for batch, found in _mapped(batches, index.of):
            p = [chance.get(index.ballot(text), 0.0) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(p, pa.float64())], names=["found", "p"]
            )

    believed = sample.select("text").mapInArrow(believe, "found array<int>, p double")
    return _fit_classifier(stored(believed, "posteriors"), terms)


def _fit_classifier(believed: DataFrame, terms: list[str]) -> ToxicityModel:
    """Logistic regression on soft labels: each row counts as toxic by p and as clean by 1 - p."""
    size = len(terms)
    vector = F.udf(lambda found: Vectors.sparse(size, found, [1.0] * len(found)), VectorUDT())
    rows = believed.select(vector("found").alias("features"), "p")
    soft = rows.select("features", F.lit(1.0).alias("label"), F.col("p").alias("weight")).union(
        rows.select("features", F.lit(0.0), 1 - F.col("p"))
    )
    if not soft.where("weight > 0").head(1):
        return ToxicityModel(terms, np.full(len(terms), 4.0), -4.0)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, standardization=False).fit(soft)
    return ToxicityModel(terms, np.asarray(fitted.coefficients.toArray()), float(fitted.intercept))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Labels of held-out documents are not read. Null and empty texts get the score of a
    text without any telling term. Repeated rows are scored each; other columns are
    ignored. No rows give no rows.
    """
    model = learn_toxicity(docs, labels.where(~held_out()))
    return docs.select("doc_id", model.score().alias("score")).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_job(spark, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return toxicity(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
