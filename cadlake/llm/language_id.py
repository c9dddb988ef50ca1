"""Names the language of a text by comparing its n-grams with those of known texts.

Two texts are alike if they have many n-grams of one, two and three characters
in common (a blended-spectrum presence kernel: how often an n-gram occurs
doesn't count). Some labelled texts of each language serve as landmarks. A text
is described by its likeness to each landmark (the Nyström approximation of the
kernel), and ridge regression gives each language a score from these values.

Only the fit uses a bounded sample. Whole texts are scored, in batches: the
matrix of n-grams present in each text times that of the landmarks gives all
likenesses at once, and these times the weights give the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import jobs

# The longest n-grams, and the bits by which n-grams are told apart.
SPECTRUM = 3
BITS = 20
# Texts per batch, and characters of one text that are looked at together.
BATCH = 256
SLICE = 1 << 20

# Labelled texts per language in the fit, landmarks among them in all, and the strength of the ridge.
SAMPLE = 500
LANDMARKS = 192
RIDGE = 1e-2

UNKNOWN = "und"
GUESS = "struct<lang: string, score: double>"

_letters: list[np.ndarray] = []


def is_letter(points: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000))
    return _letters[0][points]


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Codes of the n-grams of a text, slice by slice, with repeats.

    Letters are in lower case. All else is a space, as are the ends of the text.
    A text without letters has none.
    """
    for first in range(0, len(text), SLICE):
        # Slices overlap, so that no n-gram is lost between them.
        part = (" " if not first else "") + text[max(first - SPECTRUM + 1, 0):first + SLICE].lower()
        part += " " if first + SLICE >= len(text) else ""
        points = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        points = np.where(is_letter(points), points, 32).astype(np.uint64)
        if (points == 32).all():
            continue
        code = np.zeros(len(points), np.uint64)
        for n in range(SPECTRUM):
            # The code of each n-gram follows from that of the one a character shorter.
            code = (code[:len(points) - n] + points[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            yield (code >> np.uint64(64 - BITS)).astype(np.int32)


def distinct_ngrams(text: str | None) -> np.ndarray:
    """The codes of a text's n-grams, each once."""
    parts = [np.unique(p) for p in ngrams(text or "")]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int32)


@dataclass
class LanguageModel:
    """Landmarks and the weight of each for each language."""

    languages: list[str]
    places: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fitted(cls, texts: list[np.ndarray], labels: list[str]) -> LanguageModel:
        """From the distinct n-grams of labelled texts."""
        languages = sorted(set(labels))
        label = np.array([languages.index(x) for x in labels], int)
        share = max(LANDMARKS // max(len(languages), 1), 1)
        chosen = [k for x in range(len(languages)) for k in np.flatnonzero(label == x)[:share]]
        known = np.unique(np.concatenate([texts[k] for k in chosen])) if chosen else np.zeros(0, np.int32)
        places = np.full(1 << BITS, -1, np.int32)
        places[known] = np.arange(len(known))
        model = cls(languages, places, np.zeros((len(known), len(chosen)), np.float32), np.zeros((0, 0)))
        for column, k in enumerate(chosen):
            model.landmarks[places[texts[k]], column] = 1 / np.sqrt(len(texts[k]))
        likeness = np.concatenate([model.likeness(texts[k:k + BATCH]) for k in range(0, len(texts), BATCH)] or
                                  [np.zeros((0, len(chosen)))]).astype(float)
        # Every language weighs the same, however many texts it has.
        weight = 1 / np.bincount(label, minlength=len(languages))[label]
        wanted = np.eye(len(languages))[label]
        between = likeness[chosen]
        left = likeness.T @ (likeness * weight[:, None]) + RIDGE * (between + between.T) / 2 + 1e-9 * np.eye(len(chosen))
        model.weights = np.linalg.solve(left, likeness.T @ (wanted * weight[:, None])) if chosen else np.zeros((0, len(languages)))
        return model

    def likeness(self, texts: list) -> np.ndarray:
        """The kernel between some texts, as lists of n-gram codes, and all landmarks."""
        present = np.zeros((len(texts), len(self.landmarks)), np.float32)
        for row, codes in zip(present, texts):
            for part in [codes] if isinstance(codes, np.ndarray) else codes:
                found = self.places[part]
                row[found[found >= 0]] = 1
        size = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        return present @ self.landmarks / size

    def guesses(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its score."""
        scores = self.likeness([ngrams(t or "") for t in texts]) @ self.weights
        best = scores.argmax(1) if self.languages else np.zeros(len(texts), int)
        known = [bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [float(np.clip(s[b], 0, 1)) if k else 0.0 for s, b, k in zip(scores, best, known)])


def _distinct(column: pa.Array) -> pa.Array:
    return pa.array([distinct_ngrams(x.as_py()) for x in column], pa.list_(pa.int32()))


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """A model from rows with a text and its language; others are left out.

    About ``SAMPLE`` texts of each language, chosen by a hash of the text, take part.
    """
    jobs.python_ready(labelled)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel.fitted([], [])
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(SAMPLE / n, 1.0))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.filter(place < share[F.col("label")]).select("label", place.alias("place"), F.arrow_udf(_distinct, "array<int>")("text").alias("codes"))
    found = sorted(sample.collect(), key=lambda r: (r.label, r.place))
    return LanguageModel.fitted([np.array(r.codes, np.int32) for r in found], [r.label for r in found])


def guessed(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The language of a text and its score, as a struct.

    Null texts and those without letters have the language ``und`` and score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(GUESS)
    def guess(column: pa.Array) -> pa.Array:
        languages, scores = [], []
        for first in range(0, len(column), BATCH):
            found = shared.value.guesses(column[first:first + BATCH].to_pylist())
            languages += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return guess(text)


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents below ``root``, learnt from four fifths of them."""
    docs = jobs.table(spark, root, "documents")
    held_out = jobs.fold("doc_id", 5) == 0
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), guessed(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
