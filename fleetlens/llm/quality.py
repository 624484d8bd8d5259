"""Quality grades of texts by ordinal regression: one weight for each hashed feature, ordered thresholds between grades.

The chance that a text's grade is at least k is the logistic function of its
weighted features minus threshold k.  All grades share the weights, so that
rare grades learn from the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.gru import sigmoid

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 16


class Hashed:
    """Turns texts into hashed features: tokens, their shapes, and how much repeats."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, int]] = {}

    @staticmethod
    def bucket(name: str) -> int:
        return xxhash.xxh3_64_intdigest(name) % BUCKETS

    def _learn(self, token: str) -> tuple[int, int]:
        shape = "lower" if token.islower() else "title" if token.istitle() else "upper" if token.isupper() else "digits" if token.isdigit() else token[:3]
        return self.bucket(token.lower()), self.bucket("shape " + shape)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values; tokens and shapes each have length 1 together."""
        if len(self.known) > 300_000:
            self.known.clear()
        counts = Counter(TOKEN.findall(text))
        for t in set(counts).difference(self.known):
            self.known[t] = self._learn(t)
        many = np.fromiter(counts.values(), np.float32, len(counts))
        pairs = np.array([self.known[t] for t in counts], np.int64).reshape(-1, 2)
        held, which = np.unique(pairs[:, 1], return_inverse=True)
        shapes = np.bincount(which, many, len(held))
        lines = [line for line in text.split("\n") if line.strip()]
        repeats = [("lines", len(lines), len(set(lines))), ("tokens", sum(counts.values()), len(counts))]
        rest = [self.bucket(f"{name} repeat {10 * (n - distinct) // max(n, 1)}") for name, n, distinct in repeats]
        rest.append(self.bucket(f"length {len(text).bit_length()}"))
        unit = lambda v: v / max(float(np.sqrt((v**2).sum())), 1e-9)
        return np.concatenate([pairs[:, 0], held, rest]).astype(np.int32), np.concatenate([unit(np.sqrt(many)), unit(shapes), np.full(len(rest), 0.5)]).astype(np.float32)


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending: the chance of a grade of at least k + 1 is sigmoid(score - thresholds[k])


def train(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, top: int, steps: int = 1500, batch: int = 128, rate: float = 0.2, shrink: float = 1e-5, seed: int = 0) -> GradeModel:
    """Maximum likelihood by AdaGrad; thresholds are kept in order through positive gaps."""
    weights, size = np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-3, np.float32)
    share = np.array([np.clip((grades >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, top + 1)])
    at = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    start, gaps, moved = at[0], np.log(np.maximum(np.diff(at), 1e-3)), np.full(top, 1e-3)
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        rows = rng.integers(0, len(grades), batch)
        where, values = np.concatenate([features[r][0] for r in rows]), np.concatenate([features[r][1] for r in rows])
        owner = np.repeat(np.arange(batch), [len(features[r][0]) for r in rows])
        score = np.bincount(owner, values * weights[where], batch)
        cuts = start + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        at_least = np.concatenate([np.ones((batch, 1)), sigmoid(score[:, None] - cuts), np.zeros((batch, 1))], 1)
        slope = at_least * (1 - at_least)
        y, each = grades[rows], np.arange(batch)
        chance = np.maximum(at_least[each, y] - at_least[each, y + 1], 1e-6)
        d_score = -(slope[each, y] - slope[each, y + 1]) / chance / batch
        d_cuts = np.zeros((batch, top + 2))
        d_cuts[each, y] += slope[each, y] / chance / batch
        d_cuts[each, y + 1] -= slope[each, y + 1] / chance / batch
        d_cuts = d_cuts[:, 1:-1].sum(0)
        g = np.bincount(where, values * d_score[owner], BUCKETS).astype(np.float32) + shrink * weights
        size += g**2
        weights -= rate * g / np.sqrt(size)
        d = np.array([d_cuts.sum(), *(np.exp(gaps[i]) * d_cuts[i + 1 :].sum() for i in range(top - 1))])
        moved += d**2
        step = 0.05 * d / np.sqrt(moved)
        start, gaps = start - step[0], gaps - step[1:]
    return GradeModel(weights, start + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, text: str = "text", key: str = "doc_id", grade: str = "grade", max_texts: int = 6000) -> GradeModel:
    """Learn from texts rated 0, 1, 2 ...; at most ``max_texts`` of them, chosen by a hash of their key.

    Null keys and ratings are left out, and of several ratings of a key the
    lowest holds.  With no more than one grade in the ratings, every text gets that grade.
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col(grade).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(grade).cast("int").alias("_grade"))
    chosen = rated.orderBy(F.xxhash64("_key"), "_key").limit(max_texts)
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    sample = source.join(F.broadcast(chosen), "_key").select("_grade", "_text")  # at most max_texts rows of two numbers

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Hashed()
        for batch in batches:
            found = [hashed.of(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1))], names=["grade", "buckets", "amounts"]
            )

    rows = sorted((r["grade"], bytes(r["buckets"]), bytes(r["amounts"])) for r in sample.mapInArrow(describe, "grade int, buckets binary, amounts binary").collect())
    grades = np.array([r[0] for r in rows], np.int64)
    if len(set(grades.tolist())) < 2:
        only = int(grades[0]) if len(grades) else 0
        return GradeModel(np.zeros(BUCKETS, np.float32), np.array([-50.0] * only + [50.0]))
    return train([(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for _, b, v in rows], grades, int(grades.max()))


def grade_texts(docs: DataFrame, model: GradeModel, at_least: int = 1, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, ``expected_grade``, and ``p_good``: the chance of a grade of ``at_least``.

    Null texts are graded as empty ones.
    """
    keep = list(keep)
    source = docs.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)), F.col(text).alias("_text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("expected_grade", T.DoubleType()), T.StructField("p_good", T.DoubleType())])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Hashed()
        for batch in batches:
            found = [hashed.of(t.as_py() or "") for t in batch.column(len(keep))]
            scores = np.array([float(model.weights[w] @ v) for w, v in found])
            tails = sigmoid(scores[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tails.sum(1)), pa.array(tails[:, at_least - 1])], names=schema.fieldNames())

    return source.mapInArrow(grade, schema).select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)), "expected_grade", "p_good")
