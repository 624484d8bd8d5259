"""Toxicity scores: a recurrent network over word and character inputs of all overlapping windows.

The network (``gru``) reads windows of words.  It learns a vector for every
word and group of characters, and is told their evidence besides: how much each (by its hash)
speaks for toxicity or against it, counted by Spark over the toxic and clean texts
of a bounded sample.  Its training texts get evidence counted on the other half
of the sample, so that it learns how far to trust evidence on texts that were
not counted.

A text's score is that of its highest window.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import gru

WORD = re.compile(r"\w+")
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Pseudo-texts at the common rate that are added to every count.
PRIOR = 4.0
#: For each word: its own evidence, and the highest, lowest and mean of its characters.
INPUTS = 4
#: Windows that a task gathers before they pass through the network.
WAITING = 4096
#: Distinct words whose inputs a task remembers at a time.
REMEMBERED = 200_000


class Vocabulary:
    """Numbers the distinct words of texts."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.known[""]  # number 0 fills up short windows

    def windows(self, text: str) -> np.ndarray:
        """All windows of a text, as numbers of words: (windows, WINDOW).  A text without words has one, of empty words."""
        words = WORD.findall(text.lower())
        ids = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        windows = max(1, math.ceil((len(ids) - WINDOW) / STRIDE) + 1)
        ids = np.pad(ids, (0, (windows - 1) * STRIDE + WINDOW - len(ids)))
        return np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STRIDE]

    def words(self, evidence: np.ndarray, start: int = 0) -> gru.Words:
        """The words from number ``start`` on, with their evidence."""
        listed = islice(self.known, start, None)
        return gru.Words.joined([_with_evidence(gru.Words.of(some), evidence) for some in iter(lambda: list(islice(listed, 20_000)), [])])


def _with_evidence(words: gru.Words, evidence: np.ndarray) -> gru.Words:
    each, first = evidence[words.parts], words.starts[:-1]
    own, mean = each[first], (np.add.reduceat(each, first) - each[first]) / words.groups()
    each[first] = 0
    return replace(words, given=np.stack([own, np.maximum.reduceat(each, first), np.minimum.reduceat(each, first), mean], 1).astype(np.float32))


@dataclass(frozen=True)
class ToxicityModel:
    evidence: np.ndarray
    network: gru.Params


def _evidence(clean: np.ndarray, toxic: np.ndarray, known: np.ndarray, rate: float) -> np.ndarray:
    """Log-odds of toxicity, above or below the common rate, where a word or group of characters occurs; 0 if it isn't ``known``."""
    share = (toxic + PRIOR * rate) / (clean + toxic + PRIOR)
    return np.where(known, (np.log(share / (1 - share)) - math.log(rate / (1 - rate))) / 4, 0).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", max_texts: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_texts`` labelled texts are used, chosen by a hash of their
    key; this bounds the model, not what it scores.  Words and groups of characters in
    fewer than 3 of them give no evidence, but are learned from.  Equal
    texts count once.  Where a key has several labels the highest holds; null
    labels and keys are left out.  Without texts of both kinds every score is
    the share of toxic labels.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
    chosen = marks.orderBy(F.xxhash64("_key"), "_key").limit(max_texts)
    sample = (
        docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "_key")  # at most max_texts rows of two numbers
        .groupBy(F.xxhash64("_text").alias("_half"))
        .agg(F.max("_label").alias("_label"), F.first("_text").alias("_text"))
        .select("_label", F.pmod("_half", F.lit(2)).cast("int").alias("_half"), "_text")
        .checkpoint()
    )
    sizes = {(r["_label"], r["_half"]): r["count"] for r in sample.groupBy("_label", "_half").count().collect()}
    toxic, every = sum(n for (is_toxic, _), n in sizes.items() if is_toxic), sum(sizes.values())
    rate = min(max(toxic / max(every, 1), 1e-3), 0.999)
    if toxic in (0, every):
        network = gru.new_network(INPUTS)
        network["w"][:], network["c"][:] = 0, math.log(rate / (1 - rate))
        return ToxicityModel(np.zeros(gru.HASHES, np.float32), network)

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, gru.HASHES), np.int64)
        for batch in batches:
            for is_toxic, half, t in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[2 * half + is_toxic, gru.Words.of(sorted({"", *WORD.findall(t.lower())})).parts] += 1  # once a text
        met = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c[met]) for c in counts)], names=["part", *kinds])

    kinds = ["c0", "t0", "c1", "t1"]
    sums = sample.mapInArrow(count_parts, "part long, c0 long, t0 long, c1 long, t1 long").groupBy("part").agg(*(F.sum(k).alias(k) for k in kinds)).toArrow()
    counts = np.zeros((4, gru.HASHES), np.int64)  # one row a hash at most
    counts[:, sums["part"].to_numpy()] = [sums[k].to_numpy() for k in kinds]
    known = counts.sum(0) >= 3
    other = {half: _evidence(*counts[2 - 2 * half : 4 - 2 * half], known, rate) for half in (0, 1)}

    network = gru.train(*_lessons(sample, other, rate))
    return ToxicityModel(_evidence(counts[0] + counts[2], counts[1] + counts[3], known, rate), network)


def _lessons(sample: DataFrame, evidence: dict[int, np.ndarray], rate: float) -> tuple[gru.Words, np.ndarray, np.ndarray, np.ndarray]:
    """What ``gru.train`` learns from: words, windows, where each text's windows begin, and labels.

    Each half of the sample gets its ``evidence``.  Texts and dictionaries are let go half by half; none is left when learning begins.
    """
    words, windows, sizes, labels, before = [], [], [], [], 0
    for half, found in evidence.items():
        vocabulary = Vocabulary()
        texts = sample.where(F.col("_half") == half).orderBy("_text").select("_text", "_label").toLocalIterator()
        flat = array("i")
        for text, label in texts:
            own = vocabulary.windows(text)
            flat.frombytes((own + before).astype(np.int32).tobytes())
            sizes.append(len(own))
            labels.append(label)
        windows.append(np.frombuffer(flat, np.int32).reshape(-1, WINDOW))
        words.append(vocabulary.words(found))
        before += len(words[-1].given)
    unknown = len(labels) // 50 + 1  # texts of unknown words are as often toxic as any
    windows.append(np.zeros((unknown, WINDOW), np.int32))
    first = np.cumsum([0, *sizes, *[1] * unknown])
    return gru.Words.joined(words), np.concatenate(windows), first, np.array(labels + [rate] * unknown, np.float32)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the toxicity from 0 to 1 of every whole text, replacing a column of that name.

    Null and empty texts get the score of a window without words.
    """
    kept = [c for c in docs.columns if c != out]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(out, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, projected = Vocabulary(), np.zeros((0, 0), np.float32)
        waiting: list[np.ndarray] = []
        owners: list[int] = []

        def read(highest: np.ndarray) -> None:
            """Pass the waiting windows through the network; words met for the first time are projected for all later ones."""
            nonlocal projected
            if len(words.known) > len(projected):
                new = words.words(model.evidence, len(projected))
                own = gru.project(model.network, new.inputs(model.network["E"]))
                projected = np.concatenate([projected, own]) if len(projected) else own
            if waiting:
                np.maximum.at(highest, np.repeat(owners, [len(w) for w in waiting]), gru.logits(model.network, projected, np.concatenate(waiting)))
            waiting.clear()
            owners.clear()
            if len(words.known) > REMEMBERED:
                words.forget()
                projected = projected[:0]

        for batch in batches:
            highest, held = np.full(batch.num_rows, -np.inf), 0
            for row, t in enumerate(batch.column(batch.schema.get_field_index(text))):
                waiting.append(words.windows(t.as_py() or ""))
                owners.append(row)
                held += len(waiting[-1])
                if held >= WAITING:
                    read(highest)
                    held = 0
            read(highest)
            scores = pa.array(gru.sigmoid(highest))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, out])

    return docs.select(*docs.columns).mapInArrow(score, schema)
