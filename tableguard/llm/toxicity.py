"""Toxic passages: maximum-scoring segments of word log-odds.

Words are cut to their first letters, which joins inflected forms in most languages. Scripts that
don't part words by spaces give every pair of neighbouring characters instead. Each stem
scores the log of how much likelier it is in toxic documents, with a Dirichlet prior that gives
rare stems the frequencies of all text; every other word scores slightly below zero. All
maximal segments with positive totals are found in one scan. Totals of chance segments follow an
extreme-value law, so a segment's total less log(K * words) is its evidence; a logistic curve
turns the evidence of a text's segments into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped, stored, table

STEM_LETTERS = 5
PRIOR_DOCS = 5.0
LEAST_Z = 3.0
LEAST_ODDS = 1.0
MOST_STEMS = 50_000
SAMPLE_DOCS = 20_000
DECAY = 0.05
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters, with the marks that belong to them.
UNSPACED = "\u0e00-\u0e4e\u0e80-\u0ece\u1000-\u103f\u1780-\u17d3\u3005\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U000323af"
WORD = re.compile(rf"[{UNSPACED}](?=([{UNSPACED}]?))|(?:(?![{UNSPACED}])[^\W\d_])+")
SPACED = re.compile(r"[^\W\d_]+")
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of stems, the score of any other word, K of the extreme-value law, and the curve's slope and offset."""

    scores: dict[str, float]
    other: float
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def stems(text: str) -> list[str]:
    """The first letters of each word; in unspaced scripts each character with the next one, the last of a run alone."""
    text = text.lower()
    if not ANY_UNSPACED.search(text):
        return [w[:STEM_LETTERS] for w in SPACED.findall(text)]
    return [(m[0] + (m[1] or ""))[:STEM_LETTERS] for m in WORD.finditer(text)]


def segments(words: list[str], model: ToxicityModel) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, total), in one pass.

    A segment joins earlier ones when the running total before an earlier one is lower than its
    own and the total after it is lower too. Only scored words are visited: the others between
    them lower the running total in proportion.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
    total, at = 0.0, 0
    for k, word in enumerate(words):
        if word not in model.scores:
            continue
        total += (k - at) * model.other
        at = k + 1
        first, before, total = k, total, total + model.scores[word]
        if total <= before:
            continue
        held = len(found) - 1
        while held >= 0:
            if found[held][2] >= before:
                held -= 1
            elif found[held][3] >= total:
                break
            else:
                first, before = found[held][0], found[held][2]
                del found[held:]
                held = len(found) - 1
        found.append((first, k + 1, before, total))
    return [(a, b, after - before) for a, b, before, after in found]


def evidence(totals: list[float], words: int, scale: float) -> float:
    """What segment totals tell beyond chance in a text of so many words; 0 if none is significant."""
    chance = math.log(scale * max(words, 1) + 1)
    return math.log1p(sum(max(t - chance, 0.0) for t in totals))


def sampled(docs: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, float]]:
    """(text, toxic) of about ``most`` labelled documents of each class, chosen by a hash of the id, and each class's share.

    The chosen ids are as few as the sample, so they go to every task and no text is shuffled. An id labelled
    twice counts twice.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    share = {r["toxic"]: min(1.0, most / r["count"]) for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) / 1_000_000
    part = F.coalesce(*(F.when(F.col("toxic") == k, v) for k, v in share.items()), F.lit(0.0))
    chosen = known.filter(draw < part)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")), share


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from at most about ``most`` documents of either label; ``labels`` are the rows to learn from.

    A document counts for all those of its label that it was drawn from, so the odds are those of all
    labelled documents. Without documents of both labels every text gets the score of no evidence.
    """
    sample, share = sampled(docs, labels, most)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for stem in set(stems(text or "")):
                seen.setdefault(stem, [0, 0])[toxic] += 1
        return pa.record_batch([pa.array(seen), pa.array([c[0] for c in seen.values()]), pa.array([c[1] for c in seen.values()])],
                               ["stem", "clean", "toxic"]) if seen else None

    counts = mapped(sample, count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    held = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = held.get(0, 0), held.get(1, 0)
    if not clean or not toxic:
        counts.unpersist()
        return ToxicityModel({}, -DECAY, offset=-1.0)
    prior = PRIOR_DOCS * (F.col("clean") / share[0] + F.col("toxic") / share[1]) / (clean / share[0] + toxic / share[1]) + 0.5
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (toxic + PRIOR_DOCS)) - F.log(b / (clean + PRIOR_DOCS))
    best = counts.select("stem", "clean", "toxic", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z")).filter(
        (F.col("z") >= LEAST_Z) & (F.col("odds") >= LEAST_ODDS)).orderBy(F.desc("z"), "stem").limit(MOST_STEMS).collect()
    counts.unpersist()
    return calibrated(sample, ToxicityModel({r.stem: r.odds for r in best}, -DECAY), share)


def calibrated(sample: DataFrame, model: ToxicityModel, share: dict[int, float]) -> ToxicityModel:
    """Fit K to the best segments of clean texts, then the logistic curve to both labels, each weighted by 1 / its share."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [stems(t or "") for t in batch["text"].to_pylist()]
        totals = [[s[2] for s in segments(w, model)] for w in words]
        return pa.record_batch([batch["toxic"], pa.array([len(w) for w in words]), pa.array(totals, pa.list_(pa.float64()))],
                               ["toxic", "words", "totals"])

    rows = mapped(sample, measure, "toxic int, words long, totals array<double>").collect()  # the bounded sample
    clean = [r for r in rows if not r.toxic]
    # P(best < x) = exp(-K n exp(-x)): the likeliest K, its exponent being 1 for log-odds.
    scale = len(clean) / max(sum(r.words * math.exp(-max(r.totals, default=0.0)) for r in clean), 1e-9)
    x = np.array([evidence(r.totals, r.words, scale) for r in rows])
    y = np.array([r.toxic for r in rows], float)
    stands_for = np.array([1 / share[r.toxic] for r in rows])
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (stands_for * (y - p)) - 1e-2 * weights
        curve = (design * (stands_for * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return ToxicityModel(model.scores, model.other, scale, max(float(weights[0]), 0.0), float(weights[1]))


def judged(text: str | None, model: ToxicityModel) -> tuple[float, list[list[int]]]:
    """A text's score and its significant segments, [first word, end). NULL is empty and has none."""
    words = stems(text or "")
    found = [s for s in segments(words, model) if evidence([s[2]], len(words), model.scale)]
    x = model.slope * evidence([s[2] for s in found], len(words), model.scale) + model.offset
    return 1 / (1 + math.exp(-max(min(x, 30.0), -30.0))), [[a, b] for a, b, _ in found]


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted, passages) of each row; other columns are ignored.

    NULL and empty texts have no evidence, which gives the lowest score. Repeated rows score alike.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, passages = zip(*(judged(t.as_py(), model) for t in batch["text"]), strict=True)
        return pa.record_batch([batch["doc_id"], pa.array(scores), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                                pa.array(passages, pa.list_(pa.list_(pa.int32())))], ["doc_id", "score", "predicted", "passages"])

    return mapped(docs.select(F.col("doc_id").cast("long"), "text"), score,
                  "doc_id long, score double, predicted int, passages array<array<int>>")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of the rows whose text the model doesn't call toxic."""
    toxic = F.udf(lambda text: judged(text, model)[0] >= 0.5, "boolean", useArrow=True)
    return docs.filter(~toxic("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learned from the labels that aren't held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = fit(docs, labels.filter(~held_out()))
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")
