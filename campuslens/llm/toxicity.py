"""Toxicity scores learned by weak supervision.

Many voters (``toxicity_voters``) each call a text toxic or clean, or abstain; some of
them look for markers that a bounded sample of labelled texts has shown.  A
generative label model estimates how reliable each voter is, and how far voters
repeat each other, from how often they agree over the whole corpus; labelled
documents take part as one more voter.  Its posterior labels train a linear classifier
on the votes, which scores every text.

Only counts of vote patterns reach the driver.  Their number does not grow with the
corpus once the patterns that the voters can form have been seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.item_automaton import words_of
from campuslens.llm.toxicity_voters import VOTERS, markers, votes
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

THRESHOLD = 0.7
#: How often a stated label is taken to be right before the data say more.
LABEL_ACCURACY = 0.97
ROUNDS = 30
#: Labelled documents of each class that markers are learned from, at most.
SAMPLE_DOCUMENTS = 10_000
#: Markers kept, at most: those with the strongest evidence.
MAX_MARKERS = 5_000
#: Least evidence for a marker (log-likelihood ratio) and least lift over clean texts.
MIN_EVIDENCE, MIN_LIFT = 16.0, 10.0


class Classifier(NamedTuple):
    markers: frozenset[bytes]
    intercept: float
    if_toxic: tuple[float, ...]  # weight of each voter's vote "toxic"
    if_clean: tuple[float, ...]


def vote(text: Column, learned: frozenset[bytes]) -> Column:
    """The votes of all voters on a text, as an array of 1, 0 and -1."""
    run = lambda texts: pa.array([votes(t.as_py(), learned) for t in texts], pa.list_(pa.int32()))
    return F.arrow_udf(run, "array<int>")(text.cast("binary"))


def toxic_markers(docs: DataFrame, truth: DataFrame) -> frozenset[bytes]:
    """Words and stems far more frequent in toxic than in clean texts, from a bounded sample.

    ``docs`` has (id, text), ``truth`` (id, label) with label 1 or -1.
    """
    some = lambda label, toxic: truth.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(
        SAMPLE_DOCUMENTS).select("id", F.lit(toxic).alias("toxic"))
    sample = some(1, 1).unionByName(some(-1, 0))
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return frozenset()
    run = lambda texts: pa.array([list(markers(words_of(t.as_py()))) for t in texts], pa.list_(pa.binary()))
    held = docs.join(F.broadcast(sample), "id").select(
        "toxic", F.explode(F.arrow_udf(run, "array<binary>")(F.col("text").cast("binary"))).alias("marker"))
    t, c = F.col("t"), F.col("c")
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen * (n1 + n0) / ((t + c) * of))).otherwise(0.0)
    evidence = 2 * (part(t, n1) + part(c, n0))
    counts = held.groupBy("marker").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    strong = counts.filter((t + 0.5) / (n1 + 1) >= MIN_LIFT * (c + 0.5) / (n0 + 1)).withColumn(
        "evidence", evidence).filter(F.col("evidence") >= MIN_EVIDENCE)
    best = strong.orderBy(F.desc("evidence"), "marker").limit(MAX_MARKERS).select("marker").collect()
    return frozenset(bytes(r.marker) for r in best)


def label_model(patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that texts of each (votes, label) pattern are toxic.

    ``labels`` holds 1, -1 or 0 for toxic, clean or not labelled.  Expectation
    maximisation over each voter's chance of each vote (abstaining included) given the
    truth; a voter counts the less, the more it correlates with others in a class.
    """
    majority = np.sign(patterns.sum(axis=1))
    sure = np.where(labels != 0, labels, majority)
    toxic = 0.5 + (LABEL_ACCURACY - 0.5) * sure
    for _ in range(ROUNDS):
        log_odds = np.log((counts @ toxic + 1) / (counts @ (1 - toxic) + 1))
        evidence, overlap = np.zeros(patterns.shape), np.zeros((patterns.shape[1],) * 2)
        for belief in (toxic, 1 - toxic):
            weight = counts * belief
            sign = 1 if belief is toxic else -1
            for value in (1, 0, -1):
                chance = (weight @ (patterns == value) + 1) / (weight.sum() + 3)
                evidence += sign * (patterns == value) * np.log(chance)
            # Doubtful patterns would make voters look alike that only agree on the truth.
            own = counts * (belief > 0.5)
            centred = patterns - own @ patterns / max(own.sum(), 1e-9)
            spread = (centred * own[:, None]).T @ centred
            scale = np.sqrt(np.outer(np.diag(spread), np.diag(spread)))
            overlap += np.divide(spread, scale, out=np.zeros_like(spread), where=scale > 1e-9) / 2
        np.fill_diagonal(overlap, 0)
        log_odds = log_odds + evidence @ (1 / (1 + np.abs(overlap).sum(axis=1)))
        log_odds += labels * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        toxic = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return toxic


def linear_weights(patterns: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on the votes, by Newton steps with a small penalty on the weights.

    Returns the intercept, the weights of "toxic" and those of "clean" votes.
    """
    x = np.hstack([np.ones((len(patterns), 1)), patterns == 1, patterns == -1]).astype(float)
    penalty = np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (toxic - p)) - penalty @ w
        w += np.linalg.solve((x * (counts * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty, slope)
    return w


def learn(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Classifier]:
    """The votes (id, votes) on ``docs`` (id, text) and a classifier learned from them.

    ``labels`` has (id, toxic 0 or 1).  A document with several labels counts by
    their mean, as unlabelled if they are even.  NULL labels are passed over.
    """
    run = new_run_dir(docs.sparkSession, "toxicity")
    truth = labels.dropna().groupBy("id").agg(F.signum(F.avg(2 * F.col("toxic") - 1)).cast("int").alias("label"))
    learned = toxic_markers(docs, truth)
    voted = written(docs.select("id", vote(F.col("text"), learned).alias("votes")), f"{run}/votes")
    rows = (voted.join(truth, "id", "left").groupBy("votes", F.coalesce("label", F.lit(0)).alias("label"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    patterns = np.array([r.votes for r in rows], int).reshape(len(rows), len(VOTERS))
    stated, counts = np.array([r.label for r in rows], int), np.array([r.n for r in rows], float)
    w = linear_weights(patterns, label_model(patterns, stated, counts), counts).tolist()
    half = len(VOTERS) + 1
    return voted, Classifier(learned, w[0], tuple(w[1:half]), tuple(w[half:]))


def score(voted: Column, model: Classifier) -> Column:
    """The probability of toxicity given an array of votes."""
    total = F.lit(model.intercept)
    for n, (if_toxic, if_clean) in enumerate(zip(model.if_toxic, model.if_clean)):
        total = total + F.when(voted[n] == 1, if_toxic).when(voted[n] == -1, if_clean).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the learner to measure it by."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def _known(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text, ...) without those scored at ``threshold`` or more.

    NULL and empty texts are scored as texts without insults.
    """
    _, model = learn(_texts(docs), _known(labels))
    return docs.filter(score(vote(F.col("text"), model.markers), model) < threshold)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = _texts(read_table(spark, data_dir, "documents"))
    voted, model = learn(docs, _known(read_table(spark, data_dir, "labels")))
    scored = voted.withColumn("score", score(F.col("votes"), model))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
