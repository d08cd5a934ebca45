"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels confirm toxic documents but a missing or zero label proves
nothing, so the classifiers are trained by non-negative
positive-unlabelled learning: the risk of the unlabelled text is
corrected by the share of toxic documents (the class prior), and the
corrected part is kept from falling below zero.

A text is described by how many of its words are, or begin with, one of
the *telling units*: whole words and word beginnings that confirmed
toxic documents use far more than unlabelled ones. Beginnings catch the
inflected and compounded forms of an abusive stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import ALPHANUMERIC, byte_sums, span_hashes, split_words, text_blocks

POSITIVE_SAMPLE = 3_000     # confirmed toxic documents to learn from, at most
UNLABELLED_SAMPLE = 12_000  # unlabelled documents to learn from, at most
CLASSIFIERS = 3             # each learns from all confirmed documents and its own share of the others
TOXIC_SCORE = 0.7           # from this score on a document counts as toxic

BEGINNINGS = (4, 5, 6, 7, 8)  # lengths, in bytes, of the word beginnings that are looked at
LEAST_DOCUMENTS = 3        # a telling unit occurs in so many confirmed documents,
LEAST_SHARE = 0.02         # ... in this share of them, so that copies of one text do not teach its words,
LEAST_SURPLUS = 6.0        # ... and exceeds its usual rate by so many standard errors
MOST_UNITS = 400           # units that a classifier uses, the most telling first
MOST_PERCENT = 3.0         # rates are clipped here, so that a short text with one hit is no outlier


@dataclass
class Classifier:
    units: np.ndarray    # sorted hashes of the telling units
    weights: np.ndarray  # of the rate of each unit, in percent of the words
    any_weight: float    # of the percentage of words with any telling unit
    bias: float


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(units, text, n_words): hashes of every word and its beginnings (0: too short), one row per word."""
    words = split_words(texts, ALPHANUMERIC)
    sums = byte_sums(words.content, fold_case=True)
    units = np.zeros((len(words.starts), len(BEGINNINGS) + 1), dtype=np.uint64)
    units[:, 0] = words.hashes ^ np.uint64(0x5851F42D4C957F2D)
    for place, length in enumerate(BEGINNINGS, 1):
        long_enough = words.ends - words.starts >= length
        starts = words.starts[long_enough]
        units[long_enough, place] = span_hashes(sums, starts, starts + length)
    return units, words.text_of_word(), np.diff(words.first)


def unit_rates(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """Per text the clipped rate of each wanted unit and, last, of words with any of them, in percent."""
    units, text, n_words = word_units(texts)
    rates = np.zeros((len(n_words), len(wanted) + 1), dtype=np.float32)
    if len(wanted) == 0 or len(units) == 0:
        return rates
    table = np.zeros(1 << 16, dtype=bool)  # most units fail on their low bits alone
    table[wanted & np.uint64(0xFFFF)] = True
    word, kind = np.nonzero(table[units & np.uint64(0xFFFF)])
    found = units[word, kind]
    place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
    hit = wanted[place] == found
    word, place = word[hit], place[hit]
    np.add.at(rates, (text[word], place), 1)
    np.add.at(rates, (text[np.unique(word)], len(wanted)), 1)
    return np.minimum(100 * rates / np.maximum(n_words, 1)[:, None], MOST_PERCENT)


def rates_by_part(texts: pa.Array, wanted: np.ndarray, rows: int = 200) -> Iterator[np.ndarray]:
    """``unit_rates`` of a few texts at a time, which bounds memory."""
    for begin in range(0, len(texts), rows):
        yield unit_rates(texts.slice(begin, rows), wanted)


def rate_moments(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of every wanted unit's rate over the texts."""
    total, squares = np.zeros(len(wanted)), np.zeros(len(wanted))
    for rates in rates_by_part(texts, wanted):
        total += rates[:, :-1].sum(0)
        squares += (rates[:, :-1] ** 2).sum(0)
    mean = total / len(texts)
    return mean, np.maximum(squares / len(texts) - mean ** 2, 0)


def telling_units(toxic: pa.Array, unlabelled: pa.Array) -> np.ndarray:
    """Units that the confirmed texts use far more than the unlabelled ones, sorted by hash."""
    held = [np.unique(word_units(toxic.slice(row, 1))[0]) for row in range(len(toxic))]
    frequent = []
    for part in range(16):  # a sixteenth of all units at a time
        found, count = np.unique(np.concatenate([units[units % 16 == part] for units in held]), return_counts=True)
        frequent.append(found[(found != 0) & (count >= max(LEAST_DOCUMENTS, LEAST_SHARE * len(toxic)))])
    wanted = np.sort(np.concatenate(frequent))
    ours, our_variance = rate_moments(toxic, wanted)
    usual, usual_variance = rate_moments(unlabelled, wanted)
    surplus = (ours - usual) / np.sqrt((usual_variance + our_variance / len(toxic) + 1e-4) / len(toxic))
    order = np.lexsort((wanted, -surplus))[:MOST_UNITS]
    return np.sort(wanted[order[surplus[order] >= LEAST_SURPLUS]])


def fit_non_negative(features: np.ndarray, positive: np.ndarray, prior: float,
                     steps: int = 500, rate: float = 0.3, penalty: float = 1e-3) -> np.ndarray:
    """Weights (bias last) of a logistic classifier under the non-negative positive-unlabelled risk.

    The risk is ``prior * loss(positives as toxic)`` plus the clean part
    ``loss(unlabelled as clean) - prior * loss(positives as clean)``.
    When the clean part falls below zero, the step goes against it.
    """
    features = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    known, unknown = features[positive], features[~positive]
    weights = np.zeros(features.shape[1], dtype=features.dtype)
    weights[-1] = np.log(prior / (1 - prior))
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_known, at_unknown = known @ weights, unknown @ weights
        clean_risk = np.logaddexp(0, at_unknown).mean() - prior * np.logaddexp(0, at_known).mean()
        toxic_side = -prior * (1 / (1 + np.exp(at_known))) @ known / len(known)
        clean_side = ((1 / (1 + np.exp(-at_unknown))) @ unknown / len(unknown)
                      - prior * (1 / (1 + np.exp(-at_known))) @ known / len(known))
        gradient = toxic_side + clean_side if clean_risk >= 0 else -clean_side
        gradient[:-2] += penalty * weights[:-2]
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= rate / np.sqrt(step) * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train_share(rows: pd.DataFrame) -> pd.DataFrame:
    """One classifier from the rows of one share (text, positive, prior)."""
    rows = rows.drop_duplicates(["text", "positive"])
    prior = float(rows["prior"].iloc[0])
    positive = rows["positive"].to_numpy(dtype=bool)
    texts = pa.array(rows["text"], pa.large_string())
    units = np.zeros(0, dtype=np.uint64)
    weights = np.array([0.0, np.log(prior / (1 - prior))])
    if positive.any() and not positive.all():
        units = telling_units(texts.filter(pa.array(positive)), texts.filter(pa.array(~positive)))
        weights = fit_non_negative(np.concatenate(list(rates_by_part(texts, units))), positive, prior).astype(float)
    return pd.DataFrame({"units": [units.astype(np.int64).tolist()], "weights": [weights.tolist()]})


def train(documents: DataFrame, labels: DataFrame, seed: int = 9) -> list[Classifier]:
    """Classifiers from ``documents`` (doc_id, text) and the toxic ids among ``labels`` (doc_id, toxic).

    Pass only rows that may be learned from. The class prior is the
    toxic share of the labelled ids. The samples are bounded by
    POSITIVE_SAMPLE and UNLABELLED_SAMPLE and drawn by a hash of the id,
    so reruns agree. Without a confirmed example there is no classifier.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("long"))).first()
    if not toxic:
        return []
    prior = min(max(toxic / total, 1e-3), 0.5)
    order = F.xxhash64("doc_id", F.lit(seed))
    positives = known.where("toxic = 1").select("doc_id", F.lit(True).alias("positive")).orderBy(
        order, "doc_id").limit(POSITIVE_SAMPLE)
    unlabelled = documents.where("doc_id is not null").select("doc_id", F.lit(False).alias("positive")).distinct().orderBy(
        order, "doc_id").limit(UNLABELLED_SAMPLE)
    # At most POSITIVE_SAMPLE + UNLABELLED_SAMPLE ids are broadcast.
    sample = documents.select("doc_id", "text").join(F.broadcast(positives.unionByName(unlabelled)), "doc_id")
    own_share = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(CLASSIFIERS)).cast("int")
    shares = F.when(F.col("positive"), F.lit(list(range(CLASSIFIERS)))).otherwise(F.array(own_share))
    fitted = sample.select("text", "positive", F.explode(shares).alias("share"), F.lit(prior).alias("prior")).groupBy(
        "share").applyInPandas(train_share, "units array<long>, weights array<double>").collect()
    return [Classifier(np.array(row["units"], dtype=np.int64).astype(np.uint64), np.array(row["weights"][:-2]),
                       row["weights"][-2], row["weights"][-1]) for row in fitted]


def scores_of(texts: pa.Array, models: list[Classifier]) -> np.ndarray:
    """The mean probability of being toxic over the classifiers; 0 without any."""
    total = np.zeros(len(texts))
    for model in models:
        rates = unit_rates(texts, model.units)
        total += 1 / (1 + np.exp(-(rates[:, :-1] @ model.weights + rates[:, -1] * model.any_weight + model.bias)))
    return total / max(len(models), 1)


def toxicity_scores(documents: DataFrame, models: list[Classifier]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``documents``.

    Null and empty texts get the score of a text without telling units;
    without any classifier every score is 0. Repeated rows are each
    scored. Further columns are left out.
    """
    def score(batches):
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores_of(batch.column("text"), models))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def is_held_out(folds: int, fold: int):
    """True for documents kept out of all learning, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them, by id, is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = is_held_out(3, 1)
    models = train(documents.where(~held_out), labels.where(~held_out))
    return toxicity_scores(documents, models).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, models: list[Classifier]) -> DataFrame:
    """The documents whose score stays below TOXIC_SCORE, with all their columns."""
    def keep(batches):
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(scores_of(batch.column("text"), models) < TOXIC_SCORE))

    return documents.mapInArrow(keep, documents.schema)
