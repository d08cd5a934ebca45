"""Document quality from labelled lines: content or boilerplate.

A linear-chain conditional random field labels the lines of each text by
the Viterbi algorithm; a document stays if enough of its words stand in
content lines. Lines have no labels to learn from, but documents do:
lines of good documents count as content, and in bad documents the model
itself picks the boilerplate, round by round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.chains import best_labels, forward_backward, label_transitions
from stratus.llm.words import byte_sums, scramble, shingle_hashes, span_hashes, split_words, text_blocks

SAMPLE = 2_500            # labelled documents of either quality to learn from, at most
LEAST_CONTENT = 0.5       # share of words in content lines that keeps a document
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
ROUNDS, STEPS, RATE = 4, 60, 0.3  # of training
CONTENT, BOILERPLATE = 0, 1

SYMBOL = np.zeros(256, dtype=np.int64)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1


def _class(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _class("0123456789")
STOP = _class(".!?:;")
CHARACTER = (np.arange(256) & 0xC0 != 0x80).astype(np.int64)  # first bytes of characters


@dataclass
class Lines:
    """Lines with a word, end to end, and the counts of the texts they belong to."""

    features: np.ndarray
    n_words: np.ndarray
    first: np.ndarray   # text i has the lines first[i] .. first[i + 1]
    base: dict[str, np.ndarray]


def describe(texts: pa.Array) -> Lines:
    """Line features and base counts of a block of texts."""
    words = split_words(texts, fold_case=False)
    content, offsets = words.content, words.text_offsets
    n_texts = len(offsets) - 1
    sums = {name: np.concatenate([[0], np.cumsum(table[content])]) for name, table in
            (("symbol", SYMBOL), ("upper", UPPER), ("digit", DIGIT), ("char", CHARACTER))}

    breaks = np.flatnonzero(content == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(content)]
    ends = np.minimum(np.append(starts[1:], len(content)), len(content))
    closed = content[ends - 1] == 0x0A if len(ends) else np.zeros(0, dtype=bool)
    ends = ends - closed
    first_word, last_word = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    kept = last_word > first_word
    starts, ends, first_word, last_word = starts[kept], ends[kept], first_word[kept], last_word[kept]
    text = np.searchsorted(offsets, starts, side="right") - 1
    first = np.searchsorted(text, np.arange(n_texts + 1))
    n_words = last_word - first_word

    # A line is repeated if an equal one stands earlier in the same text.
    named = scramble(span_hashes(byte_sums(content), starts, ends) + scramble(text.astype(np.uint64)))
    repeated = np.ones(len(named), dtype=bool)
    repeated[np.unique(named, return_index=True)[1]] = False

    # Words in 5-word windows that occur twice or more in their text.
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    if len(words.starts) >= WINDOW_WORDS:
        owner = words.text_of_word()
        windows = shingle_hashes(words.hashes, WINDOW_WORDS)
        at = np.flatnonzero(owner[:len(windows)] == owner[WINDOW_WORDS - 1:])
        windows = scramble(windows[at] + scramble(owner[at].astype(np.uint64)))
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice = at[count[which] > 1]
        np.add.at(depth, twice, 1)
        np.add.at(depth, twice + WINDOW_WORDS, -1)
    word_repeats = np.concatenate([[0], np.cumsum(np.cumsum(depth)[:-1] > 0)])
    word_chars = np.concatenate([[0], np.cumsum(sums["char"][words.ends] - sums["char"][words.starts])])

    size = np.maximum(ends - starts, 1)
    share = lambda name: (sums[name][ends] - sums[name][starts]) / size
    ends_sentence = STOP[content[np.maximum(words.ends[last_word - 1] - 1, 0)]] if len(starts) else np.zeros(0)
    features = np.stack([
        np.ones(len(starts)), np.log1p(n_words) / 3, n_words < 4, np.minimum(10 * share("symbol"), 2),
        share("symbol") > 0.03, np.minimum(4 * share("upper"), 2), share("upper") > 0.4, np.minimum(4 * share("digit"), 2),
        ends_sentence, repeated, (word_repeats[last_word] - word_repeats[first_word]) / np.maximum(n_words, 1),
    ], axis=1).astype(float)

    by_text = lambda running: running[words.first[1:]] - running[words.first[:-1]]
    lines_repeated = np.concatenate([[0], np.cumsum(repeated)])
    base = {"n_words": np.diff(words.first), "word_chars": by_text(word_chars),
            "n_symbols": sums["symbol"][offsets[1:]] - sums["symbol"][offsets[:-1]],
            "n_dup_lines": lines_repeated[first[1:]] - lines_repeated[first[:-1]], "n_repeat_words": by_text(word_repeats)}
    return Lines(features, n_words, first, base)


def train_lines(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights from documents (text, quality)."""
    parts = [describe(pa.array(rows["text"].iloc[i:i + 200], pa.large_string())) for i in range(0, len(rows), 200)]
    features = np.concatenate([part.features for part in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part.first) for part in parts]))])
    good = np.repeat(rows["quality"].to_numpy() > 0, np.diff(first))
    labels = np.where(good, CONTENT, BOILERPLATE)
    weights, moves = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    squares, move_squares = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    for _ in range(ROUNDS if len(features) else 0):
        for _ in range(STEPS):
            marginals, expected = forward_backward(features @ weights, first, moves)
            gradient = features.T @ (np.eye(2)[labels] - marginals) / len(labels) - 1e-4 * weights
            move_gradient = (label_transitions(labels, first, 2) - expected) / len(labels)
            squares += gradient ** 2
            move_squares += move_gradient ** 2
            weights += RATE * gradient / np.sqrt(squares)
            moves += RATE * move_gradient / np.sqrt(move_squares)
        marginals, _ = forward_backward(features @ weights, first, moves)
        labels = np.where(good | (marginals[:, BOILERPLATE] < 0.5), CONTENT, BOILERPLATE)
    return pd.DataFrame({"weights": [weights.ravel().tolist()], "moves": [moves.ravel().tolist()]})


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(weights, transitions) from at most SAMPLE documents of either quality, drawn by a hash of the id.

    Without labelled documents every line is content.
    """
    order = F.xxhash64("doc_id", F.lit(1))
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == quality).orderBy(order, "doc_id").limit(SAMPLE) for quality in (0, 1)]
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    fitted = sample.select("text", "quality", F.lit(0).alias("all")).groupBy("all").applyInPandas(
        train_lines, "weights array<double>, moves array<double>").first()
    if fitted is None:
        return np.zeros((11, 2)), np.zeros((2, 2))
    return np.array(fitted["weights"]).reshape(-1, 2), np.array(fitted["moves"]).reshape(2, 2)


def judge_documents(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document the base counts, content_share (of its words), base_failed and kept.

    Texts that are null, empty or without a word have a content share of
    0 and fail the base rules, which ask for LEAST_WORDS words and few
    repeated passages.
    """
    weights, moves = model
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches):
        for batch in text_blocks(batches):
            lines = describe(batch.column("text"))
            labels = best_labels(lines.features @ weights, lines.first, moves)
            words = np.concatenate([[0], np.cumsum(np.where(labels == CONTENT, lines.n_words, 0))])
            base = lines.base
            share = (words[lines.first[1:]] - words[lines.first[:-1]]) / np.maximum(base["n_words"], 1)
            failed = (base["n_words"] < LEAST_WORDS) | (100 * base["n_repeat_words"] > MOST_REPEATED_PERCENT * base["n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(base[name].astype(np.int64)) for name in counts),
                 pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT)), pa.array(share)],
                names=["doc_id", *counts, "base_failed", "kept", "content_share"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{name} long' for name in counts)}, base_failed boolean, kept boolean, "
               "content_share double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of every document and whether it is worth keeping."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    return judge_documents(documents, train(documents, labels))
