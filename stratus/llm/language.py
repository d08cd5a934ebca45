"""Language of every word of code-switched text, by a linear-chain conditional random field.

A word is described by itself (the lexicon), its first and last bytes
(affixes) and n-grams inside it; learned transitions say how readily
languages alternate. Training sequences join snippets of documents in
different languages, so the model sees switches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.chains import forward_backward, label_transitions
from stratus.llm.toxicity import is_held_out
from stratus.llm.words import ALPHANUMERIC, byte_sums, span_hashes, split_words, text_blocks

SAMPLE_PER_LANGUAGE = 400  # documents to learn from, at most
SNIPPET_WORDS = 12
ROUNDS, RATE = 12, 0.4  # of training
FEATURES = 1 << 17
AFFIXES = (2, 3, 4)
INSIDE = (1, 3, 5, 7)      # where the 3-byte n-grams inside a word begin
UNDETERMINED = "und"

WORD_BYTES = ALPHANUMERIC.copy()
WORD_BYTES[0x30:0x3A] = False  # digits say nothing about the language


def word_features(texts: pa.Array):
    """(feature numbers of every word, words of the texts); feature 0 stands for none."""
    words = split_words(texts, WORD_BYTES)
    sums = byte_sums(words.content, fold_case=True)
    size = words.ends - words.starts
    features = np.zeros((len(size), 1 + 2 * len(AFFIXES) + len(INSIDE)), dtype=np.int32)

    def put(column: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        named = span_hashes(sums, starts, ends) + np.uint64(column * 0x1F123BB5)
        features[rows, column] = 1 + named % np.uint64(FEATURES - 1)

    put(0, np.arange(len(size)), words.starts, words.ends)
    for place, length in enumerate(AFFIXES):
        rows = np.flatnonzero(size >= length)
        put(1 + 2 * place, rows, words.starts[rows], words.starts[rows] + length)
        put(2 + 2 * place, rows, words.ends[rows] - length, words.ends[rows])
    for place, begin in enumerate(INSIDE):
        rows = np.flatnonzero(size >= begin + 3)
        put(1 + 2 * len(AFFIXES) + place, rows, words.starts[rows] + begin, words.starts[rows] + begin + 3)
    return features, words


def train_field(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights from sampled documents (text, lang)."""
    languages = sorted(rows["lang"].unique())
    rows = rows.sort_values("place", kind="stable")
    snippets, labels = [], []
    for text, lang in zip(rows["text"], rows["lang"]):
        features, _ = word_features(pa.array([text], pa.large_string()))
        for begin in range(0, len(features) - SNIPPET_WORDS + 1, SNIPPET_WORDS):
            snippets.append(features[begin:begin + SNIPPET_WORDS])
            labels.append(languages.index(lang))
    weights = np.zeros((FEATURES, len(languages)), dtype=np.float32)
    moves = np.zeros((len(languages), len(languages)))
    if snippets:
        chance = np.random.default_rng(6)
        snippets, labels = np.stack(snippets), np.array(labels)
        squares = np.full(weights.shape, 1e-2, dtype=np.float32)
        for _ in range(ROUNDS):
            order = chance.permutation(len(snippets))[:6_000]  # another part of the sample each round
            order = order[:len(order) // 2 * 2] if len(order) > 1 else order
            features = snippets[order].reshape(-1, snippets.shape[2])
            truth = np.repeat(labels[order], SNIPPET_WORDS)
            first = np.append(np.arange(0, len(features), 2 * SNIPPET_WORDS), len(features))
            marginals, expected = forward_backward(weights[features].sum(1), first, moves.astype(np.float32))
            error = -marginals
            error[np.arange(len(truth)), truth] += 1
            gradient = np.zeros_like(weights)
            for column in range(features.shape[1]):
                np.add.at(gradient, features[:, column], error)
            gradient[0] = 0
            squares += gradient ** 2
            weights += RATE * gradient / np.sqrt(squares)
            moves += 2.0 * (label_transitions(truth, first, len(languages)) - expected) / len(truth)
    return pd.DataFrame({"languages": [languages], "weights": [weights.tobytes()], "moves": [moves.ravel().tolist()]})


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE):
    """(languages, weights, transitions) from documents (doc_id, text, lang) that may be learned from.

    At most ``per_language`` documents of each language are used, drawn
    by a hash of the id; rows without text or language teach nothing.
    """
    order = F.xxhash64("doc_id", F.lit(6))
    ranked = documents.where("lang is not null and text is not null").select("doc_id", "lang").withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
    chosen = ranked.where(F.col("place") <= per_language).select("doc_id", "place").dropDuplicates(["doc_id"])
    sample = documents.where("lang is not null and text is not null").join(F.broadcast(chosen), "doc_id")
    fitted = sample.select("text", "lang", "place", F.lit(0).alias("all")).groupBy("all").applyInPandas(
        train_field, "languages array<string>, weights binary, moves array<double>").first()
    if fitted is None:
        return [], np.zeros((FEATURES, 1), dtype=np.float32), np.zeros((1, 1), dtype=np.float32)
    count = len(fitted["languages"])
    return (list(fitted["languages"]), np.frombuffer(fitted["weights"], dtype=np.float32).reshape(-1, count),
            np.array(fitted["moves"], dtype=np.float32).reshape(count, count))


def word_languages(texts: pa.Array, model) -> tuple[np.ndarray, np.ndarray]:
    """(probability of each language for every word, range of each text's words)."""
    _, weights, moves = model
    features, words = word_features(texts)
    scores = weights[features[:, 0]]
    for column in range(1, features.shape[1]):
        scores = scores + weights[features[:, column]]
    return forward_backward(scores, words.first, moves)[0], words.first


def text_languages(documents: DataFrame, model) -> DataFrame:
    """doc_id, lang_pred and score for every row: the language with most words and its share.

    Null texts and texts without a letter are UNDETERMINED with score 0,
    and so is everything if the model knows no language.
    """
    languages = model[0]

    def predict(batches):
        for batch in text_blocks(batches, most_bytes=4 << 20):
            texts = batch.column("text")
            shares, first = word_languages(texts, model)
            sums = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares, axis=0, dtype=np.float64)])
            share = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
            found = [languages[place] if languages and n and any(map(str.isalpha, texts[row].as_py())) else UNDETERMINED
                     for row, (place, n) in enumerate(zip(share.argmax(1), np.diff(first)))]
            score = np.where(np.array(found) == UNDETERMINED, 0.0, np.clip(share.max(1), 0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by id, is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = is_held_out(5, 0)
    return text_languages(documents, train(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
