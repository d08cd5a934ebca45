"""Hard negatives, fingerprints and importance resampling against plain brute-force versions on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stratus.llm import fingerprints, hard_negatives, pieces, resampling
from stratus.llm.words import ALPHANUMERIC

SPACED = re.compile("[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "the", "Über", "año", "x" * 17, "y" * 90, "don't"]
    sentence = lambda n: " ".join(chance.choice(vocabulary[:20] if chance.random() < 0.6 else vocabulary) for _ in range(n))
    rows = [sentence(chance.randint(1, 200)) for _ in range(80)]
    rows += [rows[0], rows[0]] + [f"{rows[i]} {sentence(1)}" for i in range(12) for _ in range(3)]
    return [*rows, None, "", " \n\t ", "one", "Two  words", "A\nb\tC", "a b c", "ha " * 400, "z" * 300, "-- ..", "ÀÉ ÀÉ"]


def documents(spark, texts):
    # Further columns of the caller's have names that the operators use themselves.
    return spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, _range long")


@pytest.fixture(params=[None, 40])
def short_pieces(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(pieces, "PIECE_BYTES", request.param)


def test_resampling_matches_brute_force(spark, texts, short_pieces):
    items = ["w1 w2 w3 the the the", "w1 w2 unheard", None, ""]
    target = spark.createDataFrame([(text,) for text in items], "text string")
    got = {r.doc_id: r for r in resampling.resample(documents(spark, texts), target).collect()}

    def features(text):
        words = LETTERS.findall(folded(text))
        return [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    source, wanted = (collections.Counter(b for text in part for b in features(text)[0]) for part in (texts, items))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    scores = {}
    for i, text in enumerate(texts):
        found, n_words = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n_words, len(found), weight, score), text
        if n_words >= 20:
            scores[i] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[:len(scores) * 25 // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: place for place, i in enumerate(drawn, 1)} and drawn


def test_frequent_features_are_looked_up(spark, texts):
    known = resampling.frequent_features(documents(spark, texts))
    found = [known.words(piece) for piece in pieces.word_pieces(
        documents(spark, texts).select("text").toArrow().column("text").combine_chunks(), ALPHANUMERIC, 1)]
    assert (np.concatenate(found) >= 0).mean() > 0.9 and (known.pairs >= 0).sum() > 100


def test_fingerprint_groups_match_brute_force(spark, texts, short_pieces):
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id)
           for r in fingerprints.fingerprint_components(documents(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = SPACED.findall(folded(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    component = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert got == {i: (prints[i], component[i]) for i in range(len(prints))}
    assert len(set(component)) < len(set(prints))


@pytest.mark.parametrize("block", [fingerprints.BLOCK_FINGERPRINTS, 3])
def test_chains_of_near_fingerprints_are_joined(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_FINGERPRINTS", block)
    chance = random.Random(4)
    values = {chance.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for value in list(values)[:40]:
        for _ in range(6):
            value ^= sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 4)))
            values.add(value)
    values = sorted(values)
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    links = fingerprints.near_links(spark.createDataFrame([(value,) for value in signed], "fingerprint long")).collect()
    place = {value: i for i, value in enumerate(signed)}

    def groups(pairs):
        labels = np.arange(len(values))
        pairs = np.array(pairs)
        fingerprints.join_labels(labels, pairs[:, 0], pairs[:, 1])
        return labels.tolist()

    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3]
    assert groups([(place[r.a], place[r.b]) for r in links]) == groups(near)


@pytest.mark.parametrize("cells", [(hard_negatives.CELL_ROWS, hard_negatives.CELL_ANCHORS), (40, 4)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cells[0])
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cells[1])
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(4, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + chance.normal(size=8) * 0.7], int(chance.integers(0, 4)))
            for i in range(220)]
    rows[30:33] = [(30 + i, rows[10][1], rows[10][2]) for i in range(3)]  # ties
    odd = [(300, None, 1), (305, rows[0][1], None), (310, [1.0, None] * 4, 1), (315, [float("nan")] * 8, 2),
           (320, [float("inf")] * 8, 2), (325, [0.0] * 8, 9)]
    table = spark.createDataFrame([*rows, *rows[:20], *odd], "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))
    held = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in [*rows, odd[-1]]}
    score = lambda a, b: sum(x * y for x, y in zip(held[a][0], held[b][0]))
    expected = []
    for anchor in (i for i in held if i % 5 == 0):
        ordered = sorted((i for i in held if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in ordered if held[i][1] == held[anchor][1]][:5]:
            most = score(anchor, positive)
            inside = [i for i in ordered if held[i][1] != held[anchor][1] and 50 * most <= 100 * score(anchor, i) <= 95 * most]
            expected += [(anchor, positive, rank, i, most, score(anchor, i)) for rank, i in enumerate(inside[:3], 1)]
    assert got == sorted(expected) and expected


def test_bounds_spare_most_scores():
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(5, 16)) * 100
    anchors = np.floor(centres[np.arange(50) % 5] + chance.normal(size=(50, 16)))
    rows = np.floor(centres[np.arange(3000) % 5] + chance.normal(size=(3000, 16)))
    top = lambda anchor, low, high: high >= np.partition(low, -10)[-10]
    scored = 0
    for anchor, places, scores in hard_negatives.bounded_scores(anchors, rows, top):
        exact = rows @ anchors[anchor]
        assert (exact[places] == scores).all() and set(np.flatnonzero(exact > np.sort(exact)[-10])) <= set(places)
        scored += len(places)
    assert scored < 0.5 * len(anchors) * len(rows)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert fingerprints.fingerprint_components(none).isEmpty()
    assert resampling.resample(none, none.select("text")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 2 == 0).isEmpty()
