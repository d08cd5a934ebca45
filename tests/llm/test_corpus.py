"""The corpus operators against plain brute-force versions on small rows that the tests build."""

import collections
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import (chains, components, decontaminate, language, line_quality, mixing, repeats, sharding, similar,
                         toxicity, url_rules, wrappers)
from stratus.llm.shared import settle
from stratus.llm.words import byte_sums

WORDS = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, exact and near copies, a shared passage, and odd rows."""
    chance = random.Random(5)
    vocabulary = ["w" + str(i) for i in range(400)] + ["Über", "año", "the", "of"]
    sentence = lambda n: " ".join(chance.choice(vocabulary) for _ in range(n))
    passage = sentence(120)
    rows = [sentence(chance.randint(1, 300)) for _ in range(40)]
    rows += [rows[3], rows[3]] + [rows[i] + " " + sentence(3) for i in (4, 5, 5, 6)]
    rows += [sentence(30) + "\n" + passage + "\n" + sentence(20) for _ in range(5)]
    return [*rows, None, "", "   \n ", "one", "ha " * 500, "A b C d", "a B c D", "x\ny\nx\n\nx"]


def table(spark, texts, schema="doc_id long, text string, doc string"):
    # ``doc`` stands for a further column of the caller's.
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], schema)


def test_settled_steps_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    before = shuffle_files()
    settled = settle(counts)
    deadline = time.monotonic() + 10  # files are deleted in the background
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert {tuple(row) for row in settled.collect()} == {(digit, 100) for digit in range(10)} == {tuple(row) for row in counts.collect()}


def test_signatures_without_plausible_pairs_are_done(spark):
    """Three signatures of two components each: only one holds sets that can be similar."""
    one, near, far = (np.arange(start, start + 100, dtype=np.uint64) for start in (0, 2, 5_000))
    sets = {name: (len(x), similar.parity_sketch(x)) for name, x in ((1, one), (2, near), (3, far))}
    rows = spark.createDataFrame([(signature, name, name, *sets[name]) for signature, names in ((7, (1, 2)), (8, (1, 3)), (9, (2, 3)))
                                  for name in names], "signature long, set long, component long, n long, sketch binary")
    for nearest in (True, False):
        found = {tuple(r) for r in similar.pairs_across(rows, similar.Threshold(80, 100), nearest).collect()}
        assert found == {(None, 1, 2), (7, None, None)}


def test_similar_components_match_brute_force(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar.similar_components(table(spark, texts), similar.Threshold(80, 100), 5).collect()}
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def was_broadcast(df):
    """Whether a join of a plan that has run gathered one of its sides in the driver."""
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def test_documents_and_their_sets_are_never_broadcast(spark, texts):
    found = similar.similar_components(table(spark, texts), similar.Threshold(85, 100), 4)
    assert found.collect() and not was_broadcast(found)


def test_links_are_never_broadcast(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "settle", lambda df: steps.append(df.persist()) or steps[-1])
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (7, 8)], "a long, b long")
    assert sorted(map(tuple, components.connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7)]
    assert not any(was_broadcast(step) for step in steps)


@pytest.mark.parametrize("most", [repeats.MOST_STRETCHES, 2])
def test_repeated_bytes_match_brute_force(spark, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_STRETCHES", most)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(table(spark, texts)).collect()}
    raw = [(text or "").encode() for text in texts]
    size = repeats.WINDOW
    seen = collections.Counter(text[i:i + size] for text in raw for i in range(len(text) - size + 1))
    for i, text in enumerate(raw):
        gone = set()
        for start in range(len(text) - size + 1):
            if seen[text[start:start + size]] > 1:
                gone.update(range(start, start + size))
        assert got[i] == (len(text), bytes(b for at, b in enumerate(text) if at not in gone)), i


def test_texts_made_to_share_a_sum_of_powers_stay_whole(spark):
    # Made-up texts: at every second place one has the letter that the other lacks, in an order that balances such sums.
    chance = random.Random(3)
    filling = [chance.choice("cdefgh") for _ in range(4096)]
    texts = ["".join(filling[i] if i % 2 else "ab"[((i // 2).bit_count() + other) % 2] for i in range(4096)) for other in (0, 1)]
    sums = [byte_sums(np.frombuffer(text.encode(), dtype=np.uint8))[-1] for text in texts]
    assert sums[0] == sums[1]
    got = repeats.remove_repeats(table(spark, texts)).collect()
    assert sorted(bytes(r.kept).decode() for r in got) == sorted(texts)


def test_no_task_compares_all_texts_with_a_common_passage(spark, monkeypatch):
    # Made-up texts around one passage.
    chance = random.Random(8)
    letters = lambda n: "".join(chance.choice("abcdefgh ") for _ in range(n))
    passage = letters(900)
    rows = [letters(500) + passage + letters(500) for _ in range(60)]
    monkeypatch.setattr(repeats, "MOST_STRETCHES", 20)
    compared = []
    whole = repeats.compare_stretches
    monkeypatch.setattr(repeats, "compare_stretches", lambda cut: compared.append(cut) or whole(cut))
    got = repeats.remove_repeats(table(spark, rows)).collect()
    assert all(990 <= len(r.kept) <= 1000 for r in got)  # a few bytes beside the passage agree by chance
    assert all(cut.groupBy("gram").count().where("count > 20").isEmpty() for cut in compared) and compared


def test_benchmark_windows_are_found_whole(spark, texts):
    passage = " ".join(texts[10].split()[:14]) if len(texts[10].split()) >= 14 else texts[11]
    items = spark.createDataFrame([("a", passage), ("a", passage), ("b", "nowhere to be found"), (None, "the"), ("c", None)],
                                  "item_id string, text string")
    found = decontaminate.find_benchmark(table(spark, texts), items).collect()
    inside = {r.doc_id for r in found if "a" in r["items"]}
    windows = [passage.lower().split()[i:i + 10] for i in range(max(1, len(passage.split()) - 9))]
    holds = lambda text: any(f" {' '.join(w)} " in f" {' '.join((text or '').lower().split())} " for w in windows)
    assert inside == {i for i, text in enumerate(texts) if holds(text)} and inside
    clean = decontaminate.drop_contaminated(table(spark, texts), items)
    assert clean.columns == ["doc_id", "text", "doc"] and clean.count() == len(texts) - len(inside)


def test_mix_reaches_targets_and_limits_repeats(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, i % 90) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.count_taken(mixing.settle(mixing.plan_mix(sizes)))
    assert mixed.count() == len(rows) and mixed.where("taken > 3 * size").isEmpty()
    for row in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(row.taken - row.target) <= 0.02 * row.target + 2 * mixing.BLOCK_WORDS
    pieces = mixing.mix_pieces(mixed).groupBy("doc_id").agg(F.sum("n_words").alias("n"), F.first("taken").alias("taken"))
    assert pieces.where("n <> taken").isEmpty()
    assert mixed.where("size = 0 and taken <> 0").isEmpty()


def test_slots_take_every_block_in_turn_and_meet_its_words(spark):
    rows = [("a", 1000), ("a", 0), ("a", 0), ("a", 130), (None, 5), ("b", 4000)]
    planned = mixing.settle(mixing.plan_mix(spark.createDataFrame(rows, "source string, size long")))
    slots = mixing.draw_slots(planned, 4).collect()
    plans = {r.source_no: r for r in planned.collect()}
    taken = {}
    for number, plan in plans.items():
        own = sorted((r.slot, r.block) for r in slots if r.source_no == number)
        assert [slot for slot, _ in own] == list(range(plan.slots))
        for first in range(0, plan.slots, plan.blocks):
            run = [block for _, block in own[first:first + plan.blocks]]
            assert len(set(run)) == len(run) and set(run) <= set(range(plan.blocks))
        for _, block in own:
            for word in range(block * mixing.BLOCK_WORDS, (block + 1) * mixing.BLOCK_WORDS):
                taken[number, word] = taken.get((number, word), 0) + 1
    got = mixing.count_taken(planned).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.taken == sum(taken.get((row.source_no, word), 0) for word in range(row.start, row.start + row.size))
    assert mixing.count_taken(planned.where("size < 0")).isEmpty()


def test_columns_with_working_names_are_kept(spark):
    rows = [(i, "s", f"one two three four five w{i} {i} x{i}", i, -i, 2 * i) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, _ROW long, _copies long, _copy long")
    kept = similar.one_of_each(documents, similar.Threshold(80, 100), 5)
    assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == rows
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and set(map(tuple, mixed.collect())) <= set(rows)


def test_slots_of_huge_sources_stay_in_range(spark):
    counts = [4_000_000_000, 2 * mixing.STEPS[0], 1 << 45]
    slots = [0, 1, 3_999_999_999, 5_000_000_000]
    rows = [(7, count, slot) for count in counts for slot in slots]
    got = spark.createDataFrame(rows, "source_no long, blocks long, slot long").withColumn(
        "shift", F.pmod(F.xxhash64("source_no"), "blocks")).withColumn("block", mixing.slot_block(F.col("slot"))).collect()
    for row in got:
        step = mixing.STEPS[row.blocks % mixing.STEPS[0] == 0]
        assert row.block == (row.slot % row.blocks * step + row["shift"]) % row.blocks


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path):
    # Made-up texts: each stands in two rows, and those of "b" are longer.
    rows = [(i, "ab"[i % 2], f"w{i % 120} " * (1 + 9 * (i % 2))) for i in range(240)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(12, "doc_id").write.parquet(f"{tmp_path}/in")
    documents = spark.read.parquet(f"{tmp_path}/in")
    one_split = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    for name, value in one_split.items():
        spark.conf.set(name, value)
    try:
        assert documents.rdd.getNumPartitions() == 1
        single = similar.one_of_each(documents, similar.Threshold(80, 100), 5)
        mixed = mixing.mix_documents(documents)
        expected = sorted(mixed.collect())
    finally:
        for name in one_split:
            spark.conf.unset(name)
    assert spark.read.parquet(f"{tmp_path}/in").rdd.getNumPartitions() > 1
    assert sorted(r.text for r in single.collect()) == sorted({text for _, _, text in rows})
    again = mixed.select("*")  # planned under the new splits
    assert sorted(again.collect()) == expected


def test_a_new_shard_only_takes_documents(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    placed = docs.select(sharding.tree_shard(F.col("doc_id"), sharding.even_tree(16)).alias("old"),
                         sharding.tree_shard(F.col("doc_id"), sharding.grown_tree(sharding.even_tree(16), 16)).alias("new"))
    assert placed.where("new <> old and new <> 16").isEmpty()
    assert 100 < placed.where("new = 16").count() < 400 and placed.select("old").distinct().count() == 16


@pytest.mark.parametrize("shards", [1, 5, 17])
def test_a_tree_of_any_size_can_grow_again_and_again(spark, shards):
    docs, tree = spark.range(4000), sharding.even_tree(shards)
    for added in range(shards, shards + 3):
        grown = sharding.grown_tree(tree, added)
        placed = docs.select(sharding.tree_shard(F.col("id"), tree).alias("old"), sharding.tree_shard(F.col("id"), grown).alias("new"))
        assert placed.where("new <> old").select("new").distinct().collect() == [(added,)]
        tree = grown
    with pytest.raises(ValueError):
        sharding.grown_tree(tree, 0)


def test_chains_match_enumeration():
    chance = np.random.default_rng(3)
    scores, moves, first = chance.normal(size=(7, 3)), chance.normal(size=(3, 3)), np.array([0, 4, 4, 7])
    marginals, _ = chains.forward_backward(scores, first, moves)
    best = chains.best_labels(scores, first, moves)
    for begin, end in ((0, 4), (4, 7)):
        paths = {}
        for path in np.ndindex(*[3] * (end - begin)):
            paths[path] = sum(scores[begin + t, x] for t, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        weight = {path: np.exp(value) for path, value in paths.items()}
        for t in range(end - begin):
            share = [sum(w for path, w in weight.items() if path[t] == x) / sum(weight.values()) for x in range(3)]
            assert np.allclose(marginals[begin + t], share)
        assert tuple(best[begin:end]) == max(paths, key=paths.get)


def test_line_counts_of_odd_texts(spark, texts):
    model = np.zeros((11, 2)), np.zeros((2, 2))
    got = {r.doc_id: r for r in line_quality.judge_documents(table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        assert got[i].n_words == len(WORDS.findall(text or "")) and got[i].n_dup_lines == len(lines) - len(set(lines))
    assert not got[len(texts) - 8].kept


def test_held_out_languages_and_toxicity(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = 1 and toxic = 0").count() <= 0.02 * scored.count()
    assert scored.where("predicted = 1 and toxic = 1").count() >= 0.6 * scored.where("toxic = 1").count()


def test_url_rules_prefer_the_longest_site(spark):
    urls = ["http://a.example.org/es/1", "http://x.org/", "http://x.org", "https://B.com/de/?q", "nothing", None,
            "http://www.casino-win.net/", "http://example.org/en/17"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in
           url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.GENERAL_RULES).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: (None, "allow"), 3: ("com/de/", "block"),
                   4: (None, "allow"), 5: (None, "allow"), 6: ("*casino*", "block"), 7: ("example.org/en/1", "block")}


def test_main_text_leaves_out_what_surrounds_it(spark):
    # Made-up pages.
    page = ("<html><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>T &amp; U</h1><p>One <b>t</b>wo"
            "<p>three</article><div class=\"comments\"><p>First!</div><footer>c</footer>")
    rows = [(0, "http://a.b/1", page), (1, "http://a.b/2", None), (2, None, "plain  text"), (3, "http://a.b/3", "")]
    got = {r.page_id: r.text for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "T & U One two three", 1: "", 2: "plain text", 3: ""}


def test_every_page_has_its_own_main_part(spark):
    # Made-up pages of one host, and two without a usable url.
    bodies = ["<article><p>in article</article><div>around</div>", "<main><p>in main</main><div>around</div>",
              "<div><p>in div</div>"]
    rows = [(i, f"http://a.b/{i}", body) for i, body in enumerate(bodies)] + [(3, None, bodies[0]), (4, "", bodies[2])]
    got = {r.page_id: r.text for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "in article", 1: "in main", 2: "in div", 3: "in article", 4: "in div"}


def test_text_that_a_host_repeats_is_not_main_text(spark):
    # Made-up pages: the notice has no telling element or name, and page 9 is there five times.
    page = "<div><p>We use <b>our</b> own notice</div><div><p>Story {0}</p><p>More of {0}</div>"
    rows = [(i, f"http://a.b/{i}", page.format(min(i, 9))) for i in range(14)]
    rows += [(20, "http://c.d/", page.format(20)), (21, "http://c.d/1", "<p>Alone")]
    got = {r.page_id: r.text for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {min(i, 9)} More of {min(i, 9)}" for i in range(14)},
                   20: "We use our own notice Story 20 More of 20", 21: "Alone"}


def test_layout_names_captions_and_shared_headings_cost_no_text(spark):
    # Made-up pages: a page named after its sidebar, an article with a named header, and recipes with the same headings.
    wrapped = ("<div class='site has-sidebar'><div class='sidebar'>Links</div><div class='content-sidebar-wrap'><article>"
               "<div class='article-header'><h1>Title</h1></div><p>Text<figure><img><figcaption>Caption</figcaption></figure>"
               "<div class='share-bar'>Share</div></article></div></div>")
    recipe = "<article><h2>Ingredients</h2><p>Flour {0}<h2>Method</h2><p>Bake {0}<p>Cookies help us</article>"
    rows = [(0, "http://a.b/", wrapped)] + [(i, f"http://c.d/{i}", recipe.format(i)) for i in range(1, 7)]
    got = {r.page_id: r.text for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Title Text Caption", **{i: f"Ingredients Flour {i} Method Bake {i}" for i in range(1, 7)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert similar.similar_components(none, similar.Threshold(80, 100), 5).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert toxicity.toxicity_scores(none, []).isEmpty()
