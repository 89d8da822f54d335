"""Vector search and the trained scorers on small rows. All texts here are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from martline.llm import neighbours, quality, toxicity, word_model
from martline.llm.neighbours import nearest_by_inner_product
from martline.llm.quality import AttentionModel
from martline.llm.word_model import score_texts

WORDS = ["river", "stone", "garden", "window", "letter", "summer", "winter", "bread", "paper", "music", "silver", "forest"]


def sentence(draw: random.Random, words: int) -> list[str]:
    return [draw.choice(WORDS) + draw.choice(["", "s", "ing"]) for _ in range(words)]


def test_neighbours_have_high_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16))
    vectors[0] *= 3
    vectors[200:400] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(5000, None, 0.5), (5020, [0.0] * 16, 0.5), (5040, [float("nan")] * 16, 0.5), (5060, [None] * 16, 0.5),
             (None, [1.0] * 16, 0.5), (5080, [1.0], 0.5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    got = nearest_by_inner_product(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
        assert math.isclose(r["score"], float(vectors[r["query_id"]] @ vectors[r["vec_id"]]), abs_tol=1e-9)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, ranks in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert sorted(ranks) == list(range(1, 21))
        hits += len(set(order) & set(ranks.values()))
    assert hits >= 0.9 * 20 * len(found)
    assert [found[0][k] for k in range(1, 21)] == list(range(200, 220))


def test_no_task_holds_all_queries_of_a_file(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    vectors = np.random.default_rng(7).normal(size=(300, 4)) * 0.01 + 1  # all close together
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries, rows = (table.select(F.col("vec_id").alias("id"), F.lit(1).alias("file"), F.lit(0).alias("block")) for _ in range(2))
    asked, there = neighbours.in_blocks(queries, rows, "file")
    assert asked.groupBy("part").count().agg(F.max("count")).first()[0] < 100
    assert asked.count() == 300 and there.count() == 300 * asked.select("part").distinct().count()
    got = {}
    for r in nearest_by_inner_product(table, F.lit(True), k=3).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    products = np.round(vectors @ vectors.T, 9)
    for i, ranks in got.items():
        assert [ranks[n] for n in (1, 2, 3)] == [j for j in np.lexsort((np.arange(300), -products[i])) if j != i][:3]
    assert len(got) == 300


def test_neighbours_do_not_depend_on_the_unit_of_the_vectors(spark):
    vectors, found = np.random.default_rng(9).normal(size=(400, 8)), []
    for unit in (1.0, 2.0**-400, 2.0**500):  # squares of the last two are 0 and infinite, or nearly so
        table = spark.createDataFrame([(i, (v * unit).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        rows = nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, k=5).collect()
        found.append(sorted((r["query_id"], r["rank"], r["vec_id"]) for r in rows))
    assert len(found[0]) == 100 and found[0] == found[1] == found[2]


def test_neighbours_of_few_vectors_are_all_others(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    got = nearest_by_inner_product(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 4), (2, 3), (3, 2), (4, 0)]
    empty = nearest_by_inner_product(table.limit(0), F.col("vec_id") == 1)
    assert empty.columns == ["query_id", "rank", "vec_id", "score"] and empty.count() == 0


def test_toxicity_finds_disguised_words(spark):
    draw, rows = random.Random(2), []
    for i in range(800):
        words = sentence(draw, 30)
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(["blorgon", "snaggle"])  # stand for abuse in this test
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["a river and a blorgon", "the bl0rg0n stone", "you b l o r g o n there", "you snaggggle of a window", "river stone",
             "", None]
    docs = spark.createDataFrame([(i, t, "t") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "row", "toxicity"]
    got = {r["doc_id"]: r["toxicity"] for r in scored.collect()}
    assert all(got[i] > 0.5 for i in range(4)) and all(got[i] < 0.3 for i in range(4, 7))


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words stand for abuse. The rare one is in 15 of 12,600 texts, too few to count if any were left out.
    ids = spark.range(12_600, numPartitions=4)
    word = F.when(F.col("id") % 840 == 0, "blorgon").when(F.col("id") % 9 == 0, "snaggle").otherwise("garden")
    model = toxicity.fit(ids.select(F.concat_ws(" ", F.lit("river stone"), word).alias("text"),
                                    word.isin("blorgon", "snaggle").cast("int").alias("toxic")))
    assert {"blorgon", "snaggle"} <= set(model.weights)
    # All counts are those of the whole table: the pair "bl" begins only the rare word.
    begins = {pair: math.exp(chance) for pair, chance in model.pairs.items() if len(pair) == 1}
    assert math.isclose(begins["b"], 15 / (2 * 12_600 + 12_600))


def test_toxicity_slopes_add_up_over_partitions(spark):
    draw = np.random.default_rng(12)
    x = draw.normal(size=(400, 2))
    labels = (draw.random(400) < 1 / (1 + np.exp(-x @ [1.5, -1.0] - 0.5))).astype(int)
    rows = spark.createDataFrame([(int(y), v.tolist()) for y, v in zip(labels, x)], "label int, evidence array<double>")
    weights = toxicity.logistic(rows.repartition(5), 2)
    full = np.column_stack([x, np.ones(400)])
    slopes = full.T @ (labels - 1 / (1 + np.exp(-full @ weights))) - 1e-2 * weights
    assert np.abs(slopes).max() < 1e-6
    assert not toxicity.logistic(rows.limit(0), 2).any()


def test_toxicity_reads_signs_at_edges_long_words_and_spaced_runs(spark):
    draw, rows = random.Random(6), []
    for i in range(800):
        words = sentence(draw, 30) + ["a", "you"]
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(["snaggle", "blorgons"])  # stand for abuse in this test
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["you $naggle!", "a stone (\"blorgon$\")", "sna" + "g" * 500 + "le of a river", "a s n a g g l e",
             "r i v e r s n a g g l e", "y o u $ n @ g g l e", "a river! (stone)", "r i v e r s t o n e", "1 2 3 4 5 6", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert {i for i in got if got[i] > 0.5} == set(range(6)), got


def test_quality_is_learned_from_document_labels(spark):
    draw, rows = random.Random(3), []
    for i in range(600):
        words = sentence(draw, 200)
        if i % 3 == 0:  # one passage of junk
            words[70:130] = [w.upper() + "!!" for w in words[70:130]]
        rows.append((i, " ".join(words), int(i % 3 != 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(labelled.filter("doc_id < 400"))
    got = quality.score_quality(labelled.filter("doc_id >= 400"), model).collect()
    assert np.mean([(r["quality_score"] > 0.5) == bool(r["quality"]) for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r["quality_score"] for r in quality.score_quality(odd, model).collect()}) == 1


def test_attention_slopes_equal_differences():
    draw, model = np.random.default_rng(4), AttentionModel(width=5)
    rows, starts, labels = draw.normal(size=(9, quality.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    model.weights["decide"] = draw.normal(size=6)

    def loss() -> float:
        chance = model.forward(rows, starts)["chance"]
        return float(-np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)))

    slopes = model.gradients(model.forward(rows, starts), starts, labels)
    for name, weights in model.weights.items():
        at = tuple(0 for _ in weights.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        below = loss()
        weights[at] += 1e-5
        assert math.isclose((above - below) / 2e-5, slopes[name][at], abs_tol=1e-6), name


def test_word_model_counts_exactly_and_beats_counts_on_held_out_texts(spark):
    draw, rows = random.Random(5), []
    for i in range(900):  # two kinds of text with different endings: the context tells which
        ending = ["ka", "lo"][i % 2]
        rows.append((i, " ".join(draw.choice(WORDS) + ending for _ in range(60)), "w"))
    rows += [(1000, None, "w"), (1002, "", "w"), (1002, "", "w"), (None, "Unseen words", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(6)) % 7 != 6).collect()
    assert len(got) == len(rows)
    counts = Counter()
    tokens = {}
    for i, text, _ in rows:
        tokens[i] = [*(text or "").lower().split(), " "]
        if i is not None and i % 7 != 6:
            counts.update(tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for r in got:
        own = tokens[r["doc_id"]]
        expected = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert math.isclose(r["base_score"], expected, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["score"] < 0
    held_out = [r for r in got if r["doc_id"] is not None and r["doc_id"] % 7 == 6]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_word_model_learns_which_word_follows_which(spark):
    draw, rows = random.Random(8), []
    for i in range(900):  # two kinds of text whose words end alike: only the words themselves tell
        kind = WORDS[:6] if i % 2 else WORDS[6:]
        rows.append((i, " ".join(draw.choice(kind) + "ing" for _ in range(60))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 7 != 6).filter("doc_id % 7 = 6").collect()
    # Half of the words are ruled out by the context, which is worth log10(2) = 0.3 a word.
    assert sum(r["score"] - r["base_score"] for r in got) > 0.15 * sum(r["n_tokens"] for r in got)


def test_word_classes_have_equal_sizes_whatever_their_endings():
    words = {f"w{n}ing".encode(): 100 + n for n in range(630)}  # all end alike
    classes, totals = word_model.WordClasses(), np.zeros((2, word_model.CLASSES), np.int64)
    for word, n in words.items():
        totals[:, classes[word]] += n, 1
    units = word_model.Units(words, totals)
    assert set(np.diff(units.starts)[:-1]) == {11}  # ten words and the place of the others
    assert units.totals.sum() == totals.sum() and math.isclose(units.shares.sum(), word_model.CLASSES)


def test_word_probabilities_add_up_to_one():
    draw, words = np.random.default_rng(9), {f"{w}{e}".encode(): 50 + n for n, w in enumerate(WORDS) for e in ("s", "ing")}
    classes, totals = word_model.WordClasses(), np.zeros((2, word_model.CLASSES), np.int64)
    for word, n in words.items():
        totals[:, classes[word]] += n, 1
    units, sizes = word_model.Units(words, totals), totals.sum(axis=0) + 1
    shares = sizes / sizes.sum()
    table = draw.normal(size=(len(units.classes) + word_model.CLASSES, 2 * word_model.WIDTH))
    scorer = word_model.Scorer(units, table, shares, shares)
    every = np.arange(len(units.classes))
    before = np.repeat(draw.normal(size=(1, word_model.WIDTH)), len(every), axis=0).astype(np.float32)
    chances = np.exp(scorer.gains(before, every)) * shares[units.classes] * units.shares
    assert math.isclose(chances.sum(), 1, abs_tol=1e-4)
