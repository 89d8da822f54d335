"""Hard negatives, token alignment and source mixes against brute force. All rows here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm import hard_negatives, token_alignment
from martline.llm.hard_negatives import mine_hard_negatives
from martline.llm.mixing import mix_sources
from martline.llm.packing import byte_letters
from martline.llm.token_alignment import align_tokens, merge_groups

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
VECTORS = "vec_id long, label int, embedding array<double>, region string"
DOCS = "doc_id long, text string, source string, id string, row int"


def negatives_by_definition(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows])
    found = []
    for n in np.flatnonzero(ids % 5 == 0):
        products = vectors @ vectors[n]
        order = [m for m in np.lexsort((ids, -products)) if m != n]
        for p in [m for m in order if labels[m] == labels[n]][:5]:
            hard = [m for m in order if labels[m] != labels[n] and 50 * products[p] <= 100 * products[m] <= 95 * products[p]]
            found += [(ids[n], ids[p], k, ids[m], products[p], products[m]) for k, m in enumerate(hard[:3], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def mined(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], VECTORS)
    result = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, result.collect()))


def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 5)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 4)) * 20
    rows = [(n, int(draw.integers(3)), np.floor(centres[draw.integers(6)] + draw.normal(size=4) * 4).tolist()) for n in range(300)]
    rows += [(n, n % 2, [30.0, 1.0, 0.0, 0.0]) for n in range(300, 420)]  # a third are copies
    expected = negatives_by_definition(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [4.0, 0.0]), (1, 1, [10.0, 0.0]), (2, 2, [6.0, 9.0]), (3, 2, [0.0, 0.0]), (5, 2, [-1.0, 0.0])]
    odd = [(6, None, [9.0, 0.0]), (7, 2, None), (8, 2, [None, 1.0]), (9, 2, [float("nan"), 1.0]),
           (10, 2, [float("inf"), 1.0]), (11, 2, []), (12, 2, [8.0]), (None, 2, [9.0, 0.0]), (1, 1, [10.0, 0.0])]
    assert mined(spark, rows + odd) == negatives_by_definition(rows) == [(0, 1, 1, 2, 40, 24)]
    assert mined(spark, []) == mined(spark, odd[:3]) == []


@pytest.mark.parametrize("steps", [None, 1, 2, 5])
def test_merge_paths_find_the_common_ends(steps):
    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.flatnonzero(np.append(draw.random(40) < draw.random(), True)) + 1 for _ in range(2))
        common = np.intersect1d(a, b)
        groups = merge_groups(a, b, steps)
        assert [*map(list, groups)] == [[*np.searchsorted(common, a)], [*np.searchsorted(common, b)]]


def alignment_by_definition(texts):
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    byte = {chr(letter): number for number, letter in byte_letters().items()}
    documents, frequency = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                     for i in ids_b]
        if not text or b"".join(spelled_b) != b" " + text.encode():
            documents.append(([], 0, 0))
            continue
        ends_a = np.cumsum([len(bytes(byte[c] for c in a.id_to_token(i))) for i in ids_a])
        ends_b = np.cumsum([*map(len, spelled_b)])
        common = sorted({*ends_a} & {*ends_b})
        groups = [([], []) for _ in common]
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for i, group in zip(ids, np.searchsorted(common, ends)):
                groups[group][side].append(i)
        documents.append((groups, len(ids_a), len(ids_b)))
        frequency.update({(x, y) for left, right in groups for x in left for y in right})
    best = defaultdict(int)
    for (x, _), count in frequency.items():
        best[x] = max(best[x], count)
    for groups, n_a, n_b in documents:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (n_a, n_b, len(groups), len(links), sum(frequency[x] == best[x[0]] for x in links),
               sum(frequency[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_token_alignment_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 300)
    draw = random.Random(5)
    texts = ["".join(draw.choices("aaeiourstn  \n,.Éß漢😀", k=draw.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "   ", "a▁b", "<s> <|endoftext|> </s>", "\x00\t", "word " * 5000, "x" * 3000, "same", "same"]
    rows = [(n if n % 10 else None, text, "s", "x", 1) for n, text in enumerate(texts)]
    result = align_tokens(spark.createDataFrame(rows, DOCS), BYTE_LEVEL, PIECES)
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = [(row[0], *numbers) for row, numbers in zip(rows, alignment_by_definition(texts))]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_token_alignment_without_rows(spark):
    assert align_tokens(spark.createDataFrame([], DOCS), BYTE_LEVEL, PIECES).collect() == []


def targets_by_definition(sizes, weights, share, epochs):
    """Shares are dealt again and again until no source has more than it can give."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight, targets, left = dict(zip(names, cycle(weights))), {}, share * sum(sizes.values())
    while names:
        level = left / sum(weight[name] for name in names)
        full = [name for name in names if level * weight[name] > epochs * sizes[name]]
        for name in full or names:
            targets[name] = epochs * sizes[name] if full else level * weight[name]
            left -= targets[name] if full else 0
        names = [name for name in names if full and name not in full]
    return targets


def test_a_mix_meets_its_targets(spark):
    draw = random.Random(2)
    sources = draw.choices(["b", "é", "a", None, "Z", "\U0001f600", "￮"], [30, 1, 5, 5, 8, 3, 3], k=800)
    rows = [(n, draw.choice(["word  \t", "x\x85y z\n"]) * draw.randint(0, 30), source, "x", 1) for n, source in enumerate(sources)]
    rows += [(None, None, "b", "x", 1), (None, "a b", "b", "x", 1), (None, "a b", "b", "x", 1), (801, "", "empty", "x", 1)]
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    docs = spark.createDataFrame(rows, DOCS)
    result = mix_sources(docs, weights=(5, 2, 1), share=1.5, epochs=2).collect()
    targets = targets_by_definition(sizes, (5, 2, 1), 1.5, 2)
    taken = Counter()
    for row in result:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source]
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert len(result) == len(rows)
    assert all(targets[source] - 1 - 1e-6 < taken[source] <= targets[source] + 1e-6 for source in targets)
    again = mix_sources(docs.repartition(5, "text"), weights=(5, 2, 1), share=1.5, epochs=2).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, result))
    other = mix_sources(docs, weights=(5, 2, 1), share=1.5, epochs=2, seed=1).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, result))


def test_a_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], DOCS), weights=(1,)).collect() == []
    empty = mix_sources(spark.createDataFrame([(1, None, "a", "x", 1)], DOCS), weights=(1,)).first()
    assert (empty.doc_id, empty.size, empty.target, empty.taken) == (1, 0, 0.0, 0)
