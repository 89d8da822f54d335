"""The text operators against brute force on small rows. All texts here are made up for the tests."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus_pipeline import reject_contaminated
from martline.llm import near_duplicates
from martline.llm.components import connected_components
from martline.llm.contamination import find_contamination
from martline.llm.main_text import extract_main_text, main_text
from martline.llm.near_duplicates import group_near_duplicates
from martline.llm.packing import pack, packing_plan
from martline.llm.repeated_lines import remove_repeated_lines
from martline.llm.shingles import shingle_set
from martline.llm.token_counts import count_prefixes

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, id string, row int"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words)]


def table(spark, rows):
    """Documents with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


ODD = [(None, "a text without an id"), (90, None), (91, ""), (92, "  \n\t "), (93, "one"), (93, "one"), (94, "é ▁ 漢字 \x1c <s>  ")]


def test_main_text_leaves_out_what_serves_the_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
      <div class="menu"><a href="/a">Home</a> <a href="/b">News</a></div><div id="cookie-notice">We use cookies.</div>
      <main><h1>Rain &amp; wind</h1><p>It rained  all <b>day</b>long.<br>Then it<!-- not --> stopped.
      <p>Rivers rose <script>var x = "</p>";</script>by a metre in the valley.</p>
      <div class="comments"><p>First reader: I saw it too, and it was wet for hours.</p></div></main>
      <footer>&copy; Someone</footer></body></html>"""
    assert main_text(page) == ("Rain & wind It rained all daylong. Then it stopped. "
                               "Rivers rose by a metre in the valley.")


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "</div></div>", "<!-- open", "<div>" * 3000])
def test_main_text_of_odd_pages_is_empty(html):
    assert main_text(html).strip("<p ") == ""


@pytest.mark.parametrize("opening", ["<div class='content with-sidebar'>", "<p title=\"5\" tall\">", "<p class='social policy'>",
                                     "<div class=page-sidebar><main>", "<div class=widget>", "<img alt='It's nice'>"])
def test_names_and_quotes_in_tags_do_not_hide_the_article(opening):
    assert main_text(f"<body>{opening}The river rose by a metre, and the valley was under water.") == (
        "The river rose by a metre, and the valley was under water.")


def test_long_comments_are_not_the_article():
    comments = "".join(f"<div><p>Reader {n}: I saw it too, and it was wet for hours and hours.</p></div>" for n in range(30))
    page = f"<body><div><h1>Rain</h1><p>It rained all day long.</p></div><div class='reader-comments'><div>{comments}</div></div>"
    assert main_text(page) == "Rain It rained all day long."


@pytest.mark.parametrize("broken", ["<a ", "<a title=\"", "<div>", "<p><b>", "<li><ul>", "</div>", "<a b='", "= \" <i"])
def test_broken_pages_take_linear_time(broken):
    started = time.process_time()
    main_text(broken * 60_000)
    assert time.process_time() - started < 20


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>One</p>", 5), (1, "u", "<p>One</p>", 5), (2, None, None, None)],
                                  "page_id long, url string, html string, text int")
    got = sorted(tuple(r) for r in extract_main_text(pages).fillna("").collect())
    assert got == [(1, "u", "One", 3), (1, "u", "One", 3), (2, "", "", 0)]


def test_shingles_are_those_of_the_words():
    for text in ["", "a", "A b\tc d E", "x " * 9, " ".join(prose(1, 300)), "é É\x0bß"]:
        words = text.encode().lower().split()
        expected = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        assert len(shingle_set(text, 4)) == len(expected)


def test_near_duplicates_equal_brute_force(spark):
    base, other = prose(2, 120), prose(3, 100)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(other))]
    for n in range(4, 40):  # copies that each differ from the first in a word or two, so that some are linked in chains
        copy = list(base)
        for k in range(n % 4):
            copy[(n * 7 + k * 31) % len(copy)] = f"edit{n}{k}"
        rows.append((n, " ".join(copy)))
    rows += [(60 + n, " ".join(prose(100 + n, 50))) for n in range(10)]
    sets = {i: shingle_set(t, 5) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r for r in group_near_duplicates(table(spark, rows)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i for i, r in got.items() if r["kept"]} == {i for i in group if group[i] == i}


def test_near_duplicates_of_odd_rows(spark):
    got = [tuple(r) for r in group_near_duplicates(table(spark, ODD)).collect()]
    assert len(got) == len(ODD)
    assert {(i, c) for i, _, c, _ in got} == {(i, i) for i, _ in ODD} and all(kept for *_, kept in got)
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 130)} == {k: v for k, v in got.items() if k != v}


def test_repeated_lines_keep_the_earliest(spark):
    line, short = " ".join(prose(4, 20)), "too short to count"
    rows = [(2, f"start\n{line.upper()}\n{short}"), (1, f"{line}\n{line}\nend"), (3, short), *ODD]
    got = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert got[1]["text"] == f"{line}\nend"
    assert got[2]["text"] == f"start\n{short}"
    original = dict(rows)[2]
    assert [original[s["start"] : s["end"]] for s in got[2]["removed"]] == [line.upper()]
    assert got[3]["text"] == short and got[90]["text"] is None and got[91]["text"] == ""
    assert (got[1]["id"], got[1]["row"]) == ("x", 1)
    across = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, rows), within=False).collect()}
    assert across[1] == rows[1][1] and across[2] == f"start\n{short}"
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_short_lines_go_where_many_words_in_a_row_repeat(spark):
    verse = [" ".join(prose(30 + n, 4)) for n in range(6)]
    rows = [(1, "\n".join(["first", *verse, "end"])), (2, "\n".join(["second", *verse[:3], "", *verse[3:], "other end"])),
            (3, "\n".join([verse[0], "alone", verse[2], verse[3], "and so on"])), (4, "\n".join([" ".join(prose(40, 15)), "tail"])),
            (5, "\n".join(["head", " ".join(prose(40, 15)), "tail", "more"]))]
    got = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert {i: r["text"] for i, r in got.items()} == dict(rows) | {2: "second\n\nother end", 5: "head\nmore"}
    assert [rows[1][1][s["start"] : s["end"]] for s in got[2]["removed"]] == verse


def test_passages_inside_lines_go_as_brute_force_says(spark):
    shared, length = [prose(60 + n, 70) for n in range(4)], 20
    rows = []
    for n in range(24):  # each text holds one of the passages somewhere within its only line; é takes two bytes
        own = ["é" + x for x in prose(200 + n, 60)]
        rows.append((n, " ".join(own[: 2 * n] + shared[n % 4] + own[2 * n :]) + ("\n" if n % 3 else "  \r\nend")))
    rows += [(50, "na na na\n" * 70), (51, " ".join(shared[0][:19]))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string")
    got = {r["doc_id"]: r for r in remove_repeated_lines(docs, length).collect()}
    seen = set()
    for i, text in rows:
        words, repeated = text.split(), set()
        runs = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        for k, run in enumerate(runs):
            if run in seen:
                repeated.update(range(k, k + length))
        seen.update(runs)
        gone = " ".join(text[s["start"] : s["end"]] for s in got[i]["removed"]).split()
        assert len(got[i]["text"].split()) + len(gone) == len(words)
        if i < 50:
            assert set(gone) <= {words[k] for k in repeated} and len(gone) >= 0.5 * len(repeated)
    assert got[50]["text"].split() == ["na"] * length and got[51]["text"] == rows[-1][1]


@pytest.mark.parametrize("length", [12, 45])
def test_passages_little_longer_than_the_least_go_whole(spark, length):
    rows = []
    for n in range(60):  # pairs of texts with one passage in common, from one word too short to five words longer than the least
        shared, own = prose(700 + n // 2, length + n // 2 % 7 - 2), prose(900 + n, 80)
        rows.append((n, " ".join([*own[:n], "<", *shared, f">{n}", *own[n:]])))
    got = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, rows), length, within=False).collect()}
    for n, text in rows:
        shared = text[text.index("<") : text.rindex(" >")]
        whole = n % 2 and len(shared.split()) >= length
        assert [text[s["start"] : s["end"]] for s in got[n]["removed"]] == ([shared] if whole else [])


def test_contamination_is_found_in_documents_without_an_id(spark):
    item = " ".join(prose(50, 20))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = find_contamination(table(spark, [(None, item), (None, "something else")]), benchmark).collect()
    assert sorted((r["n_words"], r["n_hit"], r["items"]) for r in got) == [(2, 0, []), (20, 20, ["7"])]


def test_only_contaminated_documents_are_rejected_without_an_id(spark, tmp_path):
    item = " ".join(prose(50, 20))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(None, item), (None, "something else"), (1, item), (2, "more"), (3, None)])
    got = reject_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == [("2", "more"), ("3", None), ("None", "something else")]


def test_contamination_equals_brute_force(spark):
    item, tiny = prose(5, 30), ["zz", "yy"]
    items = [(7, " ".join(item)), (10, "Zz, yy!"), (11, None), (12, "..."), (None, "a text without an id")]
    rows = [(1, " ".join(prose(6, 40) + item[5:18] + prose(7, 9))), (2, " ".join(item[3:15])), (3, "- ".join(item)),
            (4, " ".join([*prose(8, 5), *tiny, *prose(9, 5)])), *ODD]
    benchmark = spark.createDataFrame([(i, t, "w") for i, t in items], "item_id long, text string, words string")
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def expected(text):
        words, hit, found = word.findall((text or "").encode().lower()), set(), set()
        for i, t in items:
            own = word.findall((t or "").encode().lower())
            size = min(13, len(own))
            runs = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own and i is not None else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in runs:
                    hit.update(range(k, k + size))
                    found.add(str(i))
        return len(words), len(hit), tuple(sorted(found))

    got = sorted((str(r[0]), r[1], r[2], tuple(r[3])) for r in find_contamination(table(spark, rows), benchmark).collect())
    assert got == sorted((str(i), *expected(t)) for i, t in rows)
    assert any(n_hit == 13 for _, _, n_hit, _ in got)


def test_token_counts_equal_the_encoder(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*ODD, (1, "Two  spaces, then\na line. "), (2, " ".join(prose(10, 5000)))]
    got = count_prefixes(table(spark, rows), path, 100, keep_prefixes=True).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == sorted(
        (str(i), len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in rows)
    long = next(r for r in got if r["doc_id"] == 2)
    text = dict(rows)[2]
    for end, tokens in list(zip(long["prefix_chars"], long["prefix_tokens"]))[:200]:
        assert len(pieces.encode(text[:end])) == tokens
    assert len(pieces.encode(text[: long["fit_chars"]])) <= 100


def test_packing_places_every_token_once(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, (5, "<|endoftext|>it's"), *((100 + n, " ".join(prose(n, n * 9))) for n in range(30))]
    got = pack(table(spark, rows), path, capacity=64).collect()
    ids = {}
    for i, text in rows:
        ids[i] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for r in got:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 64 * r["piece"] and len(part) == r["length"]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
    assert sum(r["length"] for r in got) == sum(len(ids[i]) for i, _ in rows)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(table(spark, []), path).collect() == []


def test_packing_plan_fills_gaps_exactly():
    # 10 = 6 + 4 = 5 + 3 + 2 = 7 + 1 + 1 + 1: no token of room is left.
    plan, sequences = packing_plan({6: 2, 4: 2, 5: 1, 3: 1, 2: 1, 7: 1, 1: 3}, 10)
    assert sequences == 4 and plan["length"].nunique() == 7
    assert packing_plan({}, 10)[1] == 0


def test_texts_are_linked_though_the_center_of_their_bucket_is_unlike_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda shingles: [7])
    text = " ".join(f"w{n}" for n in range(50))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "nothing in common with the others")],
                                 "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_alike_texts_are_found_among_many_of_one_template(spark):
    template, rows = prose(20, 240), []
    for n in range(300):  # every text fills the same gaps in its own way, which leaves any two about 60 % alike
        rows.append((n, " ".join(template + prose(1000 + n, 64))))
    for n in range(6):  # but for a few copies with a word changed
        words = rows[40 * n + 11][1].split()
        words[100 + n] = "changed"
        rows.append((300 + n, " ".join(words)))
    sets = {i: shingle_set(t, 5) for i, t in rows}
    expected = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                expected[a] = min(expected[a], expected[b])
    assert {i: c for i, c in expected.items() if i != c} == {300 + n: 40 * n + 11 for n in range(6)}
    got = group_near_duplicates(table(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_texts_of_one_template_are_not_all_paired(spark):
    template = prose(20, 240)
    for size in (60, 240):
        texts = {n: template + prose(1000 + n, 64) for n in range(size)}
        copies = {size + n: [*texts[n][:-1], "changed"] for n in range(5)}
        rows = spark.createDataFrame([(i, " ".join(w)) for i, w in (texts | copies).items()], "id long, text string")
        found = near_duplicates.likely_pairs(rows.selectExpr("id", "id AS group"), rows, 5, 80).collect()
        assert {tuple(sorted(r)) for r in found} == {(n, size + n) for n in range(5)}
