"""The whole corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words)]


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    texts = {n: prose(n, 80) for n in range(300)}
    for n in range(0, 300, 5):
        texts[n][10:60:10] = ["blorgon"] * 5  # stands for abuse in this test
    labels = [(n, n % 2, int(n % 5 == 0)) for n in texts]
    passage, item = prose(900, 60), prose(901, 40)
    texts |= {401: texts[1], 402: [*texts[2][:-1], "changed"], 403: prose(403, 50) + passage, 404: passage + prose(404, 50), 405: item}
    rows = [(n, " ".join(words)) for n, words in texts.items()]
    rows += [(500, None), (501, ""), (502, "one"), (502, "one"), (None, "a text without an id")]
    # The further columns have names that the stages might use themselves.
    docs = spark.createDataFrame([(*r, "k", "r", 0.9) for r in rows], "doc_id long, text string, key string, removed string, toxicity double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    lengths = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    clean = {n for n in range(300) if n % 5}
    assert set(lengths) == clean | {403, 404, 500, 501, 502, None}
    assert lengths[404] < 0.7 * lengths[403] and lengths[500] == lengths[501] == 1
