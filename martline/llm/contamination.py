"""Find benchmark passages in documents by winnowing, with Spark SQL functions only.

Both sides are fingerprinted: of every WINDOW consecutive hashes of GRAM words
the smallest is kept. Two texts that share GRAM + WINDOW - 1 = 13 words
therefore share a fingerprint, wherever the passage lies. Documents that share
one are looked at again: a passage counts only where all of its 13 words occur
in a row. Items of fewer than 13 words are looked for whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.small_side import small_side
from martline.session import materialize

#: Words of a passage that must occur in a row.
PASSAGE = 13

GRAM, WINDOW = 9, 5

#: What stands between words: these are runs of a-z, 0-9 and anything beyond ASCII, after A-Z became a-z.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated once per row although `use` refers to it for every element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, hashed; an empty array for NULL."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def runs(words: Column, length: Column | int) -> Column:
    """The hash of every run of `length` words, in order; empty if there are fewer."""
    length = F.lit(length) if isinstance(length, int) else length

    def hashed(words: Column) -> Column:
        last = F.size(words) - length + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda i: F.xxhash64(F.slice(words, i, length)))
                      ).otherwise(F.array().cast("array<bigint>"))

    return computed_once(words, hashed)


def fingerprints(words: Column) -> Column:
    """The smallest hash of every WINDOW consecutive runs of GRAM words, each once."""

    def smallest(grams: Column) -> Column:
        windows = F.sequence(F.lit(1), F.greatest(F.size(grams) - WINDOW + 1, F.lit(1)))
        return F.array_distinct(F.filter(F.transform(windows, lambda i: F.array_min(F.slice(grams, i, WINDOW))),
                                         lambda x: x.isNotNull()))

    return computed_once(runs(words, GRAM), smallest)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of `docs` lie in passages of `benchmark` items.

    Returns a row per row of `docs`: the id column, n_words, n_hit (words inside
    an occurrence of any passage) and items (the ids, as sorted strings, of the
    items that occur). A passage is 13 consecutive words of an item, or all
    words of a shorter one. NULL and empty texts have no words and items without
    words occur nowhere. Rows that share an id are one document for the search,
    and each is counted by its own words. Items without an id are left out.
    """
    items = materialize(benchmark.filter(F.col(item_col).isNotNull())
                        .select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
                        .filter(F.size("words") > 0))
    passages = (items.withColumn("length", F.least(F.size("words"), F.lit(PASSAGE)))
                .select("item", "length", F.explode(runs(F.col("words"), F.col("length"))).alias("passage")))
    passages = small_side(passages.groupBy("length", "passage").agg(F.sort_array(F.collect_set("item")).alias("items")))

    # Inside a struct, a NULL id equals another one, so that documents without an id find their passages again.
    doc_id = F.struct(F.col(id_col).alias("value")).alias("id")
    texts = docs.select(doc_id, words_of(F.col(text_col)).alias("words"))
    prints = small_side(items.filter(F.size("words") >= PASSAGE)
                   .select(F.explode(fingerprints(F.col("words"))).alias("print")).distinct())
    found = (texts.select("id", F.explode(fingerprints(F.col("words"))).alias("print"))
             .join(prints, "print").select("id", F.lit(PASSAGE).alias("length")))
    for row in passages.filter(F.col("length") < PASSAGE).select("length").distinct().collect():
        short = passages.filter(F.col("length") == row.length).select("passage")
        found = found.unionByName(
            texts.select("id", F.explode(F.array_distinct(runs(F.col("words"), row.length))).alias("passage"))
            .join(short, "passage").select("id", F.lit(row.length).alias("length")))

    # Only documents with a shared fingerprint are read and cut into passages again.
    key = F.xxhash64("words")
    places = (docs.select(doc_id, F.col(text_col).alias("text"))
              .join(small_side(found.distinct()), "id").withColumn("words", words_of(F.col("text"))).select(
                  "id", key.alias("text_key"), "length", F.posexplode(runs(F.col("words"), F.col("length"))).alias("at", "passage"))
              .join(passages, ["length", "passage"]))
    hits = places.groupBy("id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1))))).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (texts.select("id", key.alias("text_key"), F.size("words").alias("n_words"))
            .join(hits, ["id", "text_key"], "left")
            .select(F.col("id.value").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
