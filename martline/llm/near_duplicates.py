"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two signature values, the
smallest and the largest, so half as many permutations are needed as with
minima alone. Bands of signature values name buckets; documents that share a
bucket are candidates.

The work stays linear in the size of a group of copies. Documents with the
same shingles form one class, which is searched once. In a bucket every class
is first compared with one center only: the class that shares most buckets with
others, which tends to be what the copies were made from. Links are confirmed
on the full shingle sets. Further centers are tried while they link many.

Classes that then share a bucket but no group are compared with each other
through their rarest shingles: two sets that are alike enough must share one of
those, so no link is missed, and texts that only share a template do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.llm.components import connected_components
from martline.llm.small_side import small_side
from martline.llm.shingles import FACTOR, mixed, shingle_set
from martline.session import materialize

#: Signature values to a band, and bands. Texts that are 80 % alike share no band once in 14,000 pairs.
BAND_VALUES, BANDS = 5, 24

#: Another center is tried while at least one in so many comparisons with the last ones gave a link.
FRUITFUL = 10

#: Documents compared with one and the same document by one task at a time.
PIECE_ROWS = 1000

MULTIPLIERS = mixed(np.arange(1, BAND_VALUES * BANDS // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band for a set of shingle hashes."""
    lows = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    highs = np.zeros(len(MULTIPLIERS), np.uint64)
    for start in range(0, len(shingles), 2048):
        permuted = MULTIPLIERS[:, None] * shingles[start : start + 2048]
        np.minimum(lows, permuted.min(axis=1), out=lows)
        np.maximum(highs, permuted.max(axis=1), out=highs)
    # A band takes its values from different permutations.
    bands = np.concatenate([lows, highs]).reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys * np.uint64(FACTOR) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of shingles, two hashes of the whole set, and its buckets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for value in batch.column(1):
                shingles = shingle_set(value.as_py(), words)
                sizes.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64).astype(np.int64))
                second.append(mixed(shingles).sum(dtype=np.uint64).astype(np.int64))
                bands.append(band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, first, second)),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_1", "set_2", "bands"])

    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType),
                           *(T.StructField(x, T.LongType()) for x in ("n_shingles", "set_1", "set_2")),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    return docs.mapInArrow(sign, schema)


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least `percent` % of their union.

    The texts of each `a` come first in their partition, then those of its `b`s
    stream past. An `a` with many partners is repeated, once for each piece of them.
    """
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    pieces = F.ceil(F.col("n") / PIECE_ROWS).cast("int")
    firsts = counts.select(F.col("a").alias("id"), "a", F.lit(0).alias("part"),
                           F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    others = pairs.join(counts, "a").select(F.col("b").alias("id"), "a", F.lit(1).alias("part"),
                                            F.pmod(F.hash("b"), pieces).alias("piece"))
    rows = (docs.join(firsts.unionByName(others), "id")
            .repartition("a", "piece").sortWithinPartitions("a", "piece", "part", "id")
            .select("a", "piece", "part", "id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sets = None, []
        for batch in batches:
            found = []
            for row, (a, piece, part) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                if (a, piece) != now:
                    now, sets = (a, piece), []
                own = shingle_set(batch.column(4)[row].as_py(), words)
                if part == 0:
                    if not any(np.array_equal(own, x) for x in sets):
                        sets.append(own)
                    continue
                for other in sets:
                    if 100 * min(len(own), len(other)) >= percent * max(len(own), len(other)):
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(other) - shared):
                            found.append(row)
                            break
            rows_found = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows_found), batch.column(3).take(rows_found)],
                                             ["a", "b"])

    kind = docs.schema["id"].dataType
    return rows.mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def likely_pairs(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups of `members` (id, group), with all that are at least `percent` % alike.

    Shingles that only one group has cannot link anything. The others of every
    set are put in one common order, rare ones first. The first shingle that two
    sets share leaves at most the rest of either to share, so for sets that are
    alike it stands near the beginning of both.
    """
    texts = materialize(texts.join(small_side(members), "id").select("id", "group", "text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(batch.column(2)):
                own = shingle_set(value.as_py(), words)
                same, size = pa.array(np.full(len(own), row)), pa.array(np.full(len(own), len(own)))
                # The sum tells the texts of one id apart.
                whole = pa.array(np.full(len(own), own.sum(dtype=np.uint64)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), whole, size, pa.array(own.view(np.int64))],
                    ["id", "group", "whole", "size", "shingle"])

    sets = texts.mapInArrow(split, T.StructType([texts.schema["id"], texts.schema["group"],
                                                 *(T.StructField(x, T.LongType()) for x in ("whole", "size", "shingle"))]))
    several = F.min("group") != F.max("group")
    lists = sets.groupBy("shingle").agg(F.count("*").alias("n"), several.alias("several")).filter("several")
    common_first = Window.partitionBy("id", "whole").orderBy(F.desc("n"), "shingle")
    starts = (sets.join(lists.select("shingle", "n"), "shingle").withColumn("rest", F.row_number().over(common_first))
              .filter(100 * F.col("rest") >= percent * F.col("size")).select("id", "group", "shingle", "rest", "size"))
    starts = materialize(starts)
    meeting = starts.groupBy("shingle").agg(several.alias("several")).filter("several").select("shingle")
    starts = materialize(starts.join(small_side(meeting), "shingle", "left_semi"))
    x, y = starts.alias("x"), starts.alias("y")
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group")) & enough)
            .select(*pair("x.id", "y.id")).distinct())


def with_center(members: DataFrame, order: Column) -> DataFrame:
    """The members of each bucket with the id (and group) of the one that is last in `order`."""
    last = members.groupBy("bucket").agg(F.max(order).alias("last"))
    names = [c for c in ("id", "group") if c in last.schema["last"].dataType.names]
    return members.join(last.select("bucket", *(F.col(f"last.{c}").alias({"id": "center"}.get(c, f"center_{c}"))
                                                for c in names)), "bucket")


def pair(x: str, y: str) -> tuple[Column, Column]:
    return F.col(x).alias("a"), F.col(y).alias("b")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Groups of documents connected by shingle sets that are at least `percent` % alike.

    Returns a row per row of `docs`: the id column, n_shingles, component_id
    (the smallest id that can be reached over links) and kept (whether that is
    its own id). A document without words, or with a NULL text, is linked with
    nothing; one of fewer than `words` words is one shingle. Rows that share an
    id are one document, linked if any of their texts is. Rows without an id
    take no part: their component is NULL and they are kept. Other columns are
    not read; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(docs, words))

    # Classes of equal shingle sets, searched through their first document.
    same_set = ["set_1", "set_2", "n_shingles"]
    classes = materialize(signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set)
                          .agg(F.min("id").alias("first"), F.first("bands").alias("bands")))
    members = classes.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(members.join(shared, "bucket"))
    crowds = members.groupBy("id").agg(F.sum("n").alias("crowd"))
    # From here on only texts that share a bucket are read.
    texts = materialize(docs.join(small_side(crowds.select("id")), "id", "left_semi"))

    centered = materialize(with_center(members.join(crowds, "id"), F.struct("crowd", "id"))
                           .filter("id != center").select("bucket", *pair("center", "id")))
    tried = materialize(centered.select("a", "b").distinct())
    links = materialize(confirmed(tried, texts, words, percent))
    # A bucket whose members are all linked with its center needs no further look.
    apart = small_side(tried.join(links, ["a", "b"], "left_anti"))
    unlinked = centered.join(apart, ["a", "b"], "left_semi")
    unfinished = small_side(unlinked.select("bucket").distinct())
    members = materialize(members.join(unfinished, "bucket", "left_semi").select("bucket", "id"))
    compared = centered.join(unfinished, "bucket", "left_semi").count()
    found, turn = compared - unlinked.count(), 0
    while True:
        # Of the links so far, those to the smallest id of each group say as much as all.
        links = connected_components(links).select(*pair("node", "component"))
        placed = (members.join(links, F.col("id") == F.col("a"), "left")
                  .select("bucket", "id", F.coalesce("b", "id").alias("group")))
        still_open = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
        placed = materialize(placed.join(still_open.filter("low != high").select("bucket"), "bucket"))
        if not found or FRUITFUL * found < compared:
            break
        turn += 1
        members = placed.select("bucket", "id")
        pairs = materialize(with_center(placed, F.struct(F.xxhash64("id", "bucket", F.lit(turn)), "id", "group"))
                            .filter("group != center_group").select(*pair("center", "id")).distinct()
                            .join(tried, ["a", "b"], "left_anti"))
        new = materialize(confirmed(pairs, texts, words, percent))
        tried, links = tried.unionByName(pairs), links.unionByName(new)
        compared, found = pairs.count(), new.count()

    if placed.head(1):
        pairs = likely_pairs(placed.select("id", "group").distinct(), texts, words, percent)
        both_ways = tried.unionByName(tried.select(*pair("b", "a")))
        pairs = materialize(pairs.join(both_ways, ["a", "b"], "left_anti"))
        links = links.unionByName(materialize(confirmed(pairs, texts, words, percent)))

    same = (signed.filter("n_shingles > 0 AND id IS NOT NULL").select("id", *same_set)
            .join(classes.select("first", *same_set), same_set).filter("id != first")
            .select(F.col("first").alias("a"), F.col("id").alias("b")))
    groups = connected_components(links.unionByName(same))

    return (signed.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
