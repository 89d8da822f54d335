"""Nearest neighbours by inner product through a permutation index.

Every vector is represented by the order of the pivots nearest to it, and
posted in the inverted file of each of its first few pivots. A query reads the
files of its own nearest pivots, ranks what it finds by the footrule distance
between the two orders, and takes the true inner product of the best ranked.

Vectors get one more component that makes their lengths equal, which turns the
largest inner product into the smallest angle, for which pivots are ordered.
Long inverted files are split into blocks, and so are the queries that read
them, so a value that very many vectors share is spread over many tasks. Queries that find too few vectors are
compared with all of them, again in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.session import materialize

#: Pivots, and the bounded sample of vectors from which they are taken (the first by a hash of the id).
PIVOTS = 128

#: Pivots in whose files a vector is posted, and files that a query reads.
POSTED, READ = 8, 20

#: Pivots of a vector's order that the footrule distance looks at.
ORDER = 64

#: Vectors of one file, and queries that read it, that one task holds at a time.
BLOCK_ROWS = 4000


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, longest: float, length: int,
                 query: bool = False) -> np.ndarray:
    """For each vector its `length` nearest pivots, nearest first."""
    # A query's added component is zero: its own length does not change an order of inner products.
    missing = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    near = np.column_stack([vectors, missing]) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :length].astype(np.int16)


def footrule(queries: np.ndarray, rows: np.ndarray, pivots: int) -> np.ndarray:
    """Distance between two sets of pivot orders; a pivot missing from an order counts as standing after it."""
    length = queries.shape[1]
    places = np.full((pivots, len(rows)), length, np.int8)
    places[rows.astype(np.int64), np.arange(len(rows))[:, None]] = np.arange(length, dtype=np.int8)
    total = np.zeros((len(queries), len(rows)), np.int16)
    for place in range(length):
        total += np.abs(places[queries[:, place]] - np.int8(place))
    return total


def best_products(queries: pd.DataFrame, rows: pd.DataFrame, k: int, candidates: np.ndarray | None) -> pd.DataFrame:
    """The k rows with the largest inner product for each query, ties to the smaller id.

    Only the rows at the places in `candidates` are multiplied, if it is given.
    """
    ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
    everything, found, scores = np.arange(len(ids)), [], []
    for n, (query_id, asked) in enumerate(zip(queries["id"].to_numpy(), queries["vector"])):
        at = everything if candidates is None else candidates[n]
        at = at[ids[at] != query_id]
        # Summed row by row, so that equal vectors have equal products; a matrix product may round them apart.
        products = (vectors[at] * asked).sum(axis=1)
        best = np.lexsort((ids[at], -products))[:k]
        found.append(at[best])
        scores.append(products[best])
    return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), [*map(len, found)]),
                         "vec_id": ids[np.concatenate(found)], "score": np.concatenate(scores)})


def in_blocks(queries: DataFrame, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides, which meet by `key` and `block`, with a column `part` that deals the queries of each `key` to blocks.

    The rows are copied to every part.
    """
    parts = F.broadcast(queries.groupBy(key).agg(F.countDistinct("id").alias("n"))
                        .select(key, F.ceil(F.col("n") / BLOCK_ROWS).alias("parts")))
    return (queries.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts"),
            rows.join(parts, key).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .drop("parts"))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, rerank: int = 1500, id_col: str = "vec_id",
                             vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each row where the column `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in
    double precision; equal scores are ranked by id. Every row but the query's own
    is a candidate; of each block of a file, the `rerank` best by footrule are
    scored. Rows whose vector is NULL, all zero, of another length than most, or
    has NULL or non-finite components take no part, and neither do rows without
    an id. Repeated ids count once, with any one of their vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            is_query.alias("query")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = materialize(usable.filter(F.size("vector") == sizes["size"]))

    # Orders do not depend on the unit of the vectors; with the largest component as unit, squares neither vanish nor overflow.
    unit = usable.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    longest = usable.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / unit) * (x / unit))))).first()[0]
    # Equal vectors would make pivots that tell nothing apart.
    sample = (usable.groupBy("vector").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id")).limit(PIVOTS)
              .select("vector").collect())
    pivots = np.array([row.vector for row in sample]) / unit
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(axis=1), 0))]) / longest
    order, posted, read = (min(n, len(pivots)) for n in (ORDER, POSTED, READ))

    def place(query: bool):
        def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    vectors = np.stack(rows["vector"].to_numpy()) / unit
                    rows["pivots"] = list(pivot_orders(vectors, pivots, longest, order, query))
                    yield rows
        return placed

    indexed = "id long, vector array<double>, pivots array<short>"
    rows = materialize(usable.select("id", "vector").mapInPandas(place(False), indexed))
    queries = materialize(usable.filter("query").select("id", "vector").mapInPandas(place(True), indexed))

    files = rows.select("id", "vector", "pivots", F.explode(F.slice("pivots", 1, posted)).alias("file"))
    blocks = files.groupBy("file").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    files = files.join(F.broadcast(blocks), "file").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    readers = (queries.select("id", "vector", "pivots", F.explode(F.slice("pivots", 1, read)).alias("file"))
               .join(F.broadcast(blocks.select("file", F.col("blocks").alias("last"))), "file")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - 1))))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows, found = rows.sort_values("id", ignore_index=True), []
        theirs = np.stack(rows["pivots"].to_numpy())
        for start in range(0, len(queries), 256):
            some = queries.iloc[start : start + 256]
            distance = footrule(np.stack(some["pivots"].to_numpy()), theirs, len(pivots))
            # Equal distances keep the order of the ids.
            ranked = distance.astype(np.int64) * len(rows) + np.arange(len(rows))
            depth = min(rerank, len(rows))
            best = np.argpartition(ranked, depth - 1, axis=1)[:, :depth]
            found.append(best_products(some, rows, k, best))
        return pd.concat(found, ignore_index=True)

    readers, files = in_blocks(readers, files, "file")
    found = materialize(readers.groupBy("file", "block", "part").cogroup(files.groupBy("file", "block", "part"))
                        .applyInPandas(search, result).distinct())

    # Too few: all rows are looked at, in blocks of rows and of queries.
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).filter(F.col("n") >= k).select("query_id")
    short = materialize(queries.join(enough, F.col("id") == F.col("query_id"), "left_anti").select("id", "vector"))
    if short.head(1):
        count = rows.count() // BLOCK_ROWS + 1
        asked = short.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
        there = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"))

        def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if not len(queries) or not len(rows):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return best_products(queries, rows, k, None)

        asked, there = in_blocks(asked, there, "block")
        found = found.unionByName(asked.groupBy("block", "part").cogroup(there.groupBy("block", "part"))
                                  .applyInPandas(compare, result)).distinct()

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
