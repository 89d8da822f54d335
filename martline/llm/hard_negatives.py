"""Hard negatives for contrastive training, found exactly with cover trees.

An anchor's positives are its most similar rows of the same label; its hard
negatives are the most similar rows of other labels whose similarity lies in a
window below that of the positive. Similarity is the inner product.

Candidates get one more component that makes their lengths equal. They then lie
on a sphere, where the angle around a node's centre that covers all rows below
the node bounds their inner products with any anchor from above and from below.
The tree's upper part is shared: rows go to the region of their nearest centre,
and regions to blocks, so that equal or close rows are spread over many tasks.
Each block has its own cover tree. An anchor visits only the regions and nodes
that its window and its best finds so far leave open, the most promising first,
and compares itself with the rows of the leaves it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.session import materialize

#: Rows of a tree, and anchors that search it in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 5000, 2000

#: Regions at most, and rows of the sample from which their centres come. It also gives each search its first bound.
REGIONS, SAMPLE_ROWS = 1000, 5000

#: Rows of a leaf on average, and how much narrower each level of a tree is than the one above.
LEAF_ROWS, NARROWER = 200, 1.3

ROW = "id long, label long, vector array<double>"
ASKED = f"{ROW}, low double, high double"


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a component that makes their lengths equal, scaled to length 1."""
    missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, missing]) / (longest or 1.0)


def spread_centres(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stand far apart, and the angle of each to those before it: always the row farthest from all chosen."""
    chosen, gaps = [0], [np.pi]
    nearest = points @ points[0]
    while len(chosen) < most and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        gaps.append(float(np.arccos(np.clip(nearest[chosen[-1]], -1, 1))))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return np.array(chosen), np.array(gaps)


def bounds(products: np.ndarray, radius: np.ndarray, longest_product: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of anchors with rows within `radius` of centres.

    `products` are the cosines of the anchors to the centres. Rounding is allowed for.
    """
    angle, slack = np.arccos(np.clip(products, -1, 1)), 1e-6 * (1 + longest_product)
    return (np.cos(np.minimum(angle + radius, np.pi)) * longest_product - slack,
            np.cos(np.maximum(angle - radius, 0)) * longest_product + slack)


class CoverTree:
    """Levels of centres, each a superset of the one above, with the angle that covers what lies below."""

    def __init__(self, rows: pd.DataFrame, longest: float):
        vectors = np.stack(rows["vector"].to_numpy())
        points, self.longest = on_sphere(vectors, longest), longest
        chosen, gaps = spread_centres(points, len(points) // LEAF_ROWS + 1)
        self.centres = points[chosen]
        nearest = (points @ self.centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        self.starts = np.searchsorted(nearest[order], np.arange(len(chosen) + 1))
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, points, below = vectors[order], points[order], nearest[order]

        #: Per level from the top: for each centre of it, its centre in the level above and its covering angle.
        self.levels, size = [], len(chosen)
        while size:
            radius = np.zeros(size)
            np.maximum.at(radius, below, np.arccos(np.clip((points * self.centres[below]).sum(axis=1), -1, 1)))
            wider = int((gaps > gaps[size - 1] * NARROWER).sum()) if size > 1 else 0
            parent = (self.centres[:size] @ self.centres[:wider].T).argmax(axis=1) if wider else np.zeros(size, np.int64)
            self.levels.insert(0, (parent, radius))
            below, size = parent[below], wider

    def open_leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The greatest inner product in each leaf that may hold one from `low` to `high`, else minus infinity."""
        lengths = np.sqrt((anchors**2).sum(axis=1))[:, None]
        cosines = anchors @ self.centres[:, :-1].T / np.maximum(lengths, 1e-300)
        parents = np.ones((len(anchors), 1), bool)
        for parent, radius in self.levels:
            least, greatest = bounds(cosines[:, : len(radius)], radius, lengths * self.longest)
            parents = parents[:, parent] & (greatest >= low[:, None]) & (least <= high[:, None])
        return np.where(parents, greatest, -np.inf)

    def search(self, asked: pd.DataFrame, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
        """The k best rows of each anchor from its `low` to its `high`, ties to the smaller id.

        Returns three arrays with one entry per row found (the anchor's place in
        `asked`, the row's place here, their inner product), and per anchor its k-th
        best product, minus infinity if there are fewer.
        """
        anchors, low, high = np.stack(asked["vector"].to_numpy()), asked["low"].to_numpy(), asked["high"].to_numpy()
        own, label = asked["id"].to_numpy()[:, None], asked["label"].to_numpy()[:, None]
        greatest = self.open_leaves(anchors, low, high)
        order = np.argsort(-greatest, axis=1, kind="stable")
        best = np.full((len(asked), k), -np.inf)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        # All anchors go on to their next leaf together, and those at the same leaf compare themselves with it at once.
        for leaf in order.T:
            hope = greatest[np.arange(len(asked)), leaf]
            going = (hope > -np.inf) & (hope >= best[:, -1])
            if not going.any():
                break
            for here in np.unique(leaf[going]):
                who, start, stop = np.flatnonzero(going & (leaf == here)), self.starts[here], self.starts[here + 1]
                products = anchors[who] @ self.vectors[start:stop].T
                fits = (self.labels[start:stop] == label[who]) == same_label
                fits &= (self.ids[start:stop] != own[who]) & (products >= low[who, None]) & (products <= high[who, None])
                products[~fits] = -np.inf
                best[who] = -np.sort(np.partition(-np.column_stack([best[who], products]), k - 1, axis=1)[:, :k], axis=1)
                row, at = np.nonzero(fits & (products >= best[who, -1:]))
                found.append((who[row], at + start, products[row, at]))
        anchor, places, products = map(np.concatenate, zip(*found))
        order = np.lexsort((self.ids[places], -products, anchor))
        first = np.searchsorted(anchor[order], anchor[order])
        order = order[np.arange(len(order)) - first < k]
        return anchor[order], places[order], products[order], best[:, -1]


class Forest:
    """The candidates in regions and blocks, ready to be searched."""

    def __init__(self, rows: DataFrame):
        """`rows` has the columns of ROW; all vectors have the same length."""
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        facts = rows.agg(F.count("*").alias("rows"), F.max(length).alias("longest")).first()
        self.longest = longest = facts.longest or 0.0
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
        self.sample = CoverTree(sample, longest) if len(sample) else None
        points = on_sphere(np.stack(sample["vector"].to_numpy()), longest) if len(sample) else np.zeros((1, 1))
        centres = points[spread_centres(points, min(REGIONS, facts.rows // BLOCK_ROWS + 1))[0]]

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    near = on_sphere(np.stack(batch["vector"].to_numpy()), longest) @ centres.T
                    yield batch.assign(region=near.argmax(axis=1), angle=np.arccos(np.clip(near.max(axis=1), -1, 1)))

        placed = materialize(rows.mapInPandas(place, f"{ROW}, region long, angle double"))
        regions = placed.groupBy("region").agg(F.max("angle").alias("radius"),
                                               F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).toPandas()
        #: At most REGIONS of each.
        self.regions, self.radius = regions["region"].to_numpy(), regions["radius"].to_numpy()
        self.centres = centres[self.regions] if len(regions) else centres
        self.blocks = rows.sparkSession.createDataFrame(regions[["region", "blocks"]], "region long, blocks long")
        self.rows = (placed.join(F.broadcast(self.blocks), "region")
                     .select("id", "label", "vector", "region", F.pmod(F.xxhash64("id"), "blocks").alias("block")))

    def search(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(anchor, high, rank, found, product): for each row of `asked` (columns of ASKED) its k best within low and high.

        Only rows of the anchor's label are looked at, or only those of other labels.
        """
        sample, regions, centres, radius, longest = self.sample, self.regions, self.centres, self.radius, self.longest

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch) or sample is None:
                    continue
                anchors = np.stack(batch["vector"].to_numpy())
                # What k rows of the sample reach, the k best of all rows reach too.
                batch["low"] = np.maximum(batch["low"], sample.search(batch, k, same_label)[-1])
                lengths = np.sqrt((anchors**2).sum(axis=1))[:, None]
                least, greatest = bounds(anchors @ centres[:, :-1].T / np.maximum(lengths, 1e-300), radius, lengths * longest)
                visits = (greatest >= batch["low"].to_numpy()[:, None]) & (least <= batch["high"].to_numpy()[:, None])
                batch["region"] = [regions[row] for row in visits]
                yield batch

        routed = (asked.mapInPandas(route, f"{ASKED}, region array<long>").withColumn("region", F.explode("region"))
                  .join(F.broadcast(self.blocks), "region")
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        routed = materialize(routed)
        cell = ["region", "block"]
        parts = routed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("parts"))
        routed = routed.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id", "high"), "parts")).drop("parts")
        rows = self.rows.join(parts, cell).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

        def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(rows):
                return pd.DataFrame({"anchor": [], "high": [], "found": [], "product": []})
            tree = CoverTree(rows, longest)
            anchor, places, products, _ = tree.search(asked, k, same_label)
            return pd.DataFrame({"anchor": asked["id"].to_numpy()[anchor], "high": asked["high"].to_numpy()[anchor],
                                 "found": tree.ids[places], "product": products})

        cell = [*cell, "part"]
        found = (routed.groupBy(cell).cogroup(rows.groupBy(cell))
                 .applyInPandas(search, "anchor long, high double, found long, product double"))
        best = Window.partitionBy("anchor", "high").orderBy(F.desc("product"), "found")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                        high_percent: int = 95, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """The hard negatives of each row where the column `is_anchor` holds, for each of its positives.

    An anchor's positives are the `positives` other rows of its label with the
    largest inner product. For each, the `negatives` rows of other labels with the
    largest inner product from `low_percent` to `high_percent` of the positive's are
    returned: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Equal products go by the smaller id; fewer rows are returned
    where there are no more, and none for positives without a negative.

    Components must be whole numbers; inner products are exact up to 2**53. Rows
    without an id, a label or a vector take no part, nor do vectors with NULL or
    non-finite components or of another length than most. Of rows with the same id,
    the one with the smallest label and then vector counts. No rows give no rows.
    """
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                         .select("id", "row.*"))
    most = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.filter(F.size("vector") == (most.size if most else 0))

    # Of equal rows, an anchor's results can hold only the first few besides itself.
    equal = Window.partitionBy("vector", "label").orderBy("id")
    candidates = usable.withColumn("nth", F.row_number().over(equal)).filter(F.col("nth") <= max(positives + 1, negatives))
    forest = Forest(materialize(candidates.select("id", "label", "vector")))

    everything = F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    anchors = usable.filter("anchor").select("id", "label", "vector")
    near = materialize(forest.search(anchors.select("*", *everything), positives, same_label=True).select(
        F.col("anchor").alias("id"), F.col("found").alias("positive_id"), F.col("product").alias("positive_score")))
    # Whole numbers from low_percent to high_percent of the positive's product.
    low, high = (F.col("positive_score") * percent / 100 for percent in (low_percent, high_percent))
    near = near.withColumns({"low": F.ceil(low).cast("double"), "high": F.floor(high).cast("double")}).filter("low <= high")
    windows = near.select("id", "low", "high").distinct().join(anchors, "id").select("id", "label", "vector", "low", "high")
    hard = forest.search(windows, negatives, same_label=False).withColumnRenamed("anchor", "id")
    return near.join(hard, ["id", "high"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("product").cast("long").alias("negative_score"))
