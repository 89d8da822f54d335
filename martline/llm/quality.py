"""Score document quality by attention over passages.

A document is a bag of passages and has one label. Every passage is encoded;
gated attention learns from the document labels alone which passages matter,
and the weighted sum of their encodings is classified. A short stretch of junk
can so decide about a long text, and a long text needs no single verdict on
each of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.session import materialize

#: Labelled documents that the model is fitted on at most (the first by a hash of the id).
TRAINING_ROWS = 8_000

#: Words of a passage.
PASSAGE_WORDS = 64

#: Kinds of bytes whose shares describe a passage.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r", b".,;:", b"!",
         b"?", b"|", b"#$%&*", b"'\"()-", b"<>[]{}/\\=_@+~^`"]
KIND = np.full(256, len(KINDS))
for number, signs in enumerate(KINDS):
    KIND[list(signs)] = number
FEATURES = len(KINDS) + 5


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage; an empty text is one empty passage."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros((1, FEATURES), np.float32)
    space = (data == 32) | ((data > 8) & (data < 14))
    begins = ~space & np.r_[True, space[:-1]]
    passage = np.maximum(np.cumsum(begins) - 1, 0) // PASSAGE_WORDS
    count = int(passage[-1]) + 1
    kinds = len(KINDS) + 1
    shares = np.bincount(passage * kinds + KIND[data], minlength=count * kinds).reshape(count, kinds).astype(np.float64)
    size = shares.sum(axis=1, keepdims=True)
    words = np.bincount(passage, weights=begins, minlength=count)
    again = np.bincount(passage[1:], weights=data[1:] == data[:-1], minlength=count)
    # How many different pairs of neighbouring bytes there are: few in texts that repeat themselves.
    pair = data[:-1].astype(np.int64) * 256 + data[1:]
    different = np.bincount(np.unique(passage[1:] * 65536 + pair) // 65536, minlength=count)
    rows = np.column_stack([np.sqrt(shares / size), words / size[:, 0] * 5, again / size[:, 0] * 5,
                            different / (size[:, 0] + 20), np.log1p(words) / 5])
    return rows.astype(np.float32)


class AttentionModel:
    """Gated attention over the encoded passages of a document, in numpy."""

    def __init__(self, width: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {
            "encode": draw.normal(0, FEATURES**-0.5, (FEATURES + 1, width)), "gate": draw.normal(0, width**-0.5, (width, width)),
            "view": draw.normal(0, width**-0.5, (width, width)), "attend": draw.normal(0, width**-0.5, width),
            "decide": np.zeros(width + 1)}

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for documents whose passages begin at `starts`."""
        w, lengths = self.weights, np.diff(np.r_[starts, len(rows)])
        x = np.column_stack([(rows - self.mean) / self.scale, np.ones(len(rows))])
        encoded = np.tanh(x @ w["encode"])
        view, gate = np.tanh(encoded @ w["view"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        raw = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), lengths)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        logit = pooled @ w["decide"][:-1] + w["decide"][-1]
        return {"x": x, "encoded": encoded, "view": view, "gate": gate, "attention": attention, "pooled": pooled,
                "chance": 1 / (1 + np.exp(-np.clip(logit, -30, 30))), "lengths": lengths}

    def gradients(self, layers: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, lengths, encoded = self.weights, layers["lengths"], layers["encoded"]
        view, gate, attention = layers["view"], layers["gate"], layers["attention"]
        error = (layers["chance"] - labels) / len(labels)
        decide = np.r_[layers["pooled"].T @ error, error.sum()]
        pooled = np.repeat(error[:, None] * w["decide"][:-1], lengths, axis=0)
        gain = (encoded * pooled).sum(axis=1)
        raw = attention * (gain - np.repeat(np.add.reduceat(attention * gain, starts), lengths))
        mixed = raw[:, None] * w["attend"]
        to_view, to_gate = mixed * gate * (1 - view**2), mixed * view * gate * (1 - gate)
        back = attention[:, None] * pooled + to_view @ w["view"].T + to_gate @ w["gate"].T
        return {"decide": decide, "attend": (view * gate).T @ raw, "view": encoded.T @ to_view, "gate": encoded.T @ to_gate,
                "encode": layers["x"].T @ (back * (1 - encoded**2))}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01,
            seed: int = 11) -> AttentionModel:
        """Adam on batches of documents."""
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                some, step = order[at : at + batch], step + 1
                starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
                layers = self.forward(np.concatenate([bags[i] for i in some]), starts)
                for name, slope in self.gradients(layers, starts, labels[some]).items():
                    slope = slope + 1e-5 * self.weights[name]
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    self.weights[name] -= (rate * (1 - epoch / epochs) * (first[name] / (1 - 0.9**step))
                                           / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8))
        return self


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        training_rows: int = TRAINING_ROWS) -> AttentionModel:
    """Fit the model on at most `training_rows` rows of (id, text, 0/1 label); rows without a label are skipped.

    Texts are encoded in the tasks; only the features of their passages come to the driver.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
                           F.col(id_col).alias("id")).filter("label IS NOT NULL")
    rows = rows.orderBy(F.xxhash64("id")).limit(training_rows).repartition("id").select("text", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passages(value.as_py()).tobytes() for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1)], ["bag", "label"])

    found = materialize(rows.mapInArrow(encode, "bag binary, label int")).collect()
    model = AttentionModel()
    if found:
        bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in found]
        model.fit(bags, np.array([r["label"] > 0 for r in found], float))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """`docs` with a `quality_score` column from 0 to 1 added; a NULL text is scored as an empty one.

    An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        chances = [np.zeros(0)]
        for start in range(0, len(texts), 256):
            bags = [passages(value.as_py()) for value in texts[start : start + 256]]
            starts = np.cumsum([0, *(len(bag) for bag in bags[:-1])])
            chances.append(shared.value.forward(np.concatenate(bags), starts)["chance"])
        return pa.array(np.concatenate(chances), pa.float64())

    # Only the text goes to Python.
    return docs.select(*(c for c in docs.columns if c != "quality_score"),
                       F.arrow_udf(score, "double")(text_col).alias("quality_score"))
