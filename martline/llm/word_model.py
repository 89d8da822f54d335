"""A log-bilinear language model over words, trained by maximum likelihood.

The corpus gives the count of every word. The most common words have vectors of
their own and are put in classes of equal size, next to words that end alike.
Every other word belongs to a class by how it ends, and those of a class share
one vector. The mean vector of the last CONTEXT words says which class follows, and
then which word of the class; words that share vectors have their shares of the
count. So the probabilities of all words, with one place for unseen words in
each class, add up to one, and no word is compared with those of other classes.

Every partition of the training texts is learned from on its own, with the same
starting values. The vectors are then averaged, each by how often its word was
seen there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.session import materialize

#: Classes of words; the last one is for the end of a text.
CLASSES = 64

#: Length of a vector, and words of context.
WIDTH, CONTEXT = 16, 16

#: Words seen so often have vectors of their own, the most common ones first: at most so many.
OFTEN, OWN_VECTORS = 50, 4000

#: Words of the first training steps, and of the largest; steps grow with what has been learned from.
FIRST_STEP, STEP = 512, 16_384

#: Words of a scoring step, about.
SCORED = 32_768

#: Rows of a matrix that is worked on at once, so that it stays in the processor's cache.
BLOCK = 2048

#: Words whose vectors are averaged by one task at a time.
CHUNK = 256

#: Words whose counts are kept by every task; the others are looked up by a join.
COMMON_WORDS = 200_000

#: The end of a text. Words hold no spaces, so no word is written like this.
END = b" "


class WordClasses(dict):
    """The class of a word, from its last two bytes."""

    def __missing__(self, word: bytes) -> int:
        return CLASSES - 1 if word == END else crc32(word[-2:]) % (CLASSES - 1)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


class Units:
    """What has vectors: every frequent word, and for each class one unit for its other words. Those of a class lie together.

    `totals` are the tokens and the different words of each class by ending, frequent words included.
    """

    def __init__(self, frequent: dict[bytes, int], totals: np.ndarray):
        endings, self.totals = WordClasses(), totals.copy()
        # The end of a text keeps its class; the other words are dealt to theirs in the order of their last letters.
        words = sorted(frequent, key=lambda w: (w == END, w[::-1]))
        spread = len(words) - (END in frequent)
        own = [CLASSES - 1 if w == END else n * (CLASSES - 1) // spread for n, w in enumerate(words)]
        for word, number in zip(words, own):
            self.totals[:, endings[word]] -= frequent[word], 1
            self.totals[:, number] += frequent[word], 1
        owners = np.array([*own, *range(CLASSES)], np.int64)
        order = np.argsort(owners, kind="stable")
        self.classes = owners[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words, self.others = dict(zip(words, place.tolist())), place[len(words):].tolist()
        self.starts = np.searchsorted(self.classes, np.arange(CLASSES + 1))
        # Shares of the class's count, with 1 added for each word and for unseen ones; the other words have what is left.
        shares = np.zeros(len(order))
        shares[place[: len(words)]] = [frequent[w] + 1 for w in words]
        sizes = self.totals.sum(axis=0) + 1.0
        shares[place[len(words):]] = sizes - np.bincount(self.classes, shares, CLASSES)
        self.shares = shares / sizes[self.classes]
        self.prior = (self.totals[0] + 1) / (self.totals[0] + 1).sum()


class Vocabulary(dict):
    """Numbers of the common words; other words have one for each class, below zero.

    `units` and `logs` give the unit and the logarithm of the count plus one (zero for other words) by number.
    """

    def __init__(self, common: dict[bytes, int], units: Units):
        super().__init__(zip(common, range(len(common))))
        self.classes, others = WordClasses(), units.others
        own = [units.words[w] if w in units.words else others[self.classes[w]] for w in common]
        self.units = np.array([*own, *reversed(others)], np.int64)
        self.logs = np.log10(np.array([*common.values(), *[0] * CLASSES]) + 1.0)

    def __missing__(self, word: bytes) -> int:
        return -1 - self.classes[word]


def contexts(units: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each place, the mean vector of up to CONTEXT units before it; zero at the beginning."""
    sums = np.zeros((len(units) + 1, vectors.shape[1]))  # exact enough for long texts
    np.cumsum(vectors[units], axis=0, out=sums[1:])
    at = np.arange(len(units))
    first = np.maximum(at - CONTEXT, 0)
    return (sums[at] - sums[first]) / np.maximum(at - first, 1)[:, None]


def by_class(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of their classes, and where each class begins among them."""
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    return order, np.searchsorted(classes[order], np.arange(CLASSES + 1))


def softmax_errors(odds: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Slopes of the log-likelihood of the columns `own`, one a row, by the `odds`, which are overwritten."""
    # No exponential may leave the range of 32-bit numbers.
    np.exp(np.minimum(odds, 60, out=odds), out=odds)
    odds *= -1 / (odds @ np.ones(odds.shape[1], odds.dtype))[:, None]
    odds[np.arange(len(own)), own] += 1
    return odds


class Learner:
    """Vectors learned from one partition: of units as context and within their class, and of classes."""

    def __init__(self, units: Units, rate: float = 0.5, seed: int = 5):
        draw, self.rate, self.units = np.random.default_rng(seed), rate, units
        self.context = draw.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32)[units.classes]
        self.within = np.zeros_like(self.context)
        self.output = draw.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32)
        self.bias, self.seen, self.times = np.zeros(CLASSES, np.float32), 0, np.full(len(units.classes), 1e-3)
        self.squares = [np.full(x.shape, 1e-2, np.float32) for x in (self.output, self.bias)]
        self.unit_squares = [np.ones_like(self.context) for _ in range(2)]
        self.log_prior, self.log_shares = np.log(units.prior).astype(np.float32), np.log(units.shares).astype(np.float32)

    def step(self) -> int:
        """Words that the next step should have."""
        return min(STEP, max(FIRST_STEP, self.seen // 16))

    def learn(self, units: np.ndarray) -> None:
        """One step on the units of a text: their classes, and the units within them, get likelier after what stands before."""
        classes, places = self.units.classes[units], np.arange(len(units))
        self.seen += len(units)
        self.times += np.bincount(units, minlength=len(self.times))
        before = contexts(units, self.context).astype(np.float32)
        # The odds start from how frequent classes and words are, so only what the context adds is learned.
        error = softmax_errors(before @ self.output.T + (self.bias + self.log_prior), classes)
        to_context, to_output, to_bias = error @ self.output, error.T @ before, error.sum(axis=0)

        order, ends = by_class(classes)
        for n in np.flatnonzero((np.diff(self.units.starts) > 1) & (np.diff(ends) > 0)):
            at, own = order[ends[n] : ends[n + 1]], slice(self.units.starts[n], self.units.starts[n + 1])
            vectors, squares, context = self.within[own], self.unit_squares[0][own], before[at]
            error = softmax_errors(context @ vectors.T + self.log_shares[own], units[at] - own.start)
            to_context[at] += error @ vectors
            slopes = error.T @ context
            squares += slopes**2
            vectors += self.rate * slopes / np.sqrt(squares)

        # A place passes its slope on to each word in its context.
        sums = np.zeros((len(units) + 1, WIDTH))
        np.cumsum(to_context / np.maximum(np.minimum(places, CONTEXT), 1)[:, None], axis=0, out=sums[1:])
        slopes = (sums[np.minimum(places + CONTEXT + 1, len(units))] - sums[places + 1]).astype(np.float32)
        order = np.argsort(units.astype(np.uint16), kind="stable")
        moved = units[order]
        first = np.flatnonzero(np.r_[True, moved[1:] != moved[:-1]])
        moved, slopes = moved[first], np.add.reduceat(slopes[order], first, axis=0)
        self.unit_squares[1][moved] += slopes**2
        self.context[moved] += self.rate * slopes / np.sqrt(self.unit_squares[1][moved])
        for value, square, slope in zip((self.output, self.bias), self.squares, (to_output, to_bias)):
            slope /= len(units)
            square += slope**2
            value += self.rate * slope / np.sqrt(square)

    def table(self) -> np.ndarray:
        """A row for each unit, then for each class: its vectors (or vector and bias) times its weight, and the weight."""
        rows = np.zeros((len(self.times) + CLASSES, 2 * WIDTH + 1))
        rows[:-CLASSES] = np.column_stack([self.context, self.within, np.ones(len(self.times))]) * self.times[:, None]
        rows[-CLASSES:, :WIDTH], rows[-CLASSES:, WIDTH], rows[-CLASSES:, -1] = self.output, self.bias, 1
        rows[-CLASSES:] *= self.seen + 1
        return rows


def count_words(docs: DataFrame) -> DataFrame:
    """(word, class, n) over all rows of (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = [*counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([counts[w] for w in words], pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py()))
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learned_vectors(docs: DataFrame, units: Units, vocabulary: Vocabulary) -> np.ndarray:
    """The rows of `Learner.table`, averaged over partitions."""
    shared = docs.sparkSession.sparkContext.broadcast((units, vocabulary))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, vocabulary = shared.value
        learner, waiting = Learner(units), []
        for batch in batches:
            for value in batch.column(0):
                waiting.extend(map(vocabulary.__getitem__, words_of(value.as_py())))
                if len(waiting) >= learner.step():
                    # Long texts are learned in several steps of about the same length.
                    for part in np.array_split(vocabulary.units[waiting], len(waiting) // learner.step()):
                        learner.learn(part)
                    waiting = []
        if waiting:
            learner.learn(vocabulary.units[waiting])
        if learner.seen:
            table = learner.table()
            for start in range(0, len(table), CHUNK):
                yield pa.RecordBatch.from_arrays([pa.array([start], pa.int64()), pa.array([table[start : start + CHUNK].tobytes()])],
                                                 ["start", "rows"])

    def add(chunks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in chunks["rows"])
        return pa.table({"start": chunks["start"][:1], "rows": pa.array([total.tobytes()])})

    kind = "start long, rows binary"
    chunks = docs.mapInArrow(learn, kind).groupBy("start").applyInArrow(add, kind).collect()
    if not chunks:
        table = Learner(units).table()
    else:
        table = np.concatenate([np.frombuffer(r["rows"]) for r in sorted(chunks, key=lambda r: r["start"])])
    table = table.reshape(-1, 2 * WIDTH + 1)
    return table[:, :-1] / table[:, -1:]


class Scorer:
    """What the context adds to the log-probability of words."""

    def __init__(self, units: Units, table: np.ndarray, prior: np.ndarray, shares: np.ndarray):
        self.units, self.log_shares = units, np.log(shares)
        self.context, self.within = table[:-CLASSES, :WIDTH], table[:-CLASSES, WIDTH:].astype(np.float32)
        self.output = table[-CLASSES:, :WIDTH].T.astype(np.float32)
        # No score is so large that its exponential would leave the range of 32-bit numbers.
        self.bias = np.clip(table[-CLASSES:, WIDTH] + np.log(prior), -40, 40).astype(np.float32)
        self.unit_shares = units.shares.astype(np.float32)

    def gains(self, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """For each place, the log-probability of its unit after the context vector `before`, less that by counts alone."""
        classes = self.units.classes[units]
        gain = -self.log_shares[classes]
        for start in range(0, len(units), BLOCK):
            part = slice(start, start + BLOCK)
            odds = before[part] @ self.output
            odds += self.bias
            gain[part] += odds[np.arange(len(odds)), classes[part]]
            gain[part] -= np.log((np.exp(odds, out=odds) @ np.ones(CLASSES, np.float32)).astype(np.float64))
        order, ends = by_class(classes)
        for n in np.flatnonzero(np.diff(self.units.starts) > 1):
            first, last = self.units.starts[n], self.units.starts[n + 1]
            for start in range(ends[n], ends[n + 1], BLOCK):
                at = order[start : min(start + BLOCK, ends[n + 1])]
                odds = before[at] @ self.within[first:last].T
                np.clip(odds, -40, 40, out=odds)
                own = odds[np.arange(len(at)), units[at] - first]
                gain[at] += own - np.log(np.exp(odds, out=odds) @ self.unit_shares[first:last])
        return gain


def score_texts(docs: DataFrame, in_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text of `docs`, learning from the rows where `in_training` holds.

    Returns per row: the id column, n_tokens (words and the end), n_known (tokens
    that occur in training), train_tokens, base_score (the log10 probability by
    smoothed word counts alone) and score (by the model). NULL texts are empty:
    an end alone. Repeated rows and rows without an id are scored like any
    other; other columns are not read.
    """
    spark = docs.sparkSession
    training = docs.filter(in_training).select(F.col(text_col).alias("text"))
    counts = materialize(count_words(training))

    # Words as common as the COMMON_WORDS-th are found from how many words have each size of count.
    size = F.floor(F.log2("n") * 4)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect()
    least, kept = 2**62, 0
    for row in sorted(sizes, key=lambda r: -r["size"]):
        kept += row["words"]
        if kept > COMMON_WORDS:
            break
        least = row["least"]
    common = {bytes(r["word"]): r["n"] for r in counts.filter(F.col("n") >= least).collect()}

    def per_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, totals = WordClasses(), np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            at = np.array([classes[w.as_py()] for w in batch.column(0)], np.int64)
            totals[0] += np.bincount(at, batch.column(1).to_numpy(), CLASSES).astype(np.int64)
            totals[1] += np.bincount(at, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, totals)],
                                         ["class", "tokens", "words"])

    totals = np.zeros((2, CLASSES), np.int64)
    for row in (counts.mapInArrow(per_class, "class int, tokens long, words long").groupBy("class")
                .agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect()):
        totals[:, row["class"]] = row["tokens"], row["words"]
    tokens, words = map(int, totals.sum(axis=1))
    often = sorted((w for w, n in common.items() if n >= OFTEN), key=lambda w: (-common[w], w))[:OWN_VECTORS]
    units = Units({w: common[w] for w in often}, totals)
    shares = (units.totals.sum(axis=0) + 1) / (tokens + words + 1)
    vocabulary = Vocabulary(common, units)
    shared = spark.sparkContext.broadcast(
        (vocabulary, Scorer(units, learned_vectors(training, units, vocabulary), units.prior, shares)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, scorer = shared.value
        for batch in batches:
            rows, gains, waiting, size = [], np.zeros(batch.num_rows), [], 0
            for row, value in enumerate(batch.column(1)):
                text = words_of(value.as_py())
                numbers = np.fromiter(map(vocabulary.__getitem__, text), np.int64, len(text))
                at, others = vocabulary.units[numbers], np.flatnonzero(numbers < 0)
                for start in range(0, len(at), SCORED):
                    # Each stretch is read with the context that stands before it.
                    head = min(start, CONTEXT)
                    part = at[start - head : start + SCORED]
                    waiting.append((contexts(part, scorer.context)[head:].astype(np.float32), part[head:],
                                    np.full(len(part) - head, row)))
                    size += len(part) - head
                    if size >= SCORED or row == batch.num_rows - 1:
                        before, own, owners = map(np.concatenate, zip(*waiting))
                        gains += np.bincount(owners, scorer.gains(before, own), batch.num_rows)
                        waiting, size = [], 0
                rare = Counter([text[i] for i in others])
                rows.append((len(text), len(text) - len(others), float(vocabulary.logs[numbers].sum()), [*rare], [*rare.values()]))
            n, known, base, rare, times = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(gains / np.log(10)), pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64()))],
                ["id", "n_tokens", "n_known", "base", "gain", "rare", "times"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
         T.StructField("n_known", T.LongType()), T.StructField("base", T.DoubleType()), T.StructField("gain", T.DoubleType()),
         T.StructField("rare", T.ArrayType(T.BinaryType())), T.StructField("times", T.ArrayType(T.LongType()))]))
    scored = materialize(scored).withColumn("row", F.monotonically_increasing_id())

    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
            .join(counts.filter(F.col("n") < least), "word").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base")))
    base = (F.col("base") + F.coalesce("more_base", F.lit(0.0))
            - F.col("n_tokens") * F.lit(float(np.log10(tokens + words + 1))))
    return (scored.drop("rare", "times").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain")).alias("score")))
