"""Score texts for toxicity after undoing disguised spelling.

A disguised word is read as a noisy copy of a plain one: signs and digits stand
for letters, letters are repeated or set apart. All readings of a word form a
lattice of characters, and the Viterbi algorithm finds the likeliest one under
a model of letter pairs. A word of plain letters has a single reading. Signs at
the edge of a word may be letters or punctuation, so it is read both ways.
Letters set apart one by one are joined, and the likeliest words among those of
the labelled texts say where one ends and the next begins.

The scorer is fitted on labelled texts. Words and word beginnings that occur in
toxic texts far more often than chance allows get a weight; a text is scored
from its strongest words by a small logistic model.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.memo import Remembered
from martline.session import materialize

#: Signs and the letters they may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SIGNS = "".join(map(chr, range(33, 48))) + ":;<=>?[\\]^_`{|}~"
AS_LETTERS = [str.maketrans({sign: letters[n] for sign, letters in LOOKALIKES.items()}) for n in (0, -1)]
PUNCTUATION = "".join(x for x in SIGNS if x not in LOOKALIKES)
LETTER, NOT_LETTER, REPEATED = re.compile(r"[^\W\d_]"), re.compile(r"[\W\d_]"), re.compile(r"(.)\1\1")
SINGLE = rf"[\w{re.escape(''.join(x for x in LOOKALIKES if not x.isalnum()))}]"
SPACED = re.compile(rf"(?<!\S){SINGLE}(?:[ .*_-]{SINGLE}){{3,}}(?!\S)")

#: Most common words of the labelled texts, by which letters set apart are divided into words.
KNOWN_WORDS = 50_000

#: Log-likelihood ratio above which a word's preference for toxic texts is not taken for chance.
LEAST_RATIO = 30.0
BEGINNINGS = (4, 5)

#: Numbers that `WordWeights.evidence` gives for a text.
EVIDENCE = 3


def is_disguised(word: str) -> bool:
    """Whether a word has letters next to other signs, or a sign three times in a row."""
    return bool(LETTER.search(word) and NOT_LETTER.search(word) or REPEATED.search(word))


def viterbi(word: str, pairs: dict[str, float], unseen: float) -> str:
    """The likeliest plain spelling of a disguised word."""
    # By last letter: log-probability, number of letters, and the spelling as (letter, spelling before it).
    paths: dict[str, tuple] = {"": (0.0, 0, None)}
    previous = ""
    for sign in word:
        reached: dict[str, tuple] = {}
        letters = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
        for last, (score, length, spelling) in paths.items():
            options = [(letter, score + pairs.get(last + letter, unseen) - (letter != sign), length + 1, (letter, spelling))
                       for letter in letters]
            if not sign.isalnum():
                options.append((last, score - 2.0, length, spelling))
            elif sign == previous:
                options.append((last, score - 0.5, length, spelling))
            elif not letters:
                options.append((last, score - 4.0, length, spelling))
            for letter, total, *rest in options:
                if letter not in reached or total > reached[letter][0]:
                    reached[letter] = total, *rest
        paths, previous = reached, sign
    # Longer spellings have more factors, so readings are compared by letter.
    spelling, found = max(paths.values(), key=lambda x: x[0] / (x[1] + 1))[2], []
    while spelling:
        letter, spelling = spelling
        found.append(letter)
    return "".join(reversed(found))


def divided(letters: str, known: dict[str, float], longest: int) -> list[str]:
    """The likeliest words that make up `letters`, by the log-probabilities of `known` ones."""
    rare = min(known.values(), default=0.0)
    best, before = [0.0], [0]
    for end in range(1, len(letters) + 1):
        # A letter that belongs to no known word costs more than any known word.
        top, start = best[end - 1] + 2 * rare - 1, end - 1
        for at in range(max(0, end - longest), end):
            chance = known.get(letters[at:end])
            if chance is not None and best[at] + chance > top:
                top, start = best[at] + chance, at
        best.append(top)
        before.append(start)
    words, end = [], len(letters)
    while end:
        words.append(letters[before[end] : end])
        end = before[end]
    return words[::-1]


def without_spaced(text: str) -> tuple[str, list[str]]:
    """Lower-cased text without letters set apart one by one, and each run of those, joined."""
    runs: list[str] = []

    def take(match: re.Match) -> str:
        runs.append(match[0][::2])
        return " "

    return SPACED.sub(take, text.lower()), runs


def features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class WordWeights(Remembered):
    """The weight of a word as written: that of its plain spelling's strongest feature."""

    limit = 150_000

    def __init__(self, weights: dict[str, float], pairs: dict[str, float], known: dict[str, float]):
        super().__init__()
        self.weights, self.pairs, self.known = weights, pairs, known
        self.unseen = min(pairs.values(), default=-5.0) - 1
        self.longest = max(map(len, known), default=1)

    def strongest(self, word: str) -> float:
        return max((self.weights.get(f, 0.0) for f in features(word)), default=0.0)

    def compute(self, word: str) -> float:
        plain, whole = word.strip(SIGNS), word.strip(PUNCTUATION)
        best = self.strongest(plain)
        if best:
            return best
        # A sign at either edge may be a letter while the one at the other is punctuation.
        readings = {plain, whole, whole.lstrip(SIGNS), whole.rstrip(SIGNS)}
        return max(self.strongest(viterbi(x, self.pairs, self.unseen)) if is_disguised(x) else 0.0 for x in readings)

    def spaced_words(self, run: str) -> list[str]:
        """The words in letters that were set apart, by every reading of the signs among them."""
        if not LETTER.search(run):
            return []
        # A sign with a place of its own is most likely a letter, whatever stands beside it.
        readings = {run, *map(run.translate, AS_LETTERS)}
        return [word for reading in {viterbi(x, self.pairs, self.unseen) if is_disguised(x) else x for x in readings}
                for word in divided(reading, self.known, self.longest)]

    def evidence(self, text: str) -> tuple[float, float, float]:
        """The largest weight, the logarithm of the sum of all, and the share of words that have one."""
        text, runs = without_spaced(text)
        words = set(text.split()).union(*map(self.spaced_words, runs))
        found = [w for w in map(self.__getitem__, words) if w]
        return max(found, default=0.0), math.log1p(sum(found)), len(found) / (len(words) + 10)


def logistic(rows: DataFrame, width: int, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression with a slight pull to zero; the last is the constant.

    `rows` are (label from 0 to 1, evidence: an array of `width` numbers). Every step
    of Newton's method adds up slopes and curvatures in the tasks, so only one sum per partition comes to the driver.
    """
    weights, pull = np.zeros(width + 1), 1e-2 * np.eye(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 2, width + 1))
        for batch in batches:
            labels, x = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).flatten().to_numpy().reshape(-1, width)
            x = np.column_stack([x, np.ones(len(x))])
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            total[0] += x.T @ (labels - chance)
            total[1:] += (x * (chance * (1 - chance))[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    for _ in range(steps):
        total = sum(np.frombuffer(r["total"]).reshape(width + 2, width + 1)
                    for r in rows.select("label", "evidence").mapInArrow(add, "total binary").collect())
        if not np.any(total):
            break  # no rows
        step = np.linalg.solve(total[1:] + pull, total[0] - pull @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """Word weights, letter pairs, known words and the coefficients that turn evidence into a probability."""

    def __init__(self, weights: dict[str, float], pairs: dict[str, float], known: dict[str, float],
                 coefficients: np.ndarray):
        self.weights, self.pairs, self.known, self.coefficients = weights, pairs, known, coefficients


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the scorer on all rows of (text, 0/1 label); rows without a label are skipped.

    The texts are read twice: to count words, and to weigh them.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"),
                           (F.col(label_col).cast("int") > 0).cast("int").alias("label")).filter("label IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            pairs: Counter = Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = {w.strip(SIGNS) for w in without_spaced(text.as_py())[0].split()}
                plain = [w for w in words if w.isalpha()]
                counts[label].update({f for w in plain for f in features(w)})
                pairs.update(x + y for w in plain for x, y in zip(" " + w, w))
            names = [*counts[0].keys() | counts[1].keys()]
            letters = [" " + x for x in pairs]  # a feature never begins with a space
            yield pa.RecordBatch.from_arrays(
                [pa.array([*names, *letters], pa.string()),
                 pa.array([*(counts[0][x] for x in names), *pairs.values()], pa.int64()),
                 pa.array([*(counts[1][x] for x in names), *([0] * len(letters))], pa.int64())], ["name", "clean", "toxic"])

    counts = materialize(rows.select("text", "label").mapInArrow(count, "name string, clean long, toxic long")
                         .groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1

    def part(seen: Column, size: int) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * F.lit(size / (clean + toxic))
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    odds = F.log((F.col("toxic") + 0.1) / toxic / ((F.col("clean") + 0.5) / clean))
    telling = counts.filter(~F.startswith("name", F.lit(" "))).filter(
        (2 * (part(F.col("clean"), clean) + part(F.col("toxic"), toxic)) > LEAST_RATIO) & (odds > 1))
    weights = {r["name"]: r["odds"] for r in telling.select("name", odds.alias("odds")).collect()}
    seen = {r["name"][1:]: r["clean"] for r in counts.filter(F.startswith("name", F.lit(" "))).collect()}
    after = Counter()
    for pair, n in seen.items():
        after[pair[0]] += n
    pairs = {pair.strip(): math.log(n / after[pair[0]]) for pair, n in seen.items()}

    n = F.col("clean") + F.col("toxic")
    common = (counts.filter(~F.startswith("name", F.lit(" ")) & ~F.endswith("name", F.lit("-"))).select("name", n.alias("n"))
              .orderBy(F.desc("n"), "name").limit(KNOWN_WORDS).collect())
    total = sum(r["n"] for r in common) + 1
    known = {r["name"]: math.log(r["n"] / total) for r in common}

    model = ToxicityModel(weights, pairs, known, np.zeros(EVIDENCE + 1))
    evidence = materialize(rows.select("label", evidence_of(F.col("text"), model, rows.sparkSession).alias("evidence")))
    model.coefficients = logistic(evidence, EVIDENCE)
    return model


def evidence_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """What the words of a text say, as an array of numbers. Only the text goes to Python."""
    shared = spark.sparkContext.broadcast((model.weights, model.pairs, model.known))
    words = None

    def weigh(texts: pa.Array) -> pa.Array:
        nonlocal words
        words = words or WordWeights(*shared.value)
        return pa.array([words.evidence(text.as_py() or "") for text in texts], pa.list_(pa.float64()))

    return F.arrow_udf(weigh, "array<double>")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """`docs` with a column `score_col` from 0 to 1 added; a NULL text is scored as an empty one.

    An existing column of that name is replaced.
    """
    *slopes, constant = map(float, model.coefficients)
    weighed = F.zip_with(evidence_of(F.col(text_col), model, docs.sparkSession), F.array(*map(F.lit, slopes)),
                         lambda evidence, slope: evidence * slope)
    total = F.aggregate(weighed, F.lit(constant), lambda total, part: total + part)
    return docs.select(*(c for c in docs.columns if c != score_col), (1 / (1 + F.exp(-total))).alias(score_col))
