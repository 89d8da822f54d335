"""Remove lines and passages that repeat across a corpus, keeping the earliest one.

Every run of a fixed number of words is looked up, wherever in a line it
begins: its earliest occurrence, by document id and then by place in the text,
stays; the others go, and their places in the original text are reported.
Longer passages are covered by overlapping runs.

Most runs occur once, so they are first sorted out together. Of the shorter runs
inside a run, the one with the least hash is its mark. Equal runs have equal
marks, and runs that begin next to each other mostly share theirs, so one row
per mark stands for about a dozen runs. Only runs whose mark occurs elsewhere
too are then compared one by one.

Words are compared with A-Z lower-cased, whatever white space is between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.llm.shingles import run_hashes, word_hashes, word_places

#: Fewer words in a row often agree by chance or are part of a form; they are left alone.
LEAST_WORDS = 12

#: Runs handed back to Spark at a time, about.
BATCH_RUNS = 1_000_000

BLANK = " \t\n\r\v\f"


def least_places(values: np.ndarray, window: int) -> np.ndarray:
    """The place of the least value, the first of equal ones, in every `window` values in a row."""
    places, size = np.arange(len(values)), 1
    while size < window:
        step = min(size, window - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def short(digests: np.ndarray) -> np.ndarray:
    """The half of each digest that is compared, as runs with equal marks have half of their words in common already."""
    return digests.astype(np.uint32).view(np.int32)


def marked_runs(text: str, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(marks, number of the first run of each, digests of all runs of `length` words in order)."""
    hashes = word_hashes(text)
    digests = run_hashes(hashes, length)
    if not len(digests):
        return digests, np.zeros(0, np.int64), digests
    part = (length + 1) // 2
    marks = run_hashes(hashes, part)
    places = least_places(marks, length - part + 1)
    firsts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return marks[places[firsts]], firsts, digests


def run_digests(docs: DataFrame, length: int) -> DataFrame:
    """(id, mark, first, digests) of every text: the runs from number `first` on that share a mark."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks, firsts, starts, digests, size = [], [], [], [], [], 0
            for row, value in enumerate(batch.column(1)):
                own_marks, own_firsts, own_digests = marked_runs(value.as_py() or "", length)
                rows.append(np.full(len(own_marks), row))
                marks.append(own_marks)
                firsts.append(own_firsts)
                starts.append(own_firsts + size)
                digests.append(short(own_digests))
                size += len(own_digests)
                if size >= BATCH_RUNS or row == len(batch) - 1:
                    runs = pa.ListArray.from_arrays(pa.array(np.r_[np.concatenate(starts), size], pa.int32()),
                                                    pa.array(np.concatenate(digests)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(marks).view(np.int64)),
                         pa.array(np.concatenate(firsts), pa.int64()), runs], ["id", "mark", "first", "digests"])
                    rows, marks, firsts, starts, digests, size = [], [], [], [], [], 0

    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), T.StructField("mark", T.LongType()),
                           T.StructField("first", T.LongType()), T.StructField("digests", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(digest, schema)


def without_passages(text: str, repeated: pa.StructArray, length: int) -> tuple[str, list[dict]]:
    """The text without its `repeated` runs, and the (start, end) characters of what went from each line.

    A line of which nothing is left goes whole.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    digests = short(run_hashes(word_hashes(text), length))
    starts, ends = word_places(data)
    steps = np.zeros(len(starts) + 1, np.int64)
    first, begin, digest = (repeated.field(name).to_numpy() for name in ("first", "from", "digest"))
    # Another text of the same document may have other words there.
    own = first < len(digests)
    own[own] = digests[first[own]] == digest[own]
    np.add.at(steps, begin[own], 1)
    np.add.at(steps, first[own] + length, -1)
    gone = np.cumsum(steps)[:-1] > 0
    if not gone.any():
        return text, []
    # Bytes that continue a character do not count as places in the text.
    before, line = (np.r_[0, np.cumsum(x)] for x in ((data & 0xC0) == 0x80, data == 10))
    line = line[starts]
    edges = np.flatnonzero((gone[1:] != gone[:-1]) | (line[1:] != line[:-1])) + 1
    spans: dict[int, list[dict]] = {}
    for a, b in zip(np.r_[0, edges], np.r_[edges, len(gone)]):
        if gone[a]:
            spans.setdefault(int(line[a]), []).append(
                {"start": int(starts[a] - before[starts[a]]), "end": int(ends[b - 1] - before[ends[b - 1]])})
    kept, start = [], 0
    for number, content in enumerate(text.split("\n")):
        end = start + len(content)
        if number in spans:
            bounds = [start, *(x for span in spans[number] for x in (span["start"], span["end"])), end]
            rest = [text[a:b].strip(BLANK) for a, b in zip(bounds[::2], bounds[1::2])]
            content = " ".join(x for x in rest if x)
        if content or number not in spans:
            kept.append(content)
        start = end + 1
    return "\n".join(kept), [x for own in spans.values() for x in own]


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                          text_col: str = "text", removed_col: str = "removed", within: bool = True) -> DataFrame:
    """`docs` without the lines and passages that an earlier document already has, or, if `within`, an earlier place in them.

    These are `least_words` or more words in a row, in one line or several,
    wherever they begin and end.

    Returns all columns of `docs`, the text without what was removed, and
    `removed_col`: an array of (start, end) character offsets in the original
    text, in order (empty if nothing was removed); it replaces a column of that
    name. Every row stays, even if its text becomes empty; a NULL text stays
    NULL, and an empty table gives no rows. Rows that share an id are one
    document, of which each repeated row loses the same. Rows without an id are
    left as they are, and nothing is removed on their account.

    Runs of words are told apart by 64 bits for half of their words and 32 for
    all: of two different runs that have that half in common, one pair in four
    billion is taken for equal.
    """
    known = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = run_digests(known, least_words)
    shared = (marked.groupBy("mark").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n"))
              .filter("n > 1" if within else "least < most").select("mark"))
    same = Window.partitionBy("mark", "digest")
    found = (marked.join(shared, "mark").select("mark", "id", "first", F.posexplode("digests").alias("place", "digest"))
             .withColumn("first", (F.col("first") + F.col("place")).cast("int"))
             .withColumn("kept", F.min(F.struct("id", "first")).over(same)))
    # Where a passage overlaps its own earlier occurrence, the words of that one stay.
    beyond = F.when(F.col("kept.id") == F.col("id"), F.col("kept.first") + least_words)
    later = F.struct("id", "first") > F.col("kept") if within else F.col("id") > F.col("kept.id")
    repeats = found.filter(later).groupBy("id").agg(
        F.collect_set(F.struct("first", F.greatest("first", beyond).alias("from"), "digest")).alias("repeated"))

    columns = [c for c in docs.columns if c != removed_col]
    rows = docs.select(F.struct(*(c for c in columns if c != text_col), F.lit(0).alias("")).alias("row"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(repeats, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for value, repeated in zip(batch.column(1), batch.column(2)):
                text, spans = value.as_py(), []
                if text and repeated.is_valid:
                    text, spans = without_passages(text, repeated.values, least_words)
                texts.append(text)
                removed.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["row", "kept_text", "removed"])

    schema = T.StructType([joined.schema["row"], T.StructField("kept_text", T.StringType()),
                           T.StructField("removed", T._parse_datatype_string("array<struct<start:long,end:long>>"))])
    done = joined.select("row", "text", "repeated").mapInArrow(cut, schema)
    return done.select(*(F.col("kept_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns),
                       F.col("removed").alias(removed_col))
