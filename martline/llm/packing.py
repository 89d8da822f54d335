"""Pack tokenised documents into full training sequences.

Each document becomes one piece, or several when it is longer than a
sequence. How many pieces there are of each length is all the packing needs:
at most `capacity` counts, whatever the size of the corpus. From them a plan
is made on the driver. It takes the longest pieces first and closes the gap
each one leaves with one, two or three available lengths whose sum is exactly
the gap, as often as the counts allow; where no such sum exists, the best
fitting length goes in and the rest of the gap is tried again. The tasks then
number the pieces of each length and look up their places in the plan.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from martline.llm.memo import Remembered
from martline.session import materialize

#: Pieces of one length that are numbered by one task at a time.
PIECES_A_GROUP = 500_000

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


#: Latin letters and the ASCII signs after them, without the apostrophe (which the tokenizer treats apart).
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, int]:
    """The visible character that a byte-level vocabulary writes for each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + n for n, b in enumerate(hidden)}


class WordIds(Remembered):
    """Token ids of a word as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words. Texts with special tokens, or
    with control characters that Python but not the tokenizer splits at, are
    encoded whole. Most words are plain letters, for which the vocabulary is
    asked directly, without the tokenizer's general preparation.
    """

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.merges, self.letters = self.tokenizer.model, byte_letters()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *special]))
        self.plain = all(self.by_letters(x) == self.encode(x) for x in ("Plain", "Écoutez", "straße"))

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def by_letters(self, word: str) -> bytes:
        written = word.lower().encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.merges.tokenize(written)], "<u4").tobytes()

    def compute(self, word: str) -> bytes:
        if self.plain and (found := PLAIN_WORD.fullmatch(word)):
            return self.by_letters(found[1]) + (self[found[2]] if found[2] else b"")
        return self.encode(word)

    def of(self, text: str) -> bytes:
        if self.whole.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    return WordIds(model)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                     id_col: str, text_col: str) -> DataFrame:
    """One row per piece: its number, start, length and the CRC-32 of its ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(model.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                data = ids.of(value.as_py() or "") + end
                for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[start : start + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *T._parse_datatype_string(PIECE_FIELDS).fields])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, schema))


def exact_complement(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to `gap`, the longest first; else nothing.

    `left[n]` is how many pieces of length n are free.
    """
    if left[gap]:
        return [gap]
    free = left[: gap + 1] > 0
    sums = np.arange(gap + 1)

    def pair(total: int) -> list[int]:
        longer = np.flatnonzero(free[:total] & free[total:0:-1] & (2 * sums[:total] >= total))
        for a in longer[::-1]:
            if 2 * a != total or left[a] > 1:
                return [int(a), total - int(a)]
        return []

    if found := pair(gap):
        return found
    lengths = np.flatnonzero(free)
    paired = np.convolve(free.astype(np.float32), free.astype(np.float32))[: gap + 1] > 0.5
    for a in lengths[paired[gap - lengths]][::-1]:
        left[a] -= 1
        free[a] = left[a] > 0
        found = pair(gap - int(a))
        left[a] += 1
        free[a] = True
        if found:
            return [int(a), *found]
    return []


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Where the pieces of each length go, and how many sequences there are.

    A row says: the pieces of `length` numbered from `first` on go, `copies` to
    a sequence, into the sequences from `sequence` on, each after `offset`
    tokens. Every pattern uses up at least one length, so there are at most
    `capacity` patterns.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    numbered, sequence, slots = np.zeros_like(left), 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            pattern, gap = {longest: 1}, capacity - longest
            left[longest] -= 1
            while gap:
                if found := exact_complement(left, gap):
                    fill = [(n, 1) for n in found]
                elif len(shorter := np.flatnonzero(left[: gap + 1])):
                    n = int(shorter[-1])
                    fill = [(n, 1)]
                else:
                    break
                for n, copies in fill:
                    pattern[n] = pattern.get(n, 0) + copies
                    left[n] -= copies
                    gap -= n * copies
            for n, copies in pattern.items():
                left[n] += copies
            times = min(int(left[n]) // copies for n, copies in pattern.items())
            offset = 0
            for n, copies in pattern.items():
                slots.append((n, numbered[n], copies, sequence, offset))
                left[n] -= times * copies
                numbered[n] += times * copies
                offset += n * copies
            sequence += times
    plan = pd.DataFrame(slots, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True), sequence


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens.

    A document is its token ids and then `end_id`; a NULL or empty text is
    `end_id` alone. Only documents longer than a sequence are cut. Returns per
    piece: the id column, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset. Repeated rows and
    NULL ids are packed like any other row; other columns are not read; an
    empty table gives no rows.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan, _ = packing_plan(counts, capacity)

    # A common length is numbered in groups: within each, and from the sizes of the groups before.
    groups = sum(counts.values()) // PIECES_A_GROUP + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
              .select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "group").orderBy("id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("number", F.row_number().over(within) - 1)
                .join(firsts, ["length", "group"])
                .withColumn("number", F.col("number") + F.col("first"))
                .select("id", "piece", "start", "length", "ids_crc32", "number"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
        for rows in batches:
            at = np.searchsorted(starts, (rows["length"].to_numpy() << 48) + rows["number"].to_numpy(), "right") - 1
            slot = plan.iloc[at]
            nth = rows["number"].to_numpy() - slot["first"].to_numpy()
            copies = slot["copies"].to_numpy()
            rows["sequence_id"] = slot["sequence"].to_numpy() + nth // copies
            rows["offset"] = slot["offset"].to_numpy() + nth % copies * rows["length"].to_numpy()
            yield rows.drop(columns="number")

    schema = T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInPandas(place, schema).withColumnRenamed("id", id_col)
