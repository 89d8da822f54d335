"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group of tokens ends. Finding those places means merging two sorted lists of
ends, which is done by merge paths: diagonals at equal distances across the two
lists, each placed by a binary search, cut the merging into pieces of equal work
that need nothing from one another, whatever the length of a text. All pieces of
a block of texts advance together, one step at a time, as numpy vectors. Each
counts the groups that end in it; adding up these counts joins the groups that
lie across pieces.

How often two tokens are linked is counted over the whole corpus by Spark, from
one row per block of texts and pair of tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martline.llm.packing import byte_letters
from martline.session import work_dir

#: Bytes of text that are aligned together. A longer text is a block of its own.
BLOCK_BYTES = 4_000_000

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_groups(a: np.ndarray, b: np.ndarray, steps: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from the ends of the tokens of both sides.

    Ends are positive and rise strictly, and the last ones are equal. Groups are
    numbered from 0; one ends where an end of `a` equals one of `b`. `steps` is the
    work of one piece.
    """
    total = len(a) + len(b)
    steps = steps or max(64, int(total**0.5))
    diagonals = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (apart := low < high).any():
        middle = (low + high) // 2
        # Of equal ends, that of `a` is merged first.
        further = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(apart & further, middle + 1, low), np.where(apart & ~further, middle, high)

    # The last piece goes on into ends of `a` that stand after everything.
    never = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a, np.full(steps + 1, never - 1)), np.append(b, never)
    at_a, at_b = low, diagonals - low
    latest = np.where(at_a > 0, a_ends[at_a - 1], 0)
    from_a, closes = np.empty((2, steps, len(diagonals)), bool)
    for step in range(steps):
        next_a, next_b = a_ends[at_a], b_ends[at_b]
        takes_a = next_a <= next_b
        from_a[step], closes[step] = takes_a, latest == next_b
        latest = np.where(takes_a, next_a, latest)
        at_a, at_b = at_a + takes_a, at_b + ~takes_a
    from_a, closes = from_a.T.ravel()[:total], closes.T.ravel()[:total]
    closes &= ~from_a
    groups = np.cumsum(closes) - closes
    return groups[from_a], groups[~from_a]


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        letters = {chr(letter): byte for byte, letter in byte_letters().items()}
        # The ids of a byte-level vocabulary rise in the order of its merges, which makes them ranks as well.
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items()}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [*map(len, ranks)]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()
                        for n, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        # What each id adds to the written form of the groups, inside a group's half and at its end.
        self.written = [f"{n}{sign}" for size, signs in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;"))
                        for sign in signs for n in range(size)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of `text` after a space on both sides; none if a side does not spell that text."""
        ids = self.b.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, ids)) != b" " + text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(ids, np.int64)


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array comes first."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different `keys` in order, and how often each comes."""
    keys = np.sort(keys, kind="stable")
    first = first_of_each(keys)
    return keys[first], np.diff(np.append(first, len(keys)))


class AlignedBlock:
    """The tokens of some texts, their groups and their links."""

    def __init__(self, texts: list[str], both: Tokenizers):
        encoded = [both.encode(text) for text in texts]
        self.n_a, self.n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
        a, b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
        text_of_a = np.repeat(np.arange(len(texts)), self.n_a)
        group_a, group_b = np.zeros((2, 0), np.int64)
        if len(a):
            group_a, group_b = merge_groups(np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b]))
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        text_of_group = text_of_a[end_a - 1]
        self.n_groups = np.bincount(text_of_group, minlength=len(texts))
        self.n_links = np.zeros(len(texts), np.int64)
        np.add.at(self.n_links, text_of_group, size_a * size_b)

        # The groups in writing: each group's tokens of A, then those of B.
        order = np.empty(len(a) + len(b), np.int64)
        ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends[0][end_a - 1], ends[1][end_b - 1] = 1, 1
        order[np.arange(len(a)) + (end_b - size_b)[group_a]] = a + ends[0] * len(both.a_sizes)
        order[np.arange(len(b)) + end_a[group_b]] = b + ends[1] * len(both.b_sizes) + 2 * len(both.a_sizes)
        signs, stops = [*map(both.written.__getitem__, order.tolist())], np.cumsum(self.n_a + self.n_b)
        self.digests = [hashlib.sha256("".join(signs[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
                        for start, stop in zip(stops - self.n_a - self.n_b, stops)]

        # A group links each different id of one side with each of the other: as many links as the product of both counts.
        ids_b = len(both.b_sizes)
        keys_a, times_a = counted(group_a * len(both.a_sizes) + a)
        keys_b, times_b = counted(group_b * ids_b + b)
        group, a = np.divmod(keys_a, len(both.a_sizes))
        per_group = np.bincount(keys_b // ids_b)
        partners = per_group[group]
        at_a = np.repeat(np.arange(len(keys_a)), partners)
        at_b = np.arange(len(at_a)) + np.repeat((np.cumsum(per_group) - per_group)[group] - np.cumsum(partners) + partners,
                                                partners)
        pairs = a[at_a] * ids_b + keys_b[at_b] % ids_b
        links = pairs * len(texts) + text_of_group[group[at_a]]
        order = np.argsort(links, kind="stable")
        first = first_of_each(links := links[order])
        #: Each pair of ids that a text links: a * (number of ids of b) + b, the text's number, and how many links.
        self.pairs, self.texts = np.divmod(links[first], len(texts))
        self.times = np.add.reduceat((times_a[at_a] * times_b[at_b])[order], first) if len(first) else first


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) match in each text.

    A's tokens are those of a space and the text; B puts that space itself. Returns
    per row of `docs` the id column, n_a, n_b (tokens), n_groups, n_links (pairs of
    an A and a B token of one group), n_best (links whose pair of ids is the most
    frequent of its A id, ties included), count_sum (the frequencies of all its
    links, added up) and groups_sha256, the digest of the groups written as
    `a1,a2|b1;a3|b2,b3`. A pair's frequency is the number of rows that link it.

    A text that is NULL, empty, or not spelled in full by B's tokens has no tokens:
    its numbers are zero and its digest is empty. NULL and repeated ids and repeated
    rows are kept, each row counting as a text; other columns are not read. No rows
    give no rows.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in counts), T.StructField("groups_sha256", T.StringType()),
        T.StructField("pair", T.LongType()), T.StructField("rows", T.ArrayType(T.LongType())),
        T.StructField("times", T.ArrayType(T.LongType()))])

    fields = to_arrow_schema(schema)

    def filled(length: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(length, f.type)
                                           for f in fields], schema=fields)

    def aligned(rows: pa.RecordBatch, both: Tokenizers) -> Iterator[pa.RecordBatch]:
        block = AlignedBlock([text or "" for text in rows.column(2).to_pylist()], both)
        yield filled(len(rows), row=rows.column(0), id=rows.column(1), groups_sha256=pa.array(block.digests),
                     **{name: pa.array(getattr(block, name)) for name in counts})
        first = first_of_each(block.pairs)
        starts = pa.array(np.append(first, len(block.pairs)), pa.int32())
        yield filled(len(first), pair=pa.array(block.pairs[first]), times=pa.ListArray.from_arrays(starts, pa.array(block.times)),
                     rows=pa.ListArray.from_arrays(starts, rows.column(0).take(pa.array(block.texts))))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*models.value)
        for batch in batches:
            sizes = np.cumsum([len(text.as_py() or "") for text in batch.column(2)])
            blocks = first_of_each(sizes // BLOCK_BYTES)
            for start, stop in zip(blocks, np.append(blocks[1:], len(batch))):
                yield from aligned(batch.slice(start, stop - start), both)

    path = work_dir(spark, "token_alignment")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(align, schema).write.parquet(path))
    found = spark.read.schema(schema).parquet(path)

    linked = found.filter(F.col("pair").isNotNull()).select("pair", "rows", "times")
    frequencies = linked.groupBy("pair").agg(F.sum(F.size("rows")).alias("frequency"))
    of_a = Window.partitionBy(F.expr(f"pair div {len(tokenizers(*models.value).b_sizes)}"))
    frequencies = frequencies.withColumn("best", (F.col("frequency") == F.max("frequency").over(of_a)).cast("long"))
    per_row = (linked.join(frequencies, "pair")
               .select("frequency", "best", F.inline(F.arrays_zip("rows", "times")).alias("of", "links"))
               .groupBy("of").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"),
                                  F.sum(F.col("links") * F.col("frequency")).alias("count_sum")))
    return (found.filter(F.col("row").isNotNull()).join(per_row, F.col("row") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), *counts, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
                    "groups_sha256"))
