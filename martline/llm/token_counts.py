"""Exact sentencepiece token counts of every prefix that ends at a word.

A BPE piece never holds a space after another character, so no merge crosses
from one word into the next. The count of a prefix is therefore the count of
the prefix one word shorter plus the tokens of that word: a running sum over
words, whose counts are remembered. One pass over a text gives the counts of
all its prefixes, and truncation or budget questions are answered from them
without encoding anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.llm.memo import Remembered


class WordTokens(Remembered):
    """Tokens of a word that follows a space, encoded on first use."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.pieces.get_piece_size()):
            if "▁" in self.pieces.id_to_piece(i).lstrip("▁"):
                raise ValueError("the model has pieces that span words")

    def compute(self, word: str) -> int:
        return len(self.pieces.encode(word))  # the encoder puts the space before it

    def trailing(self, spaces: int) -> int:
        """Tokens of that many spaces at the end of a text."""
        return len(self.pieces.encode("a" + " " * spaces)) - len(self.pieces.encode("a"))


@lru_cache(maxsize=1)
def word_tokens(model: bytes) -> WordTokens:
    return WordTokens(model)


def prefix_counts(text: str, tokens: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """Ends (in characters) of the prefixes of `text` at word ends, and their token counts.

    Spaces before a word belong to it, as they do in the encoding.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = text.replace("▁", " ").split(" ")
    tail = 0
    if "" in words:
        units, spaces = [], 0
        for word in words:
            if word:
                units.append(" " * spaces + word)
                spaces = 0
            else:
                spaces += 1
        words, tail = units, spaces
    counts = np.fromiter(map(tokens.__getitem__, words), np.int64, len(words))
    ends = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends, counts = np.cumsum(ends) - 1, np.cumsum(counts)
    if tail:
        before = int(counts[-1]) if len(counts) else 0
        spaces = tokens.trailing(tail) if len(counts) else len(tokens.pieces.encode(text))
        ends, counts = np.append(ends, len(text)), np.append(counts, before + spaces)
    return ends, counts


def count_prefixes(docs: DataFrame, model_path: str, budget: int, id_col: str = "doc_id",
                   text_col: str = "text", keep_prefixes: bool = False) -> DataFrame:
    """Token counts per row of `docs`, without begin, end or other added tokens.

    Returns the id column, n_bytes (UTF-8), n_tokens, and fit_chars: the length
    of the longest prefix ending at a word that holds at most `budget` tokens.
    With keep_prefixes, also prefix_chars and prefix_tokens, the arrays of all
    word-end prefixes. A NULL text counts as empty (all zero); a NULL id and
    repeated rows are kept as they are; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [T.StructField("id", docs.schema[id_col].dataType),
              T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("fit_chars", T.LongType())]
    if keep_prefixes:
        fields += [T.StructField("prefix_chars", T.ArrayType(T.LongType())),
                   T.StructField("prefix_tokens", T.ArrayType(T.LongType()))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(model.value)
        for batch in batches:
            sizes, totals, fits, all_ends, all_counts = [], [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                ends, counts = prefix_counts(text, tokens)
                within = np.flatnonzero(counts <= budget)
                sizes.append(len(text.encode()))
                totals.append(int(counts[-1]) if len(counts) else 0)
                fits.append(int(ends[within[-1]]) if len(within) else 0)
                if keep_prefixes:
                    all_ends.append(ends)
                    all_counts.append(counts)
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, totals, fits))]
            if keep_prefixes:
                columns += [pa.array(x, pa.list_(pa.int64())) for x in (all_ends, all_counts)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    counted = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .mapInArrow(count, T.StructType(fields)))
    return counted.withColumnRenamed("id", id_col)
