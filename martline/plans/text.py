"""Text queries over the `sentences` table (one text line per row).

Tokens are maximal runs of non-white-space characters, with Unicode white
space (tabs, no-break spaces) as separators; punctuation stays in its token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.text import letter_runs, tokens
from martline.operators.filters import explode_words, filter_lines, filter_words
from martline.session import load

# Unicode white space as an RE2 class, matching Java's `(?U)\s`.
_WS = r"[\s\pZ\x{85}\x{0B}]"
_WORDS = f"regexp_extract_all(sentence, '[^{_WS[1:-1]}]+')"

FILTER_LINES_SQL = """SELECT sentence FROM sentences
WHERE length(sentence) > 10 AND regexp_matches(sentence, '[012]') AND NOT contains(sentence, 'ка')"""

EXPLODE_WORDS_SQL = f"SELECT unnest({_WORDS}) AS word FROM sentences"

FILTER_WORDS_SQL = f"""SELECT word FROM ({EXPLODE_WORDS_SQL})
WHERE regexp_full_match(word, '[Аа][^ьъЬЪ]*')"""

TOKENIZE_LINES_SQL = f"SELECT sentence, {_WORDS} AS words FROM sentences"

WORD_COUNTS_SQL = r"""WITH w AS (SELECT rowid AS line, lower(unnest(regexp_extract_all(sentence, '[\pL\pM\p{Nd}]+'))) AS word
           FROM (SELECT row_number() OVER () AS rowid, sentence FROM sentences))
SELECT word, count(*) AS occurrences, count(DISTINCT line) AS lines FROM w GROUP BY word"""


def _sentences(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "sentences")


def lines_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lines over ten characters holding 0, 1 or 2 and not the syllable 'ка'."""
    return filter_lines(_sentences(spark, root))


def words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word of every line."""
    return explode_words(_sentences(spark, root))


def words_filter(spark: SparkSession, root: str) -> DataFrame:
    """Words starting with 'а'/'А' that hold no soft or hard sign."""
    return filter_words(words(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its list of words."""
    return _sentences(spark, root).select("sentence", tokens("sentence").alias("words"))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary: occurrences of each word, and the lines that hold it.

    Words are runs of letters, marks and digits, in lower case. Each line gives its
    words once for the occurrences and its different words once for the lines, so
    one aggregate counts both.
    """
    found = _sentences(spark, root).select(F.transform(letter_runs("sentence"), F.lower).alias("words"))
    marked = F.concat(
        F.transform("words", lambda word: F.struct(word.alias("word"), F.lit(1).alias("occurs"), F.lit(0).alias("line"))),
        F.transform(F.array_distinct("words"),
                    lambda word: F.struct(word.alias("word"), F.lit(0).alias("occurs"), F.lit(1).alias("line"))))
    return found.select(F.inline(marked)).groupBy("word").agg(
        F.sum("occurs").alias("occurrences"), F.sum("line").alias("lines"))
