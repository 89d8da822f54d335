"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. `run` writes
every stage's result to the shared folder and reads it again for the next, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import jobs
from martline.llm.contamination import find_contamination, is_contaminated
from martline.llm.near_duplicates import group_near_duplicates
from martline.llm.packing import pack
from martline.llm.repeated_lines import remove_repeated_lines
from martline.llm.small_side import small_side
from martline.llm.toxicity import score_toxicity
from martline.session import load, work_dir

#: Documents with at least this chance of being toxic are rejected.
TOXIC = 0.3


def new_name(docs: DataFrame) -> str:
    """A name that no column of `docs` has."""
    return "_".join(["new", *docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a scorer fitted on the labelled ones does not find toxic; a NULL text is scored as an empty one."""
    score = new_name(docs)
    scored = score_toxicity(docs, jobs.toxicity_model(spark, root), score_col=score)
    return scored.filter(F.col(score) < TOXIC).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows count once."""
    groups = group_near_duplicates(docs, words=5, percent=80)
    copies = small_side(groups.filter(~F.col("kept")).select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one already has; NULL and empty texts stay as they are."""
    cut = remove_repeated_lines(docs, jobs.PASSAGE_WORDS, removed_col=new_name(docs), within=False)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of which benchmark passages make up less than a twentieth."""
    # Documents without an id are told apart by their texts.
    key = new_name(docs)
    keyed = docs.withColumn(key, F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text")))
    found = find_contamination(keyed, load(spark, root, "benchmark"), id_col=key)
    contaminated = small_side(found.filter(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(key).distinct())
    return keyed.join(contaminated, key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' places in training sequences."""
    return pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("keep one of each group of near duplicates", keep_one_of_each_group),
    ("cut repeated lines", cut_repeated_lines),
    ("reject contaminated documents", reject_contaminated),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of `root`."""
    docs, folder = load(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
