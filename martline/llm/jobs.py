"""The operators applied to the tables of a folder, one function of (spark, root) each.

Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import quality, toxicity
from martline.llm.contamination import find_contamination, is_contaminated
from martline.llm.hard_negatives import mine_hard_negatives
from martline.llm.main_text import extract_main_text
from martline.llm.mixing import mix_sources
from martline.llm.near_duplicates import group_near_duplicates
from martline.llm.neighbours import nearest_by_inner_product
from martline.llm.packing import pack
from martline.llm.repeated_lines import remove_repeated_lines
from martline.llm.small_side import small_side
from martline.llm.token_alignment import align_tokens
from martline.llm.token_counts import count_prefixes
from martline.llm.word_model import score_texts
from martline.session import load

#: Tokens that a document may have before `token_counts` marks it as over the limit.
CONTEXT_TOKENS = 4096

#: Tokens of one packed training sequence.
SEQUENCE_TOKENS = 2048


#: Words in a row that have to repeat across documents before they are removed.
PASSAGE_WORDS = 45


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract_main_text(load(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 80 % alike, and which one of each stays."""
    return group_near_duplicates(load(spark, root, "documents"), words=4, percent=80)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one already has, and where they were."""
    return remove_repeated_lines(load(spark, root, "documents"), PASSAGE_WORDS, within=False).select("doc_id", "text", "removed")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document are benchmark passages, and from which items (as a digest of their ids)."""
    found = find_contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    counts = count_prefixes(load(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fit_chars")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack(load(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest_by_inner_product(load(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def id_checksum(parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_documents(spark: SparkSession, root: str, label: str, most: int | None = None) -> DataFrame:
    """The texts of the documents that have this label, without those held out (every fourth); of `most` of them, if given.

    They are chosen by id before any text is read.
    """
    labels = load(spark, root, "labels").filter((id_checksum(4) != 2) & F.col(label).isNotNull()).select("doc_id", label)
    if most is not None:
        labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return load(spark, root, "documents").select("doc_id", "text").join(small_side(labels), "doc_id")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    return toxicity.fit(labelled_documents(spark, root, "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, root))
    return scores.select("doc_id", (id_checksum(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scores = quality.score_quality(docs, quality.fit(labelled_documents(spark, root, "quality", quality.TRAINING_ROWS)))
    return scores.select("doc_id", (id_checksum(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of the corpus."""
    scores = score_texts(load(spark, root, "documents"), id_checksum(7) != 2)
    return scores.select("doc_id", (id_checksum(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50, over vectors in steps of 1/256.

    Every seventh label is moved on by one, so that labels and neighbourhoods disagree in places.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load(spark, root, "embeddings").select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding"))
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    return align_tokens(load(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A mix of half as many words again as the corpus has, its sources weighing 5, 2 and 1 in turn and repeated at most twice."""
    mixed = mix_sources(load(spark, root, "documents"), weights=(5, 2, 1), share=1.5, epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
