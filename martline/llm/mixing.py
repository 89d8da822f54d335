"""Mix the sources of a corpus to target weights.

Every document gets a random key from a hash, and each source's documents are
put in the order of their keys. The words of the documents before it tell where
a document stands in its source, so the source is cut exactly where its budget
ends: the document at the cut gives only its first words. A source whose budget
exceeds its size is repeated as a whole first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.running_totals import with_totals_before
from martline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Per source of (source, size) rows: source_size, target, and source_start, the words of all sources before it.

    Sources in the order of their code points, NULL last, take the `weights` in
    turn, again and again. They share `share` times all words by weight, but none
    gets more than `epochs` times its own; what it can't take goes to the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = [F.col("source").isNull(), F.col("source")]
    sources = with_totals_before(sources, named, {"place": F.lit(1), "source_start": F.col("source_size")})
    turn = (F.col("place") % len(weights)).cast("int")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    sources = sources.withColumns({"weight": weight, "most": F.col("source_size") * float(epochs)})

    # A source is full at the level most / weight. If the first n sources by that level are full, the rest share
    # what is left; the right n is the one that gives the highest level.
    filled = materialize(with_totals_before(sources, [F.col("most") / F.col("weight")],
                                            {"full": F.col("most"), "full_weight": F.col("weight")}))
    total = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights")).first()
    shared, weighing = F.lit(share * (total.words or 0)), F.lit(total.weights or 0.0)
    level = filled.agg(F.max((shared - F.col("full")) / (weighing - F.col("full_weight")))).first()[0]
    return filled.select("source", "source_size", "source_start",
                         F.least("most", F.lit(level or 0.0) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: int = 1, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns per row of `docs` the id column, source, size (its words), source_size,
    target (the words that its source shall give, see `source_targets`) and taken
    (the words that the mix takes of it, each repetition counted). A source gives
    its target, rounded down. The same rows and seed give the same mix however they
    are stored.

    A NULL text has no words and gives none; a NULL source is a source of its own;
    NULL and repeated ids are kept, and so are repeated rows. No rows give no rows.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key")))
    targets = source_targets(sizes, weights, share, epochs)
    placed = with_totals_before(sizes, [F.col("source").isNull(), F.col("source"), F.col("key"), F.col("size")],
                                {"before": F.col("size")})

    budget = F.floor("target")
    rounds = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - rounds * F.col("source_size") - (F.col("before") - F.col("source_start"))
    taken = rounds * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return (placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.alias("taken")))
