"""Mixing sources to target weights, with no source repeated too often.

The words of a mixture are shared out like water poured over basins of different
widths and depths: each source gets words in proportion to its weight until it
holds as many as it may be repeated, and what it cannot hold goes to the others in
proportion to theirs. A source is then taken in whole repetitions and one
fractional one, a random part of its documents drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, written

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SEED = 42
#: Draws are 64-bit numbers; those that agree in their first bits are summed together first.
DRAW_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"


def sized(documents: DataFrame, keep: Sequence[str], seed: int = SEED) -> DataFrame:
    """(document, source, size, draw): the columns to keep as a struct, the number of words and a seeded random number.

    Null texts have no words. Rows alike in doc_id and text draw the same number.
    """
    return documents.select(
        F.struct(*[documents[c] for c in keep]).alias("document"),
        documents["source"].cast("string").alias("source"),
        F.coalesce(F.regexp_count(documents["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), documents["doc_id"], documents["text"]).alias("draw"),
    )


def water_level(sources: DataFrame, epochs: float) -> float:
    """Words per unit of weight once every source holds at most ``epochs`` times its size.

    Each round clamps the sources that would hold more and shares out what is left; two numbers come back per round.
    """
    level, full = 0.0, F.lit(False)
    while True:
        room, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, epochs * F.col("source_size"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight or room / weight <= level:
            return level
        level = float(room / weight)
        full = F.col("weight") * level > epochs * F.col("source_size")


def source_targets(documents: DataFrame, weights: DataFrame, epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) for the sources of ``sized`` documents, given a (source, weight) table.

    Targets add up to the size of all sources. A source without a weight gets nothing.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    weighted = sizes.join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
    sources = written(weighted.select("s.source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")), "source-sizes")
    share = F.col("weight") * F.lit(water_level(sources, epochs))
    return sources.select("source", "source_size", F.least(share, epochs * F.col("source_size").cast("double")).alias("target"))


def running(size: str, *order: str) -> Column:
    """Words of a source before a row, in the given order."""
    earlier = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(earlier), F.lit(0))


def fractional_cuts(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source its whole ``repetitions`` and where the fractional one ends: the last ``draw`` and the share of it to take.

    Words are summed by the first bits of the draws, then by draw for those bits alone in which the end lies.
    """
    size = F.col("source_size")
    wanted = F.round("target").cast("long")
    ends = targets.withColumn("repetitions", F.when(size > 0, F.floor(wanted / size)).otherwise(0)).withColumn("rest", wanted - F.col("repetitions") * size)
    coarse = F.shiftright("draw", 64 - DRAW_BITS)
    end = ends.select(F.col("source").alias("of"), "rest")

    def holding(rows: DataFrame, before: Column) -> DataFrame:
        """Of each source's rows the one in which the wanted words run out."""
        summed = rows.withColumn("before", before)
        met = summed.join(end, F.expr("source <=> of") & (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        return met.drop("of")

    groups = documents.groupBy("source", coarse.alias("bits")).agg(F.sum("size").alias("words"))
    group = holding(groups, running("words", "bits")).select(F.col("source").alias("of"), F.col("bits").alias("last_bits"), F.col("before").alias("offset"))
    inside = documents.join(group, F.expr("source <=> of") & (coarse == F.col("last_bits")))
    draws = inside.groupBy("source", "draw", "offset").agg(F.sum("size").alias("words"))
    last = holding(draws, F.col("offset") + running("words", "draw"))
    share = (F.col("rest") - F.col("before")) / F.col("words")
    cut = last.select(F.col("source").alias("of"), F.col("draw").alias("last_draw"), share.alias("last_share"))
    return ends.drop("rest").join(cut, F.expr("source <=> of"), "left").drop("of")


def mix(documents: DataFrame, weights: DataFrame, epochs: float = MAX_EPOCHS) -> DataFrame:
    """How many words of each ``sized`` document the mixture takes: document, size, source_size, target, taken.

    ``taken`` counts whole repetitions of the document plus, for one drawn document per source, its first
    words, so that a source's words meet its target to the word. The same rows and seed give the same mixture.
    """
    # Once written, a small table of sources is known to be small, and documents need not be shuffled to meet it.
    cuts = written(fractional_cuts(documents, source_targets(documents, weights, epochs)), "source-cuts").withColumnRenamed("source", "of")
    draw, size = F.col("draw"), F.col("size")
    part = F.when(draw < F.col("last_draw"), size).when(draw == F.col("last_draw"), F.round(size * F.col("last_share"))).otherwise(0)
    taken = (F.col("repetitions") * size + part).cast("long")
    return documents.join(cuts, F.expr("source <=> of")).select("document", "size", "source_size", "target", taken.alias("taken"))


def repeated_texts(mixture: DataFrame) -> DataFrame:
    """The texts of a mixture, a row for each repetition: the kept columns, ``repetition`` from 1, and the text cut where only a part is taken."""
    copies = mixture.where("taken > 0").select("document.*", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("repetition"))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))
    beginning = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return copies.withColumn("text", F.when(left < F.col("size"), beginning).otherwise(F.col("text"))).drop("size", "taken")


def rotating_weights(documents: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by name, a null source last."""
    names = documents.select("source").distinct()  # a row per source, so one task can number them
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return names.select("source", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all stored documents by source: doc_id, size, source_size, target and the words taken of each."""
    documents = written(sized(corpus_table(spark, tables_dir, "documents"), ["doc_id"]), "document-sizes")
    return mix(documents, rotating_weights(documents)).select("document.doc_id", "size", "source_size", "target", "taken")
