"""From raw documents to training tokens: filter by language, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes each stage's rows to the
shared folder before the next one reads them, so a lost executor never sets the
pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm import bpe, contamination, language, lines, near_duplicates
from logtables.llm.corpus import corpus_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told."""
    return language.keep_identified(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts, and count the characters again."""
    return lines.without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first_of_each(docs)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return contamination.without_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids, their number, and the text that they decode to."""
    tokenizer = bpe.default_tokenizer()
    encoded = docs.withColumn("ids", bpe.encode("text", tokenizer))
    return encoded.withColumn("n_tokens", F.size("ids")).withColumn("decoded", bpe.decode("ids", tokenizer))


STAGES = [
    ("known languages", keep_known_languages),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("leaked tests", drop_leaked_tests),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
