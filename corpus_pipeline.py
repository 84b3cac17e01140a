"""Corpus cleaning pipeline, from raw documents to tokens.

Each stage takes (spark, docs, tables_dir), where ``docs`` has the columns of
``documents``, and returns the documents it keeps; the last returns tokens.
Between stages the documents are written as a Parquet table, so a lost executor
or a failed stage never repeats the stages before.

Rows are judged one by one, whatever their ids: different texts with the same id
or none are different documents, and equal rows are copies.  Further columns come
back as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.bpe import tokenized
from stubwise.llm.contamination import contaminated
from stubwise.llm.quality import judge
from stubwise.llm.simhash import near_duplicates
from stubwise.llm.texts import table
from stubwise.llm.toxicity import score_documents
from stubwise.session import materialize


def apart(docs: DataFrame, **added: Column) -> DataFrame:
    """The documents with all further columns in one, so that no name can clash
    with what an operator or ``added`` adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *[F.col(c).alias(f"c_{c}") for c in others])
                       .alias("others"), *[column.alias(name) for name, column in added.items()])


def together(kept: DataFrame, columns: list[str]) -> DataFrame:
    """Undo :func:`apart`."""
    return kept.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others")[f"c_{c}"].alias(c) for c in columns])


def row_key(docs: DataFrame) -> Column:
    """A key that only equal rows share: ids may be missing or repeat."""
    return F.xxhash64(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scored = score_documents(apart(docs), table(spark, tables_dir, "labels"))
    return together(scored.filter("predicted = 0"), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return together(judge(apart(docs)).filter("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one of least id."""
    rows = docs.select(F.struct("doc_id", row_key(docs).alias("key")).alias("doc_id"), "text")
    first = near_duplicates(rows).filter("doc_id = component_id").select(F.col("doc_id.key").alias("first")).distinct()
    kept = apart(docs, key=row_key(docs)).join(first, F.col("key") == F.col("first"), "left_semi")
    return together(kept.dropDuplicates(["key"]), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.select(row_key(docs).alias("doc_id"), "text")
    found = materialize(contaminated(rows, table(spark, tables_dir, "benchmark"))
                        .select(F.col("doc_id").alias("found")).distinct())
    kept = apart(docs, key=row_key(docs)).join(found, F.col("key") == F.col("found"), "left_anti")
    return together(kept, docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and digests of each document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokenized(docs.select("doc_id", "text"), rank_file)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
