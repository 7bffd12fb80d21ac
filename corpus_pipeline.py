"""From raw documents to packed training sequences, in five stages.

Each stage takes the table of documents that the stage before it left and, but
for the last, returns a table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.jobs import vocabulary
from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.near_dedup import near_duplicate_groups
from ledgerlake.llm.packing import place_pieces, tokenized_pieces
from ledgerlake.llm.passage_dedup import drop_repeated_passages
from ledgerlake.llm.quality_rules import keep_good_documents
from ledgerlake.session import hand_few_rows_to_python
from ledgerlake.sources.tables import bounded_broadcast, read_table, store


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` after a change of the text, with the length in characters brought up to date."""
    return changed.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    hand_few_rows_to_python(spark)
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    hand_few_rows_to_python(spark)
    return _with_text(drop_repeated_lines(docs), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, which share at least 80 percent of their word shingles."""
    hand_few_rows_to_python(spark)
    copies = store(near_duplicate_groups(docs, percent=80).where(~F.col("kept")).select("doc_id"), "near-copies")
    return docs.join(bounded_broadcast(copies, 1_000_000), "doc_id", "left_anti").select(*docs.columns)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes that occur earlier."""
    hand_few_rows_to_python(spark)
    cut = drop_repeated_passages(docs, whole_characters=True)
    return _with_text(cut.withColumn("text", F.col("kept").cast("string")), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    hand_few_rows_to_python(spark)
    return place_pieces(tokenized_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result but the last is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
