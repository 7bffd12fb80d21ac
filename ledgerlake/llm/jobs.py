"""The operators of this package as jobs over a folder of tables: each takes (spark, root) and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.near_dedup import near_duplicate_groups
from ledgerlake.llm.packing import place_pieces, tokenized_pieces
from ledgerlake.llm.passage_dedup import drop_repeated_passages
from ledgerlake.llm.phrases import mine_phrases
from ledgerlake.llm.pieces import encode_documents
from ledgerlake.llm.quality_model import score_documents
from ledgerlake.llm.quality_rules import judge_documents
from ledgerlake.llm.sharding import shard_documents
from ledgerlake.llm.top_k import top_k
from ledgerlake.llm.warc import archive_folder, page_records, read_archives, write_archives
from ledgerlake.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = tokenized_pieces(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))
    return place_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses to earlier documents, and a digest of what it keeps."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates at 85 percent similarity, and whether it stands for the group."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the statistics behind it."""
    return judge_documents(read_table(spark, root, "documents"), with_statistics=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")


def document_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document lie in passages of 100 bytes seen earlier, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))


def embedding_top_10(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read them back; digests are taken of the payloads as read."""
    pages = read_table(spark, root, "pages")
    records = page_records(read_archives(write_archives(pages, archive_folder(pages))))
    return records.select("page_id", "payload_bytes",
                          F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
                          "record_type", "refers_to")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents as SentencePiece ids, each decoded again."""
    return encode_documents(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, root, "documents"))
