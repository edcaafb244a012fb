"""Run each operator with its production settings on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.chat import format_chats
from tallyloom.llm.corpus import read_table, text_or_empty
from tallyloom.llm.fingerprints import fingerprint_documents
from tallyloom.llm.lm_scoring import score_documents
from tallyloom.llm.mixing import mix_documents
from tallyloom.llm.packing import pack_documents, explode_pieces
from tallyloom.llm.quality import classify_documents
from tallyloom.llm.search import NormBucketSearch, quantize
from tallyloom.llm.sharding import shard_documents, stored_size_bytes
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.substring_dedup import find_repeats, non_repeated_bytes

TOKENIZER_FILE = "word_bpe_49k.json"


def defect_label_conditions() -> dict[str, Column]:
    """Return the condition on the `labels` table that identifies each defect."""
    return {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}


def get_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position after packing, with its token `ids` and their checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = explode_pieces(
        pack_documents(docs, os.path.join(directory, TOKENIZER_FILE))
    )
    layout_cols = ["doc_tokens", "sequence_id", "offset", "size_class"]
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, *layout_cols, "ids")


def run_format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the log's maximal conversations as ChatML, with the spans to train on."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def run_nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the top 5 inner-product matches for vectors whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return NormBucketSearch(k=5).top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def run_shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with identical texts co-located."""
    docs = read_table(spark, data_dir, "documents")
    manifest_cols = [
        "doc_id",
        stored_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    ]
    return shard_documents(docs, shards, manifest_cols).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag those that are neither junk nor toxic."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_documents(docs, labels, defect_label_conditions())


def run_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash signature."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(docs).select("doc_id", "signature")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 50+ byte spans duplicated from earlier ones, and hash the rest."""
    with_repeats = find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return with_repeats.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(non_repeated_bytes(), 256).alias("kept_sha256"),
    )


def run_mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return mix_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "mix.*"
    )


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding one of seven folds out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document of its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the layout, one row per piece."""
    return get_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
