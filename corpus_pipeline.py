"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns. See the underlying operators for how nulls,
duplicate rows and empty input are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.corpus import read_table
from tallyloom.llm.mixing import sample_mixture
from tallyloom.llm.quality import drop_defective
from tallyloom.llm.queries import defect_label_conditions, get_packed_pieces
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.substring_dedup import remove_repeats
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier co-trained from the `labels` table."""
    return drop_defective(
        docs, read_table(spark, sf_dir, "labels"), defect_label_conditions()
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in an earlier document."""
    return remove_repeats(docs, length=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its ids."""
    return get_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = scratch_folder(spark)
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), output_dir)
    return docs
