"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema, including extra columns. Every stage treats null text as empty, never truncates text, treats
a null language or source as a distinct value, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.digest_index import DigestIndex
from tallyhouse.llm.documents import read_table
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.quality import QualityRules
from tallyhouse.llm.queries import STANDARD_MIX, packed_tokens
from tallyhouse.sources.scratch import scratch_path, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents. Duplicate rows are all kept or all dropped."""
    return QualityRules().accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest doc_id (nulls sort lowest)."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.new_documents(docs, installments=2)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster, and all rows with a null doc_id."""
    return JaccardJoin(width=5, percent=75).representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Duplicates keep their doc_id."""
    return STANDARD_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into 1024-token sequences."""
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
