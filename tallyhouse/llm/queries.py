"""Predefined queries over the `documents` table of an input folder, one per operator."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2, size

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.collocations import top_k_per_language, score_collocations
from tallyhouse.llm.digest_index import DigestIndex
from tallyhouse.llm.documents import add_row_number, read_table, select_texts
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.mixing import SourceMixer
from tallyhouse.llm.packing import pack_pieces, pack_shuffled
from tallyhouse.llm.phrase_counts import PhraseCounter
from tallyhouse.llm.postings import Bm25
from tallyhouse.llm.quality import QualityRules
from tallyhouse.llm.search import SearchIndex
from tallyhouse.llm.sharding import ShardTree
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tallyhouse.llm.surrogates import replace_personal_data
from tallyhouse.llm.tokens import tokenize_into_pieces
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.sources.scratch import scratch_path, stage

# Spark config key for the PII surrogate secret. The default is public, so use it only for testing.
SURROGATE_SECRET = "spark.tallyhouse.surrogate.secret"
SEQUENCE_LENGTH, END_OF_DOCUMENT = 1024, 2


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """Assign the weights 3, 1, 2 round-robin to sources in code point order, nulls last."""
    sort_order = [col("source").asc_nulls_last()]
    ranked = add_row_number(
        sources.withColumn("corpus", lit(0)), "place", "corpus", sort_order
    )
    return ranked.withColumn("weight", expr("array(3, 1, 2)[int(place % 3)]"))


STANDARD_MIX = SourceMixer(weights_in_turn, volume=1.5, max_copies=2)


def default_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_with_defaults(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces using the default tokenizer."""
    return tokenize_into_pieces(
        docs, default_tokenizer_path(tokenizer_folder), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum instead of its token ids."""
    pieces = (
        tokenize_with_defaults(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return each piece with its token ids, checksum and placement, ready for `assemble_sequences`."""
    pieces = tokenize_with_defaults(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_shuffled(pieces, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, folder)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates transitively, at 75% Jaccard similarity on five-word shingles."""
    return (
        JaccardJoin(width=5, percent=75)
        .classes(read_table(spark, folder))
        .drop("row_key")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of every document piece in 1024-token sequences."""
    return packing_manifest(read_table(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report which exact duplicates are kept when loading a new digest index in two batches."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.admit(read_table(spark, folder), installments=2).drop("row_key")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with its PII replaced by surrogates, and the replacement count."""
    secret = spark.conf.get(SURROGATE_SECRET, None)
    if not secret:
        warnings.warn(
            f"{SURROGATE_SECRET} is not set, so a public key is used", stacklevel=2
        )
    pseudonymised = replace_personal_data(
        read_table(spark, folder), secret or "trial key"
    )
    return pseudonymised.select(
        "doc_id", "text", size("replacements").alias("n_replaced")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's text statistics and whether it passes the quality rules."""
    return QualityRules().judge(read_table(spark, folder)).drop("row_key", "n_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix, with at most two copies of each document."""
    return STANDARD_MIX.allot(read_table(spark, folder)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after scaling to 41."""
    tree = ShardTree.even(40)
    grown_shard = ShardTree.even(41).locate(col("doc_id"))["number"]
    records = select_texts(read_table(spark, folder)).selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    return tree.assign(stage(records, "shard-records")).withColumn(
        "grown_shard", grown_shard
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document as part of 13-grams found in an earlier document."""
    return remove_duplicate_substrings(read_table(spark, folder), width=13).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    counts = PhraseCounter(max_width=4, min_count=30).count(read_table(spark, folder))
    return top_k_per_language(score_collocations(counts, nested_percent=80), 2000)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec(default_tokenizer_path())
    encoded = codec.encode(read_table(spark, folder)).withColumn(
        "ids_sha256", sha2("ids", 256)
    )
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"]
    return codec.decode(encoded, passthrough_cols).select(
        *passthrough_cols, sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in the `benchmark` table."""
    index = SearchIndex.build(
        read_table(spark, folder), Bm25(k1_tenths=8, b_percent=90)
    )
    return index.search(read_table(spark, folder, "benchmark"), count=10)
