"""Queries that run the corpus operators with production parameters on a corpus directory.

The directory contains the Parquet tables `documents`, `embeddings`, `benchmark` and
`conversations`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from trackmill.llm.context_tree import context_tree_scores
from trackmill.llm.decontamination import find_leaks
from trackmill.llm.exact_repeats import remove_exact_repeats
from trackmill.llm.language import LanguageModel, identify_languages
from trackmill.llm.packing import pack_by_retrieval
from trackmill.llm.passages import remove_repeated_passages
from trackmill.llm.simhash import simhash_groups
from trackmill.llm.token_counts import count_tokens
from trackmill.llm.tokenization import tokenizer_path
from trackmill.llm.topk import quantize, top_k
from trackmill.llm.unigram import unigram_scores
from trackmill.sources.parquet import read_parquet

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 1024
EMBEDDING_SCALE = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if there are fewer input splits than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if docs.rdd.getNumPartitions() < cores
        else docs
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of `num_folds` deterministic folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding a quarter out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that have a near duplicate in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        *_removal_metrics(),
        "source_ids",
        "removed",
        col("kept").alias("text"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact repeats of 100 bytes or more, returning per-document metrics and checksums."""
    return remove_exact_repeats(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id", "n_bytes", *_removal_metrics(), sha2("kept", 256).alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours of every hundredth embedding by integer inner product."""
    vector = quantize(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the token limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, matching benchmark items and max similarity."""
    leaks = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production vocabulary, and add the CRC-32 of each piece's `ids`."""
    pieces = pack_by_retrieval(
        docs, tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context tree model and a unigram baseline.

    A fifth of the documents is held out of training for both models.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    baseline = unigram_scores(docs, ~held_out)
    baseline = baseline.select(
        "doc_id", held_out.alias("held_out"), *baseline.columns[1:]
    )
    scores = context_tree_scores(docs, ~held_out).select(
        "doc_id", "score", "bits_per_byte"
    )
    return baseline.join(scores.dropDuplicates(["doc_id"]), "doc_id")


def _removal_metrics() -> tuple[Column, Column]:
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return removed_bytes.alias("n_removed"), size("removed").cast("long").alias(
        "n_spans"
    )
