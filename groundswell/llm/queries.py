"""Predefined corpus queries. Each applies one operator, with production settings, to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from groundswell.llm import (
    backoff,
    bpe,
    line_dedup,
    packing,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from groundswell.llm.decontamination import with_overlaps
from groundswell.llm.embedding_dedup import find_near_duplicate_vectors
from groundswell.llm.lexical_search import search
from groundswell.llm.spelling_variants import group_variants, build_vocabulary
from groundswell.runtime import repartition_to_cores

NUM_SHARDS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.OrdinalModel:
    """Train a four-grade ordinal model on a bounded sample of the documents marked toxic or non-toxic in ``labels``."""
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    examples = toxicity.sample_training_examples(
        read_table(spark, data_dir, "documents"), grades
    )
    return toxicity.fit(toxicity.with_severity_grades(examples))


def token_histogram(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each token length's document count and quantile, and what a context limit of that length would retain."""
    lengths = bpe.count_tokens(
        _read_repartitioned_documents(spark, data_dir), bpe.load_vocabulary(tokenizer)
    )
    return token_counts.length_histogram(lengths)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), range(shards)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into training sequences of 512 to 8,192 tokens."""
    lengths = bpe.count_tokens(
        _read_repartitioned_documents(spark, data_dir), bpe.load_vocabulary(tokenizer)
    )
    return packing.plan_sequences(lengths)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability under a leave-one-out trigram model."""
    return backoff.score_leave_one_out(_read_repartitioned_documents(spark, data_dir))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and return each document's line counts and cleaned text digest."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and toxicity flag."""
    documents = _read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.with_toxicity(
        documents, train_toxicity_model(spark, data_dir)
    ).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its component at a maximum Hamming distance of 4."""
    return simhash.find_near_duplicates(_read_repartitioned_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer)
    decoded = bpe.decode(
        bpe.encode(_read_repartitioned_documents(spark, data_dir), vocabulary),
        vocabulary,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at a cosine similarity threshold of 0.98, its component and a keep flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of seven or more letters to its much more frequent canonical spelling."""
    return group_variants(
        build_vocabulary(_read_repartitioned_documents(spark, data_dir))
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(
        _read_repartitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and those covered by benchmark 10-grams, with a digest of the matched item ids."""
    documents = _read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = size("item_ids").cast("bigint").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    overlaps = with_overlaps(documents, read_table(spark, data_dir, "benchmark"))
    return overlaps.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")
