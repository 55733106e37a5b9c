"""Turn raw documents into packed training tokens: toxicity filtering, line and near-duplicate removal, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
exactly their input columns, including any whose names collide with an operator's output. Edge cases follow the
operators: null texts are treated as empty, very long texts are read in full and packed as several chunks, exact
duplicate rows are dropped with the near-duplicates, rows with a null id are never deduplicated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from groundswell.llm import bpe, line_dedup, packing, simhash, toxicity
from groundswell.llm.batches import pack_row, unpack_row
from groundswell.llm.queries import read_table, train_toxicity_model
from groundswell.runtime import shared_folder, repartition_to_cores
from groundswell.sources.files import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    classified = toxicity.with_toxicity(
        docs.select(pack_row(), "text"), train_toxicity_model(spark, sf_dir)
    )
    return classified.filter("NOT is_toxic").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute ``n_chars`` if present. No documents are dropped."""
    passthrough = pack_row().withField("text", lit(None).cast("string")).alias("row")
    cleaned = line_dedup.drop_common_lines(docs.select(passthrough, "doc_id", "text"))
    updates = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return unpack_row(
        cleaned, {name: expr for name, expr in updates.items() if name in docs.columns}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (four-word shingles, linked at a Hamming distance of up to 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into chunks and assign each chunk a position in a training sequence.

    The output is all that :func:`~groundswell.llm.packing.build_sequences` needs to build padded sequences.
    """
    vocabulary = bpe.load_vocabulary()
    return packing.place_tokens(
        bpe.encode(
            repartition_to_cores(docs), vocabulary, bpe.select_encoder(vocabulary)
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the cleaned, tokenized corpus.

    Each stage's output is checkpointed as Parquet in the shared folder and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging = Folder(spark, shared_folder(spark))
    previous_folder = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        folder = staging.new_subfolder(f"corpus-{name}")
        result.write.parquet(f"{staging.path}/{folder}")
        if previous_folder:
            staging.remove(previous_folder)
        docs = spark.read.schema(result.schema).parquet(f"{staging.path}/{folder}")
        previous_folder = folder
    return docs
