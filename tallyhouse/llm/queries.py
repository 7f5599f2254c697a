"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Unless a tokenizer file is
given, it is loaded from the folder set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import SourceMix
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import TokenFiles, write_token_files
from tallyhouse.llm.top_k import quantize, top_inner_products
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.runtime import new_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
SIMHASH = {"shingle_words": 4, "max_distance": 4}
BENCHMARK_WINDOW = 10


def token_counts(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, folder), tokenizer_file or default_tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    return build_training_mix(read_corpus_table(spark, folder)).account()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    is_holdout = _in_fold(2, of=4)
    train_labels = read_corpus_table(spark, folder, "labels").filter(~is_holdout)
    return _to_predictions(
        score_quality(read_corpus_table(spark, folder), train_labels), is_holdout
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, with a quantization step of 1/64."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, folder)
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, window=BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, folder)
    return _to_predictions(
        train_toxicity_model(spark, docs, folder).score(docs), _is_toxicity_holdout()
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 200-byte substrings, including first occurrences."""
    return remove_repeated_substrings(
        read_corpus_table(spark, folder), length=200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, folder), **SIMHASH)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-matching licence and all detected licences for each document."""
    return scan_licenses(read_corpus_table(spark, folder)).selectExpr(
        "doc_id",
        "license",
        "dice",
        "bigint(size(matches)) AS n_matches",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
    )


def token_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    location = output or new_scratch_folder(spark, "tokens")
    return compute_checksums(
        write_token_files(
            read_corpus_table(spark, folder),
            location,
            tokenizer_file or default_tokenizer_path(),
        )
    )


QUERIES = (
    token_counts,
    source_mix,
    quality_scores,
    nearest_vectors,
    benchmark_contamination,
    toxicity_scores,
    repeated_substrings,
    near_duplicate_groups,
    license_scan,
    token_export,
)


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}, or name a tokenizer file."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix 1.5 times the corpus size, using each document at most twice and assigning weights round-robin."""
    return SourceMix(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        share=1.5,
        max_passes=2,
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, holding out one third."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    )


def compute_checksums(files: TokenFiles) -> DataFrame:
    """Read the token files and return each document's offset, token count and CRC-32."""
    return files.documents(packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _to_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
