"""Training corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's full output, and the source table directory.
All stages except the last return ``documents`` rows unchanged, preserving extra columns regardless of name;
mixing may repeat rows. No stage truncates text, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.session import build_session
from tallyhouse.sinks.versions import publish


def detoxify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Nothing is dropped if there are no labels. Scores depend only on the text, so duplicate rows get the same
    result. Null and empty texts are scored as having no terms. A score equal to the threshold counts as toxic.
    """
    return queries.train_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, queries.SCORE_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null, empty and blank texts are treated as duplicates of each other. Null IDs sort last, and ties on ID
    are broken by row content.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table at any position.

    Matching depends only on the text, so duplicate rows get the same result. Null and empty texts are always
    kept, and nothing is dropped if the benchmark is empty.
    """
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window=queries.BENCHMARK_WINDOW)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight into shuffled shards.

    Null counts as a separate source. Null and empty texts have size 0, and sources with only such texts are
    excluded. Duplicate rows and rows with a null or non-unique ID are sampled separately, each at most twice.
    """
    return queries.build_training_mix(docs).documents()


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write the shards to token files in their shuffled order and return each row's position and checksum.

    Null and empty texts are encoded as just the end token. Duplicate rows and rows with a null ID are all
    written in input order. Extra columns are ignored.
    """
    location = location or new_scratch_folder(spark, "tokens")
    return queries.compute_checksums(
        write_token_files(docs, location, queries.default_tokenizer_path(), sort=False)
    )


STAGES = [
    ("toxicity", detoxify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Each stage writes Parquet to ``<output>/<stage name>``, which the next stage reads. Token files are
    written to ``<output>/corpus``. ``output`` defaults to a directory in the shared scratch space.
    """
    output = output or new_scratch_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = {"location": f"{output}/corpus"} if stage is tokenize else {}
        docs = publish(stage(spark, docs, sf_dir, **stage_kwargs), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="where to store the stages' results and the token files"
    )
    options = parser.parse_args()
    result_df = run(build_session(), options.tables, options.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
