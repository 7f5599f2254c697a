"""Approximate reports: every row is scanned, but only fixed-size sketches are merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_key, key_year
from tallyhouse.runtime import get_shuffle_partitions
from tallyhouse.warehouse.measures import fact_count
from tallyhouse.warehouse.star import StarSchema

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MIN_COUNTERPARTY_SHARE = 0.002


def active_clients(star: StarSchema) -> DataFrame:
    """Count transactions and estimate distinct clients per province and year, with subtotals.

    Rolled-up dimensions are null. Subtotals union the HLL sketches, so a client in several cells counts once.
    """
    subtotals_df = star.yearly_subtotals("trans", ["district_id", "client_id"])
    sketches_df = (
        star.in_named_districts(
            subtotals_df.filter("client_id IS NOT NULL"), "district_name"
        )
        .groupBy("district_name", "year")
        .agg(
            fact_count().alias("fact_count"),
            F.hll_sketch_agg("client_id", _HLL_BITS).alias("seen"),
        )
    )
    return sketches_df.cube("district_name", "year").agg(
        fact_count().alias("trans_count"),
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("active_clients"),
    )


def amount_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 transaction amounts per province and year."""
    trans_df = star.details(
        "trans", lambda holders_df: star.in_named_districts(holders_df, "district_name")
    )
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trans_df.filter(is_valid_key("date") & F.isnotnull("amount"))
        .groupBy("district_name", key_year("date").alias("year"))
        .agg(F.count("*").alias("trans_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_counterparties(
    trans_df: DataFrame, min_share: float = MIN_COUNTERPARTY_SHARE
) -> DataFrame:
    """Find the external accounts involved in at least ``min_share`` of all transfers.

    The frequent-items sketch has an error below ``min_share / 4`` regardless of row order, so the
    result includes every qualifying account and none below ``min_share / 2``. Sketches are merged
    in two stages, so that no task receives one from every input split.
    """
    max_items_tracked = math.ceil(16 / min_share)
    transfers_df = trans_df.filter(
        "bank IS NOT NULL AND account IS NOT NULL"
    ).selectExpr(
        "concat(account, ':', bank) AS party",
        f"pmod(spark_partition_id(), {get_shuffle_partitions(trans_df.sparkSession)}) AS lane",
    )
    partial_sketches_df = transfers_df.groupBy("lane").agg(
        F.count("*").alias("transfers"),
        F.expr(f"approx_top_k_accumulate(party, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant so that empty partitions don't emit an empty sketch, which Spark cannot merge.
    merged_sketch_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("transfers").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    candidates_df = merged_sketch_df.selectExpr(
        "total_rows",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
    )
    return candidates_df.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_rows")
    ).selectExpr(
        "substring(item, instr(item, ':') + 1) AS bank",
        "bigint(substring_index(item, ':', 1)) AS account",
        "count AS estimated_count",
        "total_rows",
    )
