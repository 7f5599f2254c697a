"""A cube with an exact distinct count that does not multiply the shuffled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    sum_cols: Sequence[str],
    entity_col: str,
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Return ``level_mask``, the dimensions, the totals of ``sum_cols`` and the ``distinct_count`` of ``entity_col``.

    ``df`` has one row per entity and combination of dimension values, and ``fixed`` lists the
    dimensions that are constant for an entity. ``level_mask`` is the grouping id: a bit is set for
    each rolled-up dimension, with the first dimension as the most significant bit.

    ``count_distinct`` in a cube shuffles every entity once per grouping set. Instead, one row per
    entity is flagged for each subtotal, within the entity's partition. The flags are additive like
    any other measure, so only the finest-grain aggregates are expanded.
    """
    dimension_bits = {
        name: 1 << index for index, name in enumerate(reversed(dimensions))
    }
    varying_bits = sum(bit for name, bit in dimension_bits.items() if name not in fixed)
    flag_col_by_mask = [
        f"_first_{mask & varying_bits}" for mask in range(2 ** len(dimensions))
    ]

    flag_exprs = {}
    for mask, flag_col in enumerate(flag_col_by_mask):
        group_cols = [
            name for name in dimensions if dimension_bits[name] & varying_bits & ~mask
        ]
        is_first = f"row_number() OVER (PARTITION BY {', '.join([entity_col, *group_cols])} ORDER BY {entity_col}) = 1"
        flag_exprs[flag_col] = (
            f"int({entity_col} IS NOT NULL AND {is_first if mask & varying_bits else 'true'})"
        )

    flagged_df = df.repartition(entity_col).selectExpr(
        *dimensions,
        *sum_cols,
        *(f"{expr} AS {flag_col}" for flag_col, expr in flag_exprs.items()),
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*sum_cols, *flag_exprs)]
    base_grain_df = flagged_df.groupBy(*dimensions).agg(*sum_exprs)
    cube_df = base_grain_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level_mask"), *sum_exprs
    )
    return cube_df.selectExpr(
        "level_mask",
        *dimensions,
        *sum_cols,
        f"array({', '.join(flag_col_by_mask)})[level_mask] AS distinct_count",
    )
