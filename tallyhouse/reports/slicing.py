"""Ad hoc OLAP views over the star schema: slice, dice, drill down, roll up and pivot.

view = CubeView("trans", by=("card_type",), measures=("amount",)).dice(year=[1997, 1998])
view.drill_down("geography").table(star)
view.pivot(star, across="quarter")
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import key_date, key_month, key_year
from tallyhouse.operators.reshape import pivot_wide
from tallyhouse.reports.cubes import GEOGRAPHY_LEVELS, TIME_LEVELS
from tallyhouse.warehouse.dimensions import with_age_band
from tallyhouse.warehouse.measures import (
    merge_partial_sums,
    fact_count,
    money_mean,
    money_sums,
    money_total,
)
from tallyhouse.warehouse.star import StarSchema, Years

HIERARCHIES = {
    "time": (*TIME_LEVELS, "day"),
    "geography": GEOGRAPHY_LEVELS,
    "age": ("age_band", "age"),
}

# Attributes stored directly on each fact table, excluding those derived from its date.
FACT_ATTRIBUTES = {
    "trans": ("type", "operation", "k_symbol", "bank"),
    "loan": ("status", "duration"),
}

# Join keys and attributes of each dimension, in join order. The card join key includes disp_id
# to avoid skew from the many fact rows without a card.
DIMENSION_ATTRIBUTES = {
    "account": (("account_id",), ("frequency", "opening_year")),
    "district": (("district_id",), GEOGRAPHY_LEVELS),
    "card": (("disp_id", "card_id"), ("card_type",)),
    "client": (("client_id",), ("age_band", "age")),
}

# Measures other than "count", each mapped to its source column and aggregate function.
_AMOUNT_MEASURES = {
    "amount": ("amount", money_total),
    "avg_amount": ("amount", money_mean),
}
MEASURES = {
    "trans": {**_AMOUNT_MEASURES, "avg_balance": ("balance", money_mean)},
    "loan": {
        **_AMOUNT_MEASURES,
        "avg_duration": ("duration", money_mean),
        "avg_payments": ("payments", money_mean),
    },
}


@dataclass(frozen=True)
class CubeView:
    """Measures of one fact table, grouped by the ``by`` attributes and restricted by ``filters``.

    Only the dimensions that a view references are read. Fact rows with no matching dimension row
    are grouped under null, so that drilling down never changes the total.
    """

    fact: str
    by: tuple[str, ...] = ()
    measures: tuple[str, ...] = ("count", "amount")
    filters: tuple[tuple[str, tuple], ...] = ()

    def __post_init__(self) -> None:
        _validate_names("fact", [self.fact], FACT_ATTRIBUTES)
        _validate_names("measure", self.measures, ["count", *MEASURES[self.fact]])
        dimension_attributes = [
            name
            for _, attributes in DIMENSION_ATTRIBUTES.values()
            for name in attributes
        ]
        valid_attributes = [
            *HIERARCHIES["time"],
            *FACT_ATTRIBUTES[self.fact],
            *dimension_attributes,
        ]
        _validate_names("attribute", self._mentioned(), valid_attributes)

    def slice(self, **values) -> CubeView:
        """Filter each given attribute to a single value."""
        return self.dice(**{name: [value] for name, value in values.items()})

    def dice(self, **values: Iterable) -> CubeView:
        """Filter each given attribute to the listed values; None matches null."""
        new_filters = tuple((name, tuple(allowed)) for name, allowed in values.items())
        return replace(self, filters=self.filters + new_filters)

    def drill_down(self, hierarchy: str) -> CubeView:
        """Add the next finer level of ``hierarchy``, a key of ``HIERARCHIES``, to the grouping."""
        unused_levels = [
            level for level in HIERARCHIES[hierarchy] if level not in self.by
        ]
        if not unused_levels:
            raise ValueError(f"The view is at the finest level of {hierarchy} already.")
        return replace(self, by=(*self.by, unused_levels[0]))

    def roll_up(self, hierarchy: str) -> CubeView:
        """Remove the finest active level of ``hierarchy``, a key of ``HIERARCHIES``, from the grouping."""
        active_levels = [level for level in HIERARCHIES[hierarchy] if level in self.by]
        if not active_levels:
            raise ValueError(f"The view is not grouped by {hierarchy}.")
        return replace(
            self, by=tuple(name for name in self.by if name != active_levels[-1])
        )

    def table(self, star: StarSchema) -> DataFrame:
        """Compute the view's measures, with one row per group present in the data."""
        measure_specs = MEASURES[self.fact]
        partial_sums: dict[str, Column] = {}
        agg_exprs = {"count": F.coalesce(fact_count(), F.lit(0))}
        for name in measure_specs.keys() & self.measures:
            column, agg_func = measure_specs[name]
            partial_sums |= money_sums(column)
            agg_exprs[name] = agg_func(column)

        fact_attributes = _fact_attribute_columns(self.fact)
        group_columns = [name for name in self.by if name in fact_attributes]
        dimension_join_keys = {
            dimension: join_keys
            for dimension, (join_keys, attributes) in DIMENSION_ATTRIBUTES.items()
            if set(attributes) & set(self._mentioned())
        }
        df = star.subtotals(
            self.fact,
            [key for join_keys in dimension_join_keys.values() for key in join_keys],
            partial_sums,
            by={name: fact_attributes[name] for name in group_columns},
            where=self._condition(
                {name: expr for name, expr in fact_attributes.items() if name != "year"}
            ),
            years=self._years(),
        )
        for dimension, join_keys in dimension_join_keys.items():
            if dimension == "client":
                # A client may hold any number of accounts, so aggregate across them before the join.
                df = df.groupBy(*join_keys, *group_columns).agg(
                    *merge_partial_sums(["fact_count", *partial_sums])
                )
            attributes = DIMENSION_ATTRIBUTES[dimension][1]
            df = _join_dimension_attributes(star, df, dimension)
            df = df.filter(self._condition({name: F.col(name) for name in attributes}))
            group_columns += [name for name in attributes if name in self.by]
        return df.groupBy(*self.by).agg(
            *(agg_exprs[name].alias(name) for name in self.measures)
        )

    def pivot(self, star: StarSchema, across: str) -> DataFrame:
        """Pivot the view's first measure into one column per value of ``across``; empty cells are 0."""
        row_labels = [name for name in self.by if name != across]
        long_df = replace(
            self, by=(*row_labels, across), measures=self.measures[:1]
        ).table(star)
        return pivot_wide(long_df, row_labels, across, self.measures[0])

    def _mentioned(self) -> list[str]:
        return [*self.by, *(name for name, _ in self.filters)]

    def _years(self) -> Years:
        year_filters = [set(values) for name, values in self.filters if name == "year"]
        return list(set.intersection(*year_filters)) if year_filters else None

    def _condition(self, attributes: dict[str, Column]) -> Column:
        conditions = [
            _is_one_of(attributes[name], allowed)
            for name, allowed in self.filters
            if name in attributes
        ]
        return reduce(and_, conditions, F.lit(True))


def _is_one_of(attribute: Column, allowed: tuple) -> Column:
    matches = attribute.isin([value for value in allowed if value is not None])
    return matches | attribute.isNull() if None in allowed else matches


def _fact_attribute_columns(fact: str) -> dict[str, Column]:
    return {
        "year": key_year("date"),
        "quarter": F.quarter(key_date("date")),
        "month": key_month("date"),
        "day": F.dayofmonth(key_date("date")),
        **{name: F.col(name) for name in FACT_ATTRIBUTES[fact]},
    }


def _join_dimension_attributes(
    star: StarSchema, df: DataFrame, dimension: str
) -> DataFrame:
    dimension_df = star.dimension(dimension)
    match dimension:
        case "district":
            return star.with_district(df, "left")
        case "account":
            dimension_df = dimension_df.withColumn("opening_year", key_year("date"))
        case "card":
            dimension_df = dimension_df.withColumnRenamed("type", "card_type")
        case "client":
            dimension_df = with_age_band(dimension_df)
    join_keys, attributes = DIMENSION_ATTRIBUTES[dimension]
    return df.join(
        dimension_df.select(*join_keys, *attributes), list(join_keys), "left"
    )


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    if unknown := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}; choose from {', '.join(valid_names)}."
        )
