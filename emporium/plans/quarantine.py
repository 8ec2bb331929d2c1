"""Set rows aside that break a quality rule, with the rules that they break.

The rules are the column expectations on the Gold facts, applied to the cleaned table that
each fact is built from, so that what remains passes them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.plans import quality

#: Column of a checked table: names of the columns whose rule the row breaks.
BROKEN = "broken_rules"


def column_rules() -> dict[str, list[quality.Expectation]]:
    """The column expectations on facts, by the cleaned table that the fact is built from."""
    rules: dict[str, list[quality.Expectation]] = {}
    for rule in quality.expectation_suite_rules():
        if rule.column and rule.table in quality.GOLD_SOURCES:
            rules.setdefault(quality.GOLD_SOURCES[rule.table], []).append(rule)
    return rules


def _breaks(rule: quality.Expectation) -> Column:
    """Whether a row breaks the rule; a null breaks only the rule against nulls."""
    value = F.col(rule.column)
    if rule.kind == "not_null":
        return value.isNull()
    if rule.kind == "in_set":
        return F.coalesce(~value.isin(list(rule.values)), F.lit(False))
    low = F.coalesce(value < rule.min_value, F.lit(False))
    return low if rule.max_value is None else low | F.coalesce(value > rule.max_value, F.lit(False))


def with_broken_rules(table: DataFrame, rules: list[quality.Expectation]) -> DataFrame:
    """The table with the columns whose rule each row breaks; an empty list for a good row."""
    broken = F.array(*[F.when(_breaks(rule), F.lit(rule.column)) for rule in rules])
    return table.withColumn(BROKEN, F.array_compact(broken))


def broken_rule_counts(quarantined: Mapping[str, DataFrame]) -> dict[str, dict[str, int]]:
    """Rows breaking each rule, by table and column; a row counts under every rule it breaks."""
    counts = [
        quarantined[name].agg(
            F.lit(name).alias("table_name"),
            F.map_from_arrays(
                F.array(*[F.lit(rule.column) for rule in rules]),
                F.array(*[F.count_if(F.array_contains(BROKEN, rule.column)) for rule in rules]),
            ).alias("rows"),
        )
        for name, rules in column_rules().items()
    ]
    return {row.table_name: row.rows for row in reduce(DataFrame.union, counts).collect()}
