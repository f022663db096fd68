"""Subtotals over a table that has already been aggregated to its finest grain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def with_subtotals(
    aggregated_df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `measures` for each grouping set and add a grand total. Keys omitted from a set are null.

    Each input row is replicated once per grouping set, so the input should be pre-aggregated. Unlike
    Spark's `rollup` and `cube`, this returns the grand total row even for an empty input.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    subtotals_df = aggregated_df.groupingSets(grouping_sets, *keys).agg(*agg_exprs)
    return subtotals_df.unionByName(
        aggregated_df.agg(*agg_exprs), allowMissingColumns=True
    )
