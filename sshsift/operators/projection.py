"""Projections that avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines projected expressions into the filter, which can evaluate the same
    regex many times per row. Wrapping the expressions in a generator blocks this.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(struct_col)))
