"""Helpers for adding columns to a DataFrame without affecting its other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, struct, when, xxhash64

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns not in `names`, safely quoted. Matching is case-insensitive, as in Spark."""
    excluded_names = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [col(f"`{name}`") for name in escaped_names]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even with a downstream filter."""
    fields = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def document_key() -> Column:
    """Return a document join key that handles null ids and ids shared by different texts."""
    # A nullable hash matches the type of a stored one. A cast would add an extra shuffle to joins.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct(col("doc_id"), text_hash.alias("text_hash"))


def join_on_document_key(
    docs: DataFrame, results: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join (`document_key`, value) rows to the documents, naming the value column `output_col`."""
    join_key = unique_column_name(docs, f"{output_col}_key")
    return (
        docs.withColumn(join_key, document_key())
        .join(results.toDF(join_key, output_col), join_key, how)
        .drop(join_key)
    )
