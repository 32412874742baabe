"""Cross-document line deduplication for boilerplate such as menus, notices and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sshsift.llm.frames import (
    ASCII_SPACE,
    join_on_document_key,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from sshsift.operators.joins import skew_join
from sshsift.sources.scratch import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Takes the repeated lines out of `text`, and adds `n_lines` (before that) and `n_dropped`.

    Lines end at line feeds, and are compared without ASCII white space at their ends and with A-Z
    in lower case. A line of at least `min_length` characters in that form, found under at least
    `min_documents` ids, is dropped wherever it occurs, except under the greatest of those ids.

    Every row is returned, if need be with an empty text. A null or empty text is one empty line and
    stays as it is. Rows with one id count as one document, and so do those whose id is null, which
    is the least. Other columns stay, but for those named like the two counts, which are replaced.
    An empty table stays empty. Only hashes and positions are shuffled until the texts are rebuilt.
    """
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    joined = join_on_document_key(
        docs,
        _find_duplicate_line_positions(docs, min_documents, min_length),
        dropped_col,
    )
    with_lines = with_struct_fields(joined, struct(_split_lines().alias(lines_col)))
    keep_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(keep_positions, lambda i: col(lines_col)[i]), "\n"
    )
    result = struct(
        when(isnull(dropped_col), col("text")).otherwise(cleaned_text).alias("text"),
        size(lines_col).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_col), lit(0)).cast("long").alias("n_dropped"),
    )
    return with_struct_fields(with_lines, result).drop(dropped_col, lines_col)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _find_duplicate_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return (document key, line positions) for each document that has lines to drop."""
    lines = materialize(_hash_lines(docs, min_length), "line-hashes")
    # Wrap the ID in a struct so that null IDs are still counted and compared.
    doc_id_struct = struct("document.doc_id")
    duplicate_lines = (
        lines.select("high", "low", doc_id_struct.alias("holder"))
        .groupBy("high", "low")
        .agg(
            count_distinct("holder").alias("holders"),
            F.max("holder.doc_id").alias("keeper"),
        )
        .filter(col("holders") >= min_documents)
    )
    return (
        skew_join(lines, duplicate_lines, ["high", "low"])
        .filter(~col("document.doc_id").eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("position"))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Compute a 128-bit hash of each normalized line of at least `min_length` characters.

    A 64-bit hash would produce collisions at the scale of a trillion lines.
    """
    lines = docs.select(
        document_key().alias("document"), _split_lines().alias("lines")
    ).select("document", posexplode("lines").alias("position", "line"))
    trimmed = btrim("line", lit(ASCII_SPACE))
    # ASCII fast path: lower() gives the same result as translate() and is several times faster.
    is_ascii = octet_length("line") == length("line")
    normalized = when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        lines.filter(length(trimmed) >= min_length)
        .withColumn("key", normalized)
        .select(
            "document",
            "position",
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
        )
    )
