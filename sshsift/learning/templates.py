"""Template mining on skipped log lines, to show which formats the parser should support next."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from sshsift.functions.log_syntax import GAP, NON_SPACE, SPACE, WORD, header_pattern
from sshsift.ingest.records import ANY_PROGRAM, with_captures
from sshsift.operators.joins import skew_join
from sshsift.operators.projection import compute_once
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.scratch import materialize

WILDCARD = "<*>"
# (pattern, replacement) pairs for message parts that are always variable, applied in order.
_MASKS = (
    ("(?s)COMMAND=.*", f"COMMAND={WILDCARD}"),
    (rf"=(?<=\w=)[{NON_SPACE}&&[^)]]++", f"={WILDCARD}"),
    (rf"(?<!{NON_SPACE})[{NON_SPACE}&&[^\d=]]*+\d{NON_SPACE}*+", WILDCARD),
    (rf"(?<!{NON_SPACE})(?:/|[\w-]++\.[\w-]++\.){WORD}", WILDCARD),
    (GAP, " "),
)
_GROUP_KEYS = ("reason", "program")


def mine_templates(skipped_lines: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return one row per skip reason, program and template, with counts and the first example.

    Values in `key=value` pairs, tokens with digits, paths and domain names are always masked.
    Other variables, such as names, are inferred: a token is variable if otherwise identical
    messages have a wildcard, or at least `min_variants` distinct tokens, at its position. Every
    line is counted exactly once.
    """
    header = f"{header_pattern(ANY_PROGRAM)}{SPACE}*+"
    captures = {"program": "program", "message": "message"}
    records = with_captures(
        skipped_lines, f"(?:{header})?(?<message>.*)", captures
    ).fillna("", list(captures))
    per_file = materialize(
        compute_once(records, {"shape": _mask_variables(col("message"))})
        .groupBy(*_GROUP_KEYS, "shape", "source_file")
        .agg(
            count("*").alias("lines"),
            F.min(struct(*POSITION_COLUMNS, "raw")).alias("example"),
        ),
        "message-shapes",
    )
    shapes = (
        per_file.filter(col("shape") != "").select(*_GROUP_KEYS, "shape").distinct()
    )
    templates = _generalize(shapes, min_variants)
    total_lines = per_file.agg(F.sum("lines")).scalar()
    return (
        skew_join(per_file, templates, [*_GROUP_KEYS, "shape"], "left")
        .groupBy(*_GROUP_KEYS, coalesce("template", "shape").alias("template"))
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("source_file").alias("files"),
            F.min("example").alias("example"),
        )
        .select(
            *_GROUP_KEYS,
            "template",
            "lines",
            "files",
            (col("lines") / total_lines).alias("share"),
            col("example.source_file").alias("example_file"),
            col("example.line_number").alias("example_line"),
            col("example.raw").alias("example"),
        )
    )


def _mask_variables(message: Column) -> Column:
    for pattern, replacement in _MASKS:
        message = regexp_replace(message, pattern, replacement)
    return trim(message)


def _generalize(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return the `template` for each masked message (`shape`) that has variable tokens.

    A shape's digest is the XOR of its (position, token) hashes. XORing one token's hash back out
    gives a `slot` key shared by shapes that differ only at that position, at a cost independent
    of message length.
    """
    hashes = transform("words", lambda token, pos: xxhash64(pos, token))
    digest = aggregate(hashes, xxhash64(*_GROUP_KEYS), lambda acc, x: acc.bitwiseXOR(x))
    tokenized = compute_once(
        shapes.withColumn("words", split("shape", " ")), {"digest": digest}
    )
    tokens = tokenized.select(
        "digest", posexplode("words").alias("place", "word")
    ).withColumn("slot", col("digest").bitwiseXOR(xxhash64("place", "word")))
    slot_keys = ["slot", "place"]
    is_variable = count("*") >= when(bool_or(col("word") == WILDCARD), 2).otherwise(
        min_variants
    )
    variable_slots = (
        tokens.groupBy(*slot_keys).agg(is_variable.alias("varies")).filter("varies")
    )
    variable_positions = (
        skew_join(tokens, variable_slots, slot_keys, "left_semi")
        .groupBy("digest")
        .agg(collect_list("place").alias("places"))
    )
    template_tokens = transform(
        "words",
        lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    return tokenized.join(variable_positions, "digest").select(
        *_GROUP_KEYS, "shape", array_join(template_tokens, " ").alias("template")
    )
