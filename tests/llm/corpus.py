"""Builders for small test corpora. All texts, languages and labels are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sshsift.llm.jobs import CORPUS_SCHEMAS

SYLLABLES = {
    "north": "sk ry th or ve nd ul fj ar ek om st".split(),
    "south": "la mi ción ra te po gu ña be li so qu".split(),
    "east": "ко ра ни ще до лу ва си мы же по ть".split(),
}


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a CORPUS_SCHEMAS key or DDL string, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(CORPUS_SCHEMAS.get(schema, schema))
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "documents", enumerate(texts))
