"""Helpers for running NumPy code on text columns in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import sshsift
from sshsift.llm.arrays import slices_within_budget
from sshsift.sources.filesystem import resolve_hadoop_path
from sshsift.sources.scratch import new_folder

# Text per chunk: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
# Fixed per-row overhead, which limits the number of rows in a chunk of very short texts.
_ROW_BYTES = 128

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is not installed there."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package = Path(sshsift.__file__).parent
    # If the library was loaded from an archive, spark-submit already distributes it to executors.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        file_system, zip_path = resolve_hadoop_path(
            spark, new_folder(spark, "library") + ".zip"
        )
        stream = file_system.create(zip_path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(zip_path.toString())
    _shipped_contexts.add(context)


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[str]], Mapping[str, Sequence]],
    schema: str,
) -> Callable[[str], Column]:
    """Wrap a function that maps a list of texts to result columns as a struct-valued Arrow UDF.

    `batch_fn` is broadcast with any model it references, so the caller must bound the model's size.
    It receives small batches of complete texts. Nulls become "" and invalid bytes become U+FFFD.
    """
    ship_library(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_chunk(chunk: pa.Array) -> pa.StructArray:
        results = broadcast_fn.value(
            [text.decode(errors="replace") for text in chunk.to_pylist()]
        )
        columns = [pa.array(results[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, type=arrow_type)

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
        chunks = [
            process_chunk(texts[rows])
            for rows in slices_within_budget(sizes, _CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda column: text_udf(coalesce(column, lit("")).cast("binary"))
