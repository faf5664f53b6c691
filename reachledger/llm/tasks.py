"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachledger.llm.files import atomic_output
from reachledger.workspace import new_temp_path

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks that process full texts.

    Limits Arrow batches to a few megabytes unless the session already sets a limit. Spark's default allows
    up to 64 MB per batch, and the JVM and each Python worker hold several copies off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors when it runs from a source directory rather than from ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_temp_path(spark, package_dir.name)}.zip"
    with atomic_output(zip_path) as output:
        output.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, first preparing the session so that ``func`` can use this library."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose element sizes sum to roughly ``target_size``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_ranges(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices with roughly ``slice_bytes`` of text each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries to keep per-byte and per-word arrays small."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], slice_bytes):
            yield batch[row_slice]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires an active session, so call it before the job starts."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def records_to_batches(
    records: Iterable[tuple], schema: pa.Schema, batch_bytes: int = SLICE_BYTES
) -> Batches:
    """Buffer tuples into batches, flushing when the estimated size reaches ``batch_bytes``."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 256 + sum(
            len(value) for value in record if isinstance(value, str | bytes)
        )
        if buffered_bytes >= batch_bytes:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
                strict=True,
            )


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``map_batches`` with a record-oriented function, such as a parser or file reader."""
    pa_schema = arrow_schema(schema)
    return map_batches(
        df,
        lambda batches: records_to_batches(
            func(batches_to_records(batches)), pa_schema
        ),
        schema,
    )


def repartition_round_robin(df: DataFrame, index_col: Column) -> DataFrame:
    """Repartition so that consecutive values of ``index_col`` go to consecutive partitions.

    Hash partitioning a few hundred large groups would cause skew: some tasks would get five and others none.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        num_partitions, pmod(index_col, lit(num_partitions)).cast("int")
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the key changes, yielding (key values, slice) pairs. Keys must not be null."""
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        key_changed = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in key_columns]
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield tuple(column[start] for column in key_columns), batch[start:stop]


def consecutive_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """Yield one batch per run of equal keys. Keys must not be null, and the caller must bound the group size."""
    for _, parts in groupby(split_batches_by_key(batches, keys), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])
