"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Sequence
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SETUP_LOCK = Lock()


def workspace_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as the
    process. On a cluster such a folder would not be shared, so there the setting is required.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _get_local_temp_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reachledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the workspace."""
    return f"{workspace_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the workspace, truncating its lineage."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def work_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet: slower to set up than ``materialize``, but much faster to read at video grain.

    Downstream steps benefit from column pruning, and Spark plans joins using the table's actual size.
    """
    path = new_temp_path(df.sparkSession, "work-table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
