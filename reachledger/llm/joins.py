"""Lookups that leave wide rows where they are whenever the other side measures small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reachledger.operators.keyed import attach_salted

BROADCAST_BYTES = 32 << 20


def _width(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0)) + 16
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # No element takes fewer than two characters as JSON, nor more than eight bytes in a row.
        return coalesce(octet_length(to_json(field.name)), lit(0)).cast("long") * 4 + 16
    return lit(16)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table against ``BROADCAST_BYTES``. This reads it, so it should be stored or cheap."""
    size = table.agg(
        F.sum(sum(map(_width, table.schema.fields), lit(0).cast("long")))
    ).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored table onto ``rows``: by broadcast if it measures small, else by a shuffle that salts hot keys."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    # The salted join adds working columns, so the other columns travel in a struct, where none can clash.
    others = [name for name in rows.columns if name not in keys]
    packed = rows.select(*keys, struct(*map(quoted, others)).alias("_others"))
    joined = attach_salted(packed, table, keys, how)
    return joined.select(*keys, "_others.*", *joined.drop(*keys, "_others").columns)


def quoted(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
