"""Content fingerprinting to detect whether a batch has the same rows as an earlier one."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into a short checksum string that is sensitive to duplicates but not order or partitioning."""
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting to an adjacent column.
    hash_args = ", ".join(f"`{col_name}`, `{col_name}` IS NULL" for col_name in columns)
    row_hash = f"CAST(shiftrightunsigned(xxhash64({hash_args}), 1) AS DECIMAL(28, 0))"
    return expr(f"concat_ws('_', count(*), sum({row_hash}))")
