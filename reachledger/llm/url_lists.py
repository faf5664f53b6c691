"""Point-in-time filtering of captures against URL blocklists and allowlists.

Each list is a change log with ``list_name``, ``pattern``, ``action`` ("block", "allow" or "remove"),
``effective_at`` and an optional ``expires_at``. The pattern "example.com" matches that domain and its subdomains;
"example.com/shop" matches that path and its subpaths on the same hosts. Host matching is case-insensitive, and
the scheme, user info, port, query and fragment are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    shiftright,
    size,
    split,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from reachledger.llm.joins import join_lookup_table
from reachledger.operators.keyed import attach
from reachledger.workspace import work_table

# Encode timestamps as microseconds since long before year 1, so they are positive and bit shifts give nested buckets.
_EPOCH_OFFSET_MICROS = 1 << 56
_MAX_ENCODED_TIME = (1 << 59) - 1
_PERIOD_BITS = 32
_LEVEL_BITS = 4

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:\*\.)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _parse_url(url_col: str) -> dict[str, Column]:
    host, path = (regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    return {
        "labels": array_remove(split(lower(host), r"\."), ""),
        "segments": array_remove(split(path, "/"), ""),
    }


def _url_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _encode_timestamp(col_name: str) -> Column:
    return unix_micros(col(col_name).cast("timestamp")) + _EPOCH_OFFSET_MICROS


def _decode_timestamp(col_name: str) -> Column:
    return when(
        col(col_name).between(1, _MAX_ENCODED_TIME - 1),
        timestamp_micros(col(col_name) - _EPOCH_OFFSET_MICROS),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, normalized ``pattern``, ``action`` and the interval [``valid_from``, ``valid_to``).

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern. Null bounds
    are open-ended, so an undated entry has no start. Timestamp ties resolve to "block", then "allow", then "remove".
    Entries with no host or an unknown action are dropped, and the rest are deduplicated.
    """
    actions = array(*map(lit, ("remove", "allow", "block")))
    expiry = coalesce(_encode_timestamp("expires_at"), lit(_MAX_ENCODED_TIME))
    events = work_table(
        entries.select("list_name", "pattern", "action", "effective_at", "expires_at")
        .withColumns(
            {
                **_parse_url("pattern"),
                "rank": array_position(actions, lower(trim("action"))),
            }
        )
        .filter("size(labels) > 0 AND rank > 0")
        .groupBy(
            "list_name",
            _url_key(col("labels"), col("segments")).alias("pattern"),
            coalesce(_encode_timestamp("effective_at"), lit(0)).alias("start"),
        )
        .agg(F.max(struct("rank", expiry.alias("expiry"))).alias("entry"))
        .select(
            "list_name",
            "pattern",
            "start",
            "entry.*",
            shiftright("start", _PERIOD_BITS).alias("period"),
        )
    )

    # A pattern's history can be huge. To limit skew, window over roughly hourly periods, then link the periods.
    pattern_keys = ["list_name", "pattern"]
    period_keys = ["list_name", "pattern", "period"]
    periods = events.groupBy(*period_keys).agg(F.min("start").alias("first"))
    next_start = lead("first").over(Window.partitionBy(*pattern_keys).orderBy("period"))
    events = events.withColumn(
        "next", lead("start").over(Window.partitionBy(*period_keys).orderBy("start"))
    )
    return (
        attach(
            events,
            periods.select(*period_keys, next_start.alias("next_period")),
            period_keys,
            match_nulls=True,
        )
        .withColumn("end", least("expiry", "next", "next_period"))
        .withColumn("action", element_at(actions, col("rank").cast("int")))
        .filter("action != 'remove' AND start < end")
        .select(
            *pattern_keys,
            "action",
            _decode_timestamp("start").alias("valid_from"),
            _decode_timestamp("end").alias("valid_to")
        )
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps, at the smallest bucket size above its length.

    This limits the range join to intervals near a capture's timestamp, regardless of the size of the pattern's history.
    """
    encoded = intervals.select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    ).withColumns(
        {
            "start": coalesce(_encode_timestamp("valid_from"), lit(0)),
            "end": coalesce(_encode_timestamp("valid_to"), lit(_MAX_ENCODED_TIME)),
        }
    )
    level = ceil(length(F.bin(col("end") - col("start"))) / _LEVEL_BITS) * _LEVEL_BITS
    buckets = expr("sequence(shiftright(start, level), shiftright(end - 1, level))")
    return (
        encoded.filter("start < end")
        .withColumn("level", level.cast("int"))
        .withColumn("cell", explode(buckets))
    )


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each capture (``page_id``, ``url``, ``fetched_at``) with a ``blocked`` flag and the matching list entry.

    Entries valid at fetch time are ranked by longest host, then longest path, then "block" before "allow",
    then list name. The entry columns are null if nothing matches.
    Captures with a null URL or timestamp never match and are not blocked. Duplicate rows are preserved and
    other columns are ignored. Empty lists block nothing, and empty ``captures`` returns no rows.
    """
    bucketed = work_table(
        _bucket_intervals(intervals).withColumns(_parse_url("pattern"))
    )
    max_labels, max_segments = bucketed.agg(
        F.max(size("labels")), F.max(size("segments"))
    ).first()
    rows = captures.select("page_id", "url", col("fetched_at").cast("timestamp"))

    # Cap labels and segments at the maximum in any pattern to limit the fan-out from very long URLs.
    host_depths = sequence(lit(1), least(size("labels"), lit(max_labels or 1)))
    path_depths = sequence(lit(0), least(size("segments"), lit(max_segments or 0)))
    pattern = _url_key(
        F.slice("labels", -col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    lookup_keys = (
        rows.select("url", "fetched_at")
        .withColumns({**_parse_url("url"), "time": _encode_timestamp("fetched_at")})
        .filter("size(labels) > 0 AND time IS NOT NULL")
        .withColumn("n_labels", explode(host_depths))
        .withColumn("n_segments", explode(path_depths))
        .withColumn("pattern", pattern)
        .drop("labels", "segments")
    )
    matched = join_lookup_table(
        lookup_keys,
        work_table(bucketed.select("pattern", "level").distinct()),
        ["pattern"],
        "inner",
    )
    matched = matched.withColumn("cell", expr("shiftright(time, level)"))
    candidates = join_lookup_table(
        matched,
        bucketed.drop("labels", "segments"),
        ["pattern", "level", "cell"],
        "inner",
    )

    entry_cols = ["list_name", "pattern", "action", "valid_from", "valid_to"]
    precedence = struct(
        -col("n_labels"), -col("n_segments"), col("action") != "block", *entry_cols
    )
    best_matches = candidates.filter("start <= time AND time < end").groupBy(
        "url", "fetched_at"
    )
    best_matches = best_matches.agg(F.min(precedence).alias("entry"))
    best_matches = work_table(
        best_matches.select(
            "url",
            "fetched_at",
            *(col("entry")[name].alias(name) for name in entry_cols)
        )
    )
    blocked = col("action").eqNullSafe("block").alias("blocked")
    return join_lookup_table(rows, best_matches, ["url", "fetched_at"]).select(
        *rows.columns, blocked, *entry_cols
    )
