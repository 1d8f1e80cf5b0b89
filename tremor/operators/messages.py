"""Topic messages to flat event rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.features import (
    coordinates,
    flat_columns,
    malformed_flag,
    message_text,
    parse_feature,
)
from tremor.schema import COORDINATE_COLUMNS, FLAT_COLUMNS, MESSAGE_KEY_COLUMNS

_FEATURE = "_feature"
_COORDS = "_coords"


def flatten_messages(
    messages: DataFrame,
    columns: list[str] | None = None,
    keep: list[str] | tuple[str, ...] = tuple(MESSAGE_KEY_COLUMNS),
    with_malformed: bool = False,
) -> DataFrame:
    """Parse each message value with the fixed feature schema and flatten it.

    Output: the `keep` envelope columns, then the flat `columns` (all 30 by
    default), then `malformed` when asked for.  Only the fields that `columns`
    need are parsed, unless the malformed flag needs the full schema.  One
    row out per row in; nothing is filtered, so this works on streams too.

    The flattened rows are counted with an observation.  Besides the count,
    it keeps the parse exactly once per row: Catalyst does not push filters
    through an observation, so a later filter on a flat column (id is not
    null, located rows, ...) reads the parsed value instead of parsing the
    message again inside the filter.
    """
    cols = list(columns or FLAT_COLUMNS)
    keep = list(keep)
    text = message_text(F.col("value"))
    parsed = parse_feature(text, None if with_malformed else cols)
    staged_cols = list(keep)
    if with_malformed and "value" not in keep:
        staged_cols.append("value")
    staged = messages.select(*staged_cols, parsed.alias(_FEATURE))
    coords = None
    if any(c in cols for c in COORDINATE_COLUMNS):
        # Checked once per row, then read three times.
        staged = staged.withColumn(_COORDS, coordinates(F.col(_FEATURE)))
        coords = F.col(_COORDS)
    out = [F.col(k) for k in keep] + flat_columns(F.col(_FEATURE), cols, coords)
    if with_malformed:
        out.append(malformed_flag(F.col("value"), F.col(_FEATURE)).alias("malformed"))
    return staged.select(*out).observe(f"flat_rows_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))


def distinct_messages(rows: DataFrame) -> DataFrame:
    """Drop exported copies of a message.

    The export is at-least-once and rows equal in (topic, partition, offset)
    are byte-identical copies, so any projection that carries those three
    columns has identical copies too and a plain `distinct` removes them.  It
    plans as a hash aggregate with map-side partial aggregation, shuffling
    rows by a hash of all their columns.  The partial aggregation collapses
    copies on every task before the shuffle, so a message copied a billion
    times still ships one row per task.

    Messages without an offset, as in a topic published to files, may be equal
    and yet distinct, so each of them stays.
    """
    missing = [c for c in MESSAGE_KEY_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"distinct_messages needs the message key columns, missing {missing}")
    own = F.when(F.col("offset").isNull(), F.monotonically_increasing_id())
    return rows.withColumn("_unplaced", own).distinct().drop("_unplaced")


def flagged(rows: DataFrame) -> DataFrame:
    """Rows whose flat tsunami flag is exactly 1; null and mistyped flags are not flagged."""
    return rows.where(F.col("tsunami") == 1)
