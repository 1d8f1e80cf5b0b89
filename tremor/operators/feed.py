"""Fetch-log operators: request slices, response classification, feature
validation and the record-by-record path's cut at the first invalid feature.

Validation works on each response's `features` array in place, with Spark's
higher-order functions (`transform`, `filter`, `slice`), so counting,
validating and cutting a slice never shuffle: a response is one row and
stays in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.documents import is_json, parse_object
from tremor.schema import CORRUPT_COLUMN, REQUIRED_KEY_CHECKS

DEFAULT_STEP_DAYS = 30
_DAY_MICROS = 86_400_000_000

REASON_NO_RESPONSE = "no_response"
REASON_HTTP_STATUS = "http_status"
REASON_NOT_JSON = "not_json"
REASON_NO_FEATURES = "no_features"
VALID = "valid"

# Features are read either as VARIANTs (parsed once and checked by path, for
# jobs that validate them) or as JSON text (for jobs that only flatten or
# export them, which would otherwise turn each VARIANT back into text).
_RESPONSE_SCHEMAS = {
    "variant": T.StructType([T.StructField("features", T.ArrayType(T.VariantType()))]),
    "text": T.StructType([T.StructField("features", T.ArrayType(T.StringType()))]),
}


# --- time slices -----------------------------------------------------------

def time_slices(
    ranges: DataFrame,
    start: str = "range_start",
    end: str = "range_end",
    step_days: str | None = "step_days",
    end_inclusive: Column | bool = True,
    keep: list[str] = ("range_id",),
    clip: bool = False,
) -> DataFrame:
    """Cut each range into back-to-back slices of a fixed number of days.

    Slice k starts at start + k steps and ends one step later; the last end
    is not clipped unless `clip`, which ends it at the range end instead.
    Slices continue while slice_start <= end when `end_inclusive` (a column
    or a constant), else while slice_start < end.  A range that ends before
    it starts has none.  Rows in, arrays out, exploded in place: no shuffle.
    """
    step_days_col = F.coalesce(F.col(step_days), F.lit(DEFAULT_STEP_DAYS)) if step_days else F.lit(DEFAULT_STEP_DAYS)
    step = step_days_col.cast("bigint") * F.lit(_DAY_MICROS)
    span = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    inclusive = end_inclusive if isinstance(end_inclusive, Column) else F.lit(bool(end_inclusive))
    count_inclusive = F.when(span >= 0, F.floor(span / step) + 1).otherwise(F.lit(0))
    count_exclusive = F.when(span > 0, F.ceil(span / step)).otherwise(F.lit(0))
    count = F.when(inclusive, count_inclusive).otherwise(count_exclusive).cast("int")
    ks = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    sliced = ranges.select(
        *keep, F.col(start).alias("_start"), F.col(end).alias("_end"), step.alias("_step"), F.explode(ks).alias("slice_id")
    )
    begin = F.unix_micros(F.col("_start")) + F.col("slice_id").cast("bigint") * F.col("_step")
    finish = F.timestamp_micros(begin + F.col("_step"))
    if clip:
        finish = F.least(finish, F.col("_end"))
    return sliced.select(
        *keep,
        "slice_id",
        F.timestamp_micros(begin).alias("slice_start"),
        finish.alias("slice_end"),
    )


def request_time_text(ts: Column, date_only: bool = False) -> Column:
    """UTC yyyy-MM-ddTHH:mm:ss, with .ffffff only when the microseconds are not
    zero; or just yyyy-MM-dd with `date_only`, as the record-by-record path
    requests.  Needs the session time zone set to UTC."""
    if date_only:
        return F.date_format(ts, "yyyy-MM-dd")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def slice_requests(
    slices: DataFrame, keep: list[str] = ("range_id", "slice_id"), date_only: bool = False
) -> DataFrame:
    """Query parameters of the feed request for each slice."""
    return slices.select(
        *keep,
        F.lit("geojson").alias("format"),
        request_time_text(F.col("slice_start"), date_only).alias("starttime"),
        request_time_text(F.col("slice_end"), date_only).alias("endtime"),
    )


# --- responses ---------------------------------------------------------------

def classify_responses(responses: DataFrame, features_as: str = "variant") -> DataFrame:
    """Add `features` (the FeatureCollection's array, each element a VARIANT,
    or JSON text with `features_as="text"`) and `reason`: null for a
    successful response, else the first of no_response, http_status,
    not_json, no_features that applies.  Run `session.prepare_session` first
    so a feature with a repeated key keeps its last value rather than
    failing its response."""
    body = F.col("body")
    parsed = parse_object(body, _RESPONSE_SCHEMAS[features_as])
    staged = responses.withColumn("_parsed", parsed)
    p = F.col("_parsed")
    # A document the reader flagged is either not JSON at all, or JSON of the
    # wrong shape; only flagged rows pay for the second, validating parse.
    not_json = body.isNull() | (p.getField(CORRUPT_COLUMN).isNotNull() & ~is_json(body))
    # Whether there are features comes first, so that telling good responses from
    # failed ones reads each body once.
    reason = (
        F.when(F.col("status_code").isNull(), F.lit(REASON_NO_RESPONSE))
        .when(F.col("status_code") != 200, F.lit(REASON_HTTP_STATUS))
        .when(p.getField("features").isNull(), F.when(not_json, F.lit(REASON_NOT_JSON)).otherwise(F.lit(REASON_NO_FEATURES)))
    )
    features = p.getField("features")
    if features_as == "text":
        features = _element_texts(features, body)
    return staged.withColumn("reason", reason).withColumn(
        "features", F.when(F.col("reason").isNull(), features)
    ).drop("_parsed")


def _element_texts(texts: Column, body: Column) -> Column:
    """The JSON text of every element.  The reader gives objects as written but
    strips strings of their quotes and nulls of their text, so a response that
    holds an element other than an object is read again for those."""
    values = parse_object(body, _RESPONSE_SCHEMAS["variant"]).getField("features")
    is_object = lambda text: F.coalesce(text.startswith("{"), F.lit(False))
    exact = F.zip_with(
        texts, values, lambda text, value: F.when(is_object(text), text).otherwise(F.coalesce(F.to_json(value), F.lit("null")))
    )
    return F.when(F.exists(texts, lambda text: ~is_object(text)), exact).otherwise(texts)


def failed_requests(classified: DataFrame) -> DataFrame:
    """The side table of failed requests, with the reason for each."""
    return classified.where(F.col("reason").isNotNull()).select(
        "request_id", "run_id", "slice_id", "attempt", "status_code", "error", "reason"
    )


def successful(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def union_loads(*loads: DataFrame) -> DataFrame:
    """Combine features or responses from separate loads by column name,
    keeping every repeat (a union all; nothing is shuffled)."""
    combined = loads[0]
    for other in loads[1:]:
        combined = combined.unionByName(other)
    return combined


def feature_text(doc: Column) -> Column:
    """A feature's JSON text; equal as a JSON value to the fetched element."""
    return F.to_json(doc)


def explode_feature_docs(ok: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each successful response's features, in order,
    as a VARIANT `doc`.

    Spark filters on an exploded column before it explodes it, and would read the
    bodies again for that; it does not filter on an expression."""
    return ok.select(*keep, F.posexplode(F.coalesce("features", F.array())).alias("pos", "doc"))


def explode_features(ok: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each successful response's features, in order,
    as JSON text."""
    docs = explode_feature_docs(ok, keep)
    if isinstance(ok.schema["features"].dataType.elementType, T.StringType):
        return docs.withColumnRenamed("doc", "feature")
    return docs.select(*keep, "pos", feature_text(F.col("doc")).alias("feature"))


# --- validation --------------------------------------------------------------

def _path_present(doc: Column, path: str) -> Column:
    # A JSON null is a value (variant null) and counts as present; only a
    # missing key, or a parent that is not an object, gives SQL NULL.
    return F.variant_get(doc, f"$.{path}", "variant").isNotNull()


def reject_reason(doc: Column) -> Column:
    """Code of the first failed required-key check of a feature (a VARIANT),
    or null when it passes all of them.  Keys are case-sensitive; null
    values pass; a coordinates array needs at least three elements."""
    out = None
    for code, path in REQUIRED_KEY_CHECKS:
        if path == "geometry.coordinates":
            arr = F.try_variant_get(doc, "$.geometry.coordinates", "array<variant>")
            failed = F.coalesce(F.size(arr) < 3, F.lit(True))
        else:
            failed = ~_path_present(doc, path)
        out = F.when(failed, F.lit(code)) if out is None else out.when(failed, F.lit(code))
    return out


def feature_id_text(feature: Column) -> Column:
    """The id of a feature (JSON text) as text: a string as is, a number as it
    is written, else null."""
    idv = F.variant_get(F.try_parse_json(feature), "$.id", "variant")
    kind = F.schema_of_variant(idv)
    textual = ~(kind.isin("BOOLEAN", "VOID") | kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    fraction = kind.rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return F.when(fraction, F.get_json_object(feature, "$.id")).when(
        textual, F.try_variant_get(F.try_parse_json(feature), "$.id", "string")
    )


def with_validation(ok: DataFrame) -> DataFrame:
    """Add `reasons`, the reject reason of every element of `features`."""
    if isinstance(ok.schema["features"].dataType.elementType, T.StringType):
        return ok.withColumn("reasons", F.transform("features", lambda text: reject_reason(F.try_parse_json(text))))
    return ok.withColumn("reasons", F.transform("features", reject_reason))


def valid_prefix(features: Column, reasons: Column) -> Column:
    """The elements before the first invalid one, or all when none is invalid."""
    first_bad = F.array_position(F.transform(reasons, lambda r: r.isNotNull()), True)
    return F.when(first_bad == 0, features).otherwise(F.slice(features, 1, first_bad - 1))


def valid_count(reasons: Column) -> Column:
    return F.size(F.filter(reasons, lambda r: r.isNull())).cast("bigint")
