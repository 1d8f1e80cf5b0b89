"""Property tests: encoding then parsing loses nothing, slices leave no gaps,
and validation accounts for every feature.  All inputs are generated."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremor.functions.features import encode_feature, flat_columns, parse_feature
from tremor.operators import feed
from tremor.schema import FLAT_COLUMNS, FLAT_TYPES, flat_schema

_SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

_values = {
    "double": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    "bigint": st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
    "string": st.one_of(st.none(), st.text(max_size=12)),
}
flat_rows = st.tuples(*[_values[FLAT_TYPES[c]] for c in FLAT_COLUMNS])


@_SETTINGS
@given(st.lists(flat_rows, min_size=1, max_size=30))
def test_encode_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame(rows, flat_schema())
    encoded = df.select(encode_feature().alias("value"))
    back = encoded.select(parse_feature(F.col("value")).alias("f")).select(*flat_columns(F.col("f")))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


@_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 1, 1)),
            st.integers(min_value=-40, max_value=400),
            st.one_of(st.none(), st.integers(min_value=1, max_value=45)),
            st.booleans(),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_slices_cover_each_range_without_gaps(spark, ranges):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(i, s, s + dt.timedelta(days=d), step, incl) for i, (s, d, step, incl) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "range_id bigint, range_start timestamp, range_end timestamp, step_days int, incl boolean")
    got = feed.time_slices(df, end_inclusive=F.col("incl")).collect()
    by_range = {}
    for r in got:
        by_range.setdefault(r["range_id"], []).append(r)
    for i, start, end, step, incl in rows:
        step_td = dt.timedelta(days=step or 30)
        expected = []
        k, cur = 0, start
        while (cur <= end) if incl else (cur < end):
            expected.append((k, cur, cur + step_td))
            k, cur = k + 1, cur + step_td
        have = sorted((r["slice_id"], r["slice_start"], r["slice_end"]) for r in by_range.get(i, []))
        assert have == expected


_feature_parts = st.fixed_dictionaries(
    {},
    optional={
        "properties": st.one_of(
            st.none(),
            st.integers(),
            st.fixed_dictionaries({}, optional={k: st.one_of(st.none(), st.integers(), st.text(max_size=3)) for k in ["time", "place", "mag"]}),
        ),
        "geometry": st.one_of(
            st.none(),
            st.fixed_dictionaries({}, optional={"coordinates": st.one_of(st.none(), st.text(max_size=2), st.lists(st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=1)), max_size=4))}),
        ),
        "id": st.one_of(st.none(), st.text(max_size=4), st.integers()),
    },
)


def _expected_reason(doc) -> str | None:
    props = doc.get("properties")
    props = props if isinstance(props, dict) else {}
    for code, key in [("missing_time", "time"), ("missing_place", "place"), ("missing_mag", "mag")]:
        if key not in props:
            return code
    geom = doc.get("geometry")
    coords = geom.get("coordinates") if isinstance(geom, dict) else None
    if not isinstance(coords, list) or len(coords) < 3:
        return "short_coordinates"
    if "id" not in doc:
        return "missing_id"
    return None


@_SETTINGS
@given(st.lists(st.lists(_feature_parts, max_size=6), min_size=1, max_size=6))
def test_validation_matches_brute_force_and_counts_add_up(spark, responses):
    rows = [(i, 200, json.dumps({"type": "FeatureCollection", "features": fs})) for i, fs in enumerate(responses)]
    df = spark.createDataFrame(rows, "request_id bigint, status_code int, body string")
    checked = feed.with_validation(feed.successful(feed.classify_responses(df)))
    got = {r["request_id"]: (r["reasons"], r["valid"], r["kept"]) for r in checked.select(
        "request_id", "reasons", feed.valid_count(F.col("reasons")).alias("valid"),
        F.size(feed.valid_prefix(F.col("features"), F.col("reasons"))).alias("kept"),
    ).collect()}
    for i, fs in enumerate(responses):
        reasons = [_expected_reason(f) for f in fs]
        assert got[i][0] == reasons
        assert got[i][1] + sum(r is not None for r in reasons) == len(fs)
        first_bad = next((k for k, r in enumerate(reasons) if r is not None), len(fs))
        assert got[i][2] == first_bad
