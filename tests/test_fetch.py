"""Fetching slices through an injected fetcher; no server is involved."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from tremor.operators import feed


class StubFeed:
    """Made-up service: answers by the slice start date."""

    def __call__(self, request, attempt):
        day = request["starttime"][:10]
        if day == "2023-01-31":
            return 503, "busy", None
        if day == "2023-03-02":
            return None, None, "ConnectionError: refused"
        features = [{"type": "Feature", "properties": {"time": 1, "place": "p", "mag": 1.0, "tsunami": 1},
                     "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}, "id": day}]
        return 200, json.dumps({"type": "FeatureCollection", "features": features}), None


def test_repeated_keys_keep_the_last_value_and_the_response(spark):
    from tremor.session import prepare_session

    prepare_session(spark)
    # Made-up response: one feature repeats its "id" key.
    body = (
        '{"features": [{"properties": {"time": 1, "place": "p", "mag": 1.0}, '
        '"geometry": {"coordinates": [1, 2, 3]}, "id": "first", "id": "last"}]}'
    )
    df = spark.createDataFrame([(1, 200, body)], "request_id bigint, status_code int, body string")
    classified = feed.classify_responses(df)
    assert classified.first()["reason"] is None
    docs = feed.explode_features(feed.successful(feed.classify_responses(df, "text")), ["request_id"])
    doc = F.try_parse_json("feature")
    row = docs.select(feed.feature_id_text(F.col("feature")).alias("id"), feed.reject_reason(doc).alias("r")).first()
    assert (row["id"], row["r"]) == ("last", None)


def test_elements_keep_their_json_text(spark):
    from tremor.session import prepare_session

    prepare_session(spark)
    # Made-up response: elements of every JSON kind, numbers written with a fraction.
    elements = ['{"id": 7.0, "properties": {"tsunami": 1.0}}', '"abc"', "null", "5", '{"id": 7}']
    body = '{"features": [' + ", ".join(elements) + "]}"
    df = spark.createDataFrame([(1, 200, body)], "request_id bigint, status_code int, body string")
    rows = feed.explode_features(feed.successful(feed.classify_responses(df, "text")), ["request_id"]).orderBy("pos")
    found = rows.select("feature", feed.feature_id_text(F.col("feature")).alias("id")).collect()
    assert [json.loads(r["feature"]) for r in found] == [json.loads(e) for e in elements]
    assert [r["id"] for r in found] == ["7.0", None, None, None, "7"]


def test_published_repeats_and_extreme_values_survive(spark):
    from tremor.functions.features import epoch_millis_to_timestamp, utc_date_of_millis
    from tremor.operators.messages import distinct_messages
    from tremor.operators.reports import density_grid

    rows = [("t", None, None, "a"), ("t", None, None, "a"), ("t", 0, 5, "b"), ("t", 0, 5, "b")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, id string")
    assert sorted(r["id"] for r in distinct_messages(df).collect()) == ["a", "a", "b"]
    times = spark.createDataFrame([(10**16,), (2**63 - 1,), (0,)], "time bigint")
    found = times.select(epoch_millis_to_timestamp(F.col("time")).alias("t"), utc_date_of_millis(F.col("time")).alias("d"))
    assert [r["t"] is None and r["d"] is None for r in found.collect()] == [True, True, False]
    flat = spark.createDataFrame([(1e12, 1.0, 2.0, 0)], "longitude double, latitude double, magnitude double, tsunami bigint")
    assert density_grid(flat).select("events").first()[0] == 1


def test_only_whole_json_bodies_are_good(spark):
    good = '{"features": []}'
    # Made-up bodies and what is wrong with each.
    bodies = [(good, None), (good + " tail", "not_json"), (good + good, "not_json"), (good + ',"w":1', "not_json"),
              ("{'features': []}", "not_json"), ("", "not_json"), (None, "not_json"), (good[:-1], "not_json"),
              ("[1]", "no_features"), ("null", "no_features"), ('{"features": null}', "no_features"),
              ('{"features": "x"}', "no_features"), ('"text"', "no_features")]
    df = spark.createDataFrame([(i, 200, b) for i, (b, _) in enumerate(bodies)], "request_id int, status_code int, body string")
    for form in ("variant", "text"):
        rows = feed.classify_responses(df, form).orderBy("request_id").collect()
        assert [r["reason"] for r in rows] == [reason for _, reason in bodies]
