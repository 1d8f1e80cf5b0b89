"""Parsing rules of the flat row and the malformed flag, on hand-made messages.

Every feature below is made up for the test; each changes one thing about a
valid feature.
"""

from __future__ import annotations

import json

import pytest

from tremor.operators.messages import flatten_messages
from tremor.schema import FLAT_COLUMNS


def feature(**changes):
    props = {
        "mag": 4.5, "place": "10 km N of Somewhere", "time": 1672531200123, "updated": 1672531300000,
        "tz": None, "url": "u", "detail": "d", "felt": None, "cdi": None, "mmi": None, "alert": None,
        "status": "reviewed", "tsunami": 0, "sig": 300, "net": "xx", "code": "1", "ids": ",xx1,",
        "sources": ",xx,", "types": ",origin,", "nst": 10, "dmin": 0.5, "rms": 0.1, "gap": 90.0,
        "magType": "ml", "type": "earthquake", "title": "M 4.5",
    }
    doc = {"type": "Feature", "properties": props,
           "geometry": {"type": "Point", "coordinates": [10.0, 20.0, 5.0]}, "id": "xx1"}
    for k, v in changes.items():
        if k.startswith("p_"):
            if v is KeyError:
                props.pop(k[2:])
            else:
                props[k[2:]] = v
        elif v is KeyError:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


CASES = [
    ("valid", feature(), {"magnitude": 4.5, "tsunami": 0, "depth": 5.0, "id": "xx1"}, False),
    ("integer mag", feature(p_mag=5), {"magnitude": 5.0}, False),
    ("null mag", feature(p_mag=None), {"magnitude": None}, False),
    ("absent mag", feature(p_mag=KeyError), {"magnitude": None}, False),
    ("text mag", feature(p_mag="big"), {"magnitude": None, "place": "10 km N of Somewhere"}, True),
    ("numeric text mag", feature(p_mag="4.5"), {"magnitude": None}, True),
    ("NaN text mag", feature(p_mag="NaN"), {"magnitude": None}, True),
    ("number tz", feature(p_tz=-480), {"tz": "-480"}, False),
    ("float tsunami", feature(p_tsunami=1.0), {"tsunami": None}, True),
    ("boolean tsunami", feature(p_tsunami=True), {"tsunami": None}, True),
    ("text tsunami", feature(p_tsunami="1"), {"tsunami": None}, True),
    ("two coordinates", feature(geometry={"type": "Point", "coordinates": [1.0, 2.0]}),
     {"longitude": 1.0, "latitude": 2.0, "depth": None}, False),
    ("text coordinate", feature(geometry={"type": "Point", "coordinates": [1.0, "x", 3.0]}),
     {"longitude": None, "latitude": None, "depth": None}, True),
    ("null geometry", feature(geometry=None), {"longitude": None, "latitude": None}, False),
    ("null coordinate", feature(geometry={"type": "Point", "coordinates": [1.0, None, 3.0]}),
     {"longitude": 1.0, "latitude": None, "depth": 3.0}, False),
    ("number id", feature(id=7), {"id": "7"}, False),
    ("absent id", feature(id=KeyError), {"id": None}, False),
    ("extra key", feature(extra={"a": 1}), {"magnitude": 4.5}, False),
    ("padded place", feature(p_place="  Ñolavé  "), {"place": "  Ñolavé  "}, False),
]

RAW_CASES = [
    ("not json", "not json"),
    ("truncated", feature()[:40]),
    ("array", "[" + feature() + "]"),
    ("trailing text", feature() + " junk"),
    ("two objects", feature() + feature()),
    ("two objects, comma", feature() + "," + feature()),
    ("more members", feature() + ',"w":1'),
    ("closing brackets", feature() + "]} junk"),
    ("single quotes", "{'id': 'x'}"),
    ("bare NaN", '{"properties": {"mag": NaN}}'),
    ("json null", "null"),
    ("invalid utf-8", b'{"id": "\xff\xfe"}'),
    ("empty", ""),
    ("null", None),
]


def _messages(spark, values):
    rows = [("earthquake-data", 0, i, v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


@pytest.fixture(scope="module")
def parsed(spark):
    values = [c[1] for c in CASES] + [c[1] for c in RAW_CASES]
    rows = flatten_messages(_messages(spark, values), with_malformed=True).orderBy("offset").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_field_rules(parsed, i):
    _, _, expected, malformed = CASES[i]
    row = parsed[i]
    for col, want in expected.items():
        assert row[col] == want, col
    assert row["malformed"] is malformed


@pytest.mark.parametrize("j", range(len(RAW_CASES)), ids=[c[0] for c in RAW_CASES])
def test_bad_values_give_all_null_rows(parsed, j):
    row = parsed[len(CASES) + j]
    assert all(row[c] is None for c in FLAT_COLUMNS)
    assert row["malformed"] is True


def test_narrow_parse_matches_full_parse(spark):
    values = [c[1] for c in CASES] + [c[1] for c in RAW_CASES]
    msgs = _messages(spark, values)
    full = flatten_messages(msgs).select("offset", "magnitude", "tsunami", "depth").orderBy("offset").collect()
    narrow = flatten_messages(msgs, ["magnitude", "tsunami", "depth"]).orderBy("offset").collect()
    assert [tuple(r) for r in full] == [(r["offset"], r["magnitude"], r["tsunami"], r["depth"]) for r in narrow]
