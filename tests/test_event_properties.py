"""Profiles of JSON properties against Python's own parser. The texts are made up for these tests."""

import json
from collections import Counter

import pytest

from pulseboard.plans.properties import profile_properties

TEXTS = ['{}', ' {"a" : 1}\n', '{"a":1,"a":"x"}', '[1]', '"s"', 'null', '1', '{a:1}', "{'a':1}", '{"a":01}', '{"a":1} x',
         '{"a":NaN}', '{"a":1e400}', '{"a":123456789012345678901234567890123456789012345}', '{"a":1,}', '', '  ', None,
         '{"a\\u0062":null,"c":{"d":1},"e":[1],"f":true,"g":-0.0,"t":1.5e3}', '{"a":"\x01"}', '{"a":"\\x"}', '{"":1}',
         '{"a.b":1,"A":2,"a":[]}', '{"a":Infinity}', '{"a":1}{"b":2}', '\xa0{"a":1}', '1] , [2', '1}, {"":2', '1,2',
         '1,"w":2', '{"a":{}}, 3', '{"a":"]"}', ']', '}', '{"a":1}}', '{"a":false}', '{"a":.5}']
NAMES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def plain_profile(rows):
    def refuse(name):
        raise ValueError(name)
    found = Counter()
    for kind, text in rows:
        try:
            value = json.loads(text, parse_constant=refuse) if text is not None else None
        except ValueError:
            found[kind, None, "malformed"] += 1
            continue
        if text is None or not isinstance(value, dict):
            found[kind, None, "missing" if text is None else "no_object"] += 1
        else:
            found.update((kind, key, NAMES[type(v)]) for key, v in value.items())
    return found


@pytest.mark.parametrize("text", TEXTS)
def test_each_text_has_its_types(profiles, text):
    assert profiles.get(text, {}) == {k[1:]: n for k, n in plain_profile([(text, text)]).items()}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = spark.createDataFrame([(t, t) for t in TEXTS], "event_type string, props string")
    found = {}
    for r in profile_properties(rows).collect():
        found.setdefault(r["event_type"], {})[r["key"], r["value_type"]] = r["occurrences"]
    return found


def test_events_are_counted_per_type(spark):
    rows = [(["view", "click", None][i % 3], TEXTS[i % len(TEXTS)]) for i in range(300)]
    found = profile_properties(spark.createDataFrame(rows, "event_type string, props string")).collect()
    assert {tuple(r)[:3]: r["occurrences"] for r in found} == plain_profile(rows)
    assert profile_properties(spark.createDataFrame([], "event_type string, props string")).count() == 0
