"""What counts as one JSON value, in sign-ups, change messages and people lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.cdc.envelopes import decode_envelopes, quarantine
from ledgerline.functions.json import decode_json_messages, explode_json_objects, one_value, parse_value

# Made-up texts that try to close the object which the parser wraps around them, and other near misses.
NOT_ONE_VALUE = [
    '{"mobile":"1"},"x":2', '{"mobile":"1"},"_end":1} junk', '[{"mobile":"1"}],"x":2', '{"mobile":"1"}],[{"a":1}', '{"mobile":"1"} {"a":1}',
    '{"mobile":"1"}x', '{"mobile":"1"', '{"mobile":"1",}', "{'mobile':'1'}", '{"mobile":NaN}', "", " ",
]


@pytest.fixture(scope="module")
def records(spark):
    def make(texts):
        rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset long, value binary")
        return rows.select("offset", "value", F.lit(0).alias("partition"), F.timestamp_seconds(F.lit(0)).alias("timestamp"))
    return make


def test_text_that_is_not_one_value_is_corrupt(records):
    rows = records(NOT_ONE_VALUE)
    assert [r.corrupt for r in decode_json_messages(rows, "mobile string").orderBy("offset").collect()] == NOT_ONE_VALUE
    assert explode_json_objects(rows, ["mobile"]).count() == 0
    assert {r.reason for r in quarantine(rows).collect()} == {"invalid_json"} and quarantine(rows).count() == len(NOT_ONE_VALUE)
    assert rows.where(one_value(parse_value(F.col("value").cast("string"))).isNotNull()).count() == 0


def test_values_of_another_type_are_null_fields(records):
    rows = records(['{"id":3,"type":"INSERT","data":"x"}', ' {"id":"4","type":"INSERT","data":[{"id":"7"}]} '])
    assert [(r.id, r.type, r.data) for r in decode_envelopes(rows).orderBy("offset").collect()] == [(3, "INSERT", None), (4, "INSERT", [{"id": "7"}])]
    assert quarantine(rows).count() == 0
