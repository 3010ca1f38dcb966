"""Jobs give the same rows whether a table is one file or a folder of several."""

from __future__ import annotations

import os

import pytest
from helpers import as_bag

from ledgerline.functions.json import decode_json_messages
from ledgerline.plans import binlog, scores, signups

JOBS = [
    signups.signups_per_minute_by_source, signups.signups_sliding_hourly_by_source, signups.signups_per_five_minutes,
    signups.signup_count_messages, signups.signup_counts_to_database, binlog.binlog_signups_per_minute,
    binlog.member_latest_state, binlog.member_profile_counts, scores.score_total_observed,
]


@pytest.fixture(scope="module")
def several(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("several"))
    for name in ("signup_topic", "binlog_topic", "member", "score_lines"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_file_or_several(spark, sf001, several, job):
    one, many = job(spark, sf001), job(spark, several)
    assert one.count() and as_bag(one.collect()) == as_bag(many.collect())


@pytest.mark.parametrize("text, good", [
    ('{"a":"1"}', True), (' {"a":1, "b":[2]} ', True), ('{"a":"1"}{"a":"2"}', False), ('{"a":"1"} junk}', False),
    ('{"a":"1"} trailing', False), ("[1]", False), ("", False), ("{'a': None}", False),
])
def test_only_one_whole_object_counts(spark, text, good):
    # Made-up message values, most of them deliberately malformed.
    records = spark.createDataFrame([(0, 0, text.encode())], "partition int, offset long, value binary")
    row = decode_json_messages(records, "a string").first()
    assert (row.a, row.corrupt) == (("1", None) if good else (None, text))
