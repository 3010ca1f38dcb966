"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from ledgerline.operators.signups import countable_signups
from ledgerline.plans import binlog, digits, members, meters, people, scores, signups, text
from ledgerline.sources.topics import read_topic_table, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(scores.top3_score_rows(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    assert "EqualTo(p_day_id,20260310)" in _plan(members.day_extract_field_counts(spark, sf001))
    assert "EqualTo(fmt,csv)" in _plan(people.people_csv_scan(spark, sf001))
    assert "GreaterThanOrEqual(created_time" in _plan(members.member_extract_since(spark, sf001))
    assert "EqualTo(split,test)" in _plan(digits.digit_first_n(spark, sf001))


def test_counts_combine_before_the_shuffle(spark, sf001):
    plan = _plan(scores.word_count(spark, sf001))
    assert "partial_count" in plan


def test_payloads_are_parsed_once(spark, sf001):
    assert _plan(binlog.binlog_envelopes(spark, sf001)).count("from_json(") == 1
    records = read_topic_table(spark, table_path(sf001, "signup_topic"))
    assert _plan(countable_signups(records)).count("from_json(") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(members.member_count_by_source(spark, sf001))
    assert "ReadSchema: struct<app_source:string>" in plan


@pytest.mark.parametrize("job", [scores.word_count, scores.top3_score_lists, people.people_json_scan,
                                 members.member_publish_json, binlog.binlog_typed_rows, meters.meter_smoothed_power,
                                 text.text_tokens, signups.signup_records_parsed])
def test_no_row_at_a_time_python(spark, sf001, job):
    assert "BatchEvalPython" not in _plan(job(spark, sf001))
