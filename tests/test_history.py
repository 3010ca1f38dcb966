"""Row versions and loaded counts, against plain Python; stream jobs over log files."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from helpers import as_bag

from ledgerline.cdc.history import busy_in_parts, lost_changes, row_versions
from ledgerline.plans import binlog, signups


@pytest.fixture()
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_versions_of_a_busy_row(spark, many_partitions):
    """Key 1 has most changes and lies in several partitions."""
    draw = random.Random(4)
    snapshot = [(k, f"s{k}") for k in range(6)]
    changes = [(draw.choice([1, 1, 1, 1, 2, 3, 9]), f"c{i}", draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
                draw.randrange(1, 90) * 1000, i) for i in range(300)]
    left_out = [(None, "no key", "UPDATE", 1000, 900), (1, "no time", "UPDATE", None, 901)]
    expected = []
    for key in {k for k, *_ in snapshot + changes}:
        rows = [(v, "SNAPSHOT", None) for k, v in snapshot if k == key]
        rows += [(v, kind, es) for k, v, kind, es, _ in sorted(changes, key=lambda c: c[3:]) if k == key]
        version = 0
        for i, (value, kind, es) in enumerate(rows):
            if kind != "DELETE":
                version += 1
                until = rows[i + 1][2] if i + 1 < len(rows) else None
                expected.append((key, version, es, until, value))
    got = row_versions(spark.createDataFrame(snapshot, "id long, v string"),
                       spark.createDataFrame(changes + left_out, "id long, v string, type string, es long, pos long"),
                       "id", ["es", "pos"])
    rows = got.selectExpr("id", "version", "unix_millis(valid_from)", "unix_millis(valid_to)", "v").collect()
    assert as_bag(rows) == as_bag(expected)


def test_only_busy_rows_are_split(spark, many_partitions):
    """Of 4,000 changes, key 0 has a quarter; no other key has more than a few."""
    rows = spark.range(4000).selectExpr("if(id % 4 = 0, 0, id) AS id", "id AS es")
    parts = busy_in_parts(rows, "id", ["es"])
    assert parts.count() == 4000
    split = parts.where("_part IS NOT NULL").select("id", "_part").distinct().collect()
    assert {r.id for r in split} == {0} and len(split) > 1


def test_versions_of_null_and_repeated_keys(spark, many_partitions):
    snapshot = [(None, "n"), (None, "n"), (1, "a"), (1, "a"), (2, "b"), (3, "c")]
    changes = [(1, "d", "UPDATE", 5000), (2, None, "DELETE", 6000), (None, "e", "UPDATE", 7000)]
    changes += [(9, "f", "UPDATE", i * 1000) for i in range(1, 31)]
    got = row_versions(spark.createDataFrame(snapshot, "id long, v string"),
                       spark.createDataFrame(changes, "id long, v string, type string, es long"), "id", ["es"])
    expected = [(None, 1, None, None, "n"), (None, 2, None, None, "n"), (1, 1, None, 5000, "a"), (1, 2, None, 5000, "a"),
                (1, 3, 5000, None, "d"), (2, 1, None, 6000, "b"), (3, 1, None, None, "c")]
    expected += [(9, i, i * 1000, (i + 1) * 1000 if i < 30 else None, "f") for i in range(1, 31)]
    assert as_bag(got.selectExpr("id", "version", "unix_millis(valid_from)", "unix_millis(valid_to)", "v").collect()) == as_bag(expected)


def counted(rows, computed):
    """``rows``; each time one is computed, ``computed`` goes up by one."""
    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def counted_changes(spark, computed):
    """2,000 updates of 300 keys."""
    return counted(spark.range(2000).selectExpr("id % 300 AS id", "'a' AS v", "'UPDATE' AS type", "id * 1000 AS es"), computed)


def test_versions_compute_changes_once(spark, many_partitions):
    """Decoding changes costs far more than numbering them."""
    computed = spark.sparkContext.accumulator(0)
    snapshot = spark.createDataFrame([(1, "a")], "id long, v string")
    assert row_versions(snapshot, counted_changes(spark, computed), "id", ["es"]).count() == 2001
    assert computed.value == 2000


def test_lost_changes_of_a_busy_row(spark, many_partitions):
    """Made-up changes of which key 1 has most, so that it lies in several partitions; earlier values are often wrong."""
    draw = random.Random(7)
    snapshot = [(k, draw.choice("ab"), draw.choice([None, 1, 2])) for k in range(6)]
    changes = []
    for i in range(400):
        old = draw.choice([None, {}, {"v": draw.choice(["a", "b", "A", None])}, {"n": draw.choice([None, "1", "2", "x"]), "v": "a", "other": "1"}])
        kind = draw.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
        number = {"1": 1, "2": 2}.get((old or {}).get("n"))
        changes.append((draw.choice([1, 1, 1, 1, 2, 3, 9]), draw.choice("ab"), draw.choice([None, 1, 2]), kind, draw.randrange(1, 90) * 1000, i,
                        old if kind == "UPDATE" else None, (None, (old or {}).get("v"), number)))
    expected = []
    for key in {k for k, *_ in snapshot + changes}:
        before = next(((v, n) for k, v, n in snapshot if k == key), None)
        version = int(before is not None)
        for _, v, n, kind, es, _, old, _ in sorted((c for c in changes if c[0] == key), key=lambda c: c[4:6]):
            version += kind != "DELETE"
            if kind == "UPDATE" and before is None:
                expected.append((key, version, es, None, None))
            elif kind == "UPDATE" and old:
                typed = {"v": old["v"]} if "n" not in old else {"v": old["v"], "n": {"1": 1, "2": 2}.get(old["n"])}
                expected += [(key, version, es, c, old[c]) for c, x in typed.items() if x != before["vn".index(c)]]
            before = None if kind == "DELETE" else (v, n)
    got = lost_changes(
        spark.createDataFrame(snapshot, "id long, v string, n int"),
        spark.createDataFrame(changes, "id long, v string, n int, type string, es long, pos long, old map<string,string>, earlier struct<id: long, v: string, n: int>"),
        "id", ["es", "pos"])
    assert len(expected) > 50
    assert as_bag(got.selectExpr("id", "version", "unix_millis(committed_at)", "column", "before").collect()) == as_bag(expected)


def test_lost_changes_compute_changes_once(spark, many_partitions):
    computed = spark.sparkContext.accumulator(0)
    snapshot = spark.createDataFrame([(1, "a")], "id long, v string")
    changes = counted_changes(spark, computed).selectExpr("*", "map('v', 'b') AS old", "named_struct('id', id, 'v', 'b') AS earlier")
    # Key 1 has a row before its first update, the other 299 keys don't.
    assert lost_changes(snapshot, changes, "id", ["es"]).groupBy("column").count().orderBy("column").collect() == [(None, 299), ("v", 1701)]
    assert computed.value == 2000


def test_lost_changes_of_null_and_repeated_keys(spark, many_partitions):
    """Key 9 has most changes, made up so that each one's earlier value is wrong."""
    snapshot = [(None, "n"), (None, "n"), (1, "a"), (1, "a"), (2, "b")]
    changes = [(1, "d", 5000), (None, "e", 7000), (3, "f", 8000)] + [(9, "g", i * 1000) for i in range(1, 31)]
    got = lost_changes(
        spark.createDataFrame(snapshot, "id long, v string"),
        spark.createDataFrame(changes, "id long, v string, es long").selectExpr(
            "*", "'UPDATE' AS type", "map('v', 'x') AS old", "named_struct('id', id, 'v', 'x') AS earlier"), "id", ["es"])
    expected = [(1, 3, 5000, "v", "x"), (3, 1, 8000, None, None), (9, 1, 1000, None, None)]
    expected += [(9, i, i * 1000, "v", "x") for i in range(2, 31)]
    assert as_bag(got.selectExpr("id", "version", "unix_millis(committed_at)", "column", "before").collect()) == as_bag(expected)


def test_lost_changes_are_versions(spark, sf001):
    lost, history = binlog.member_lost_changes(spark, sf001), binlog.member_change_history(spark, sf001)
    found = lost.select("id", "version", "committed_at").distinct()
    assert 0 < found.count() == found.join(history.withColumnRenamed("valid_from", "committed_at"), ["id", "version", "committed_at"]).count()


def test_open_versions_are_the_latest_state(spark, sf001):
    history = binlog.member_change_history(spark, sf001)
    state = binlog.member_latest_state(spark, sf001)
    assert as_bag(history.where("valid_to IS NULL").select(*state.columns).collect()) == as_bag(state.collect())


def test_loaded_counts_equal_the_counts(spark, sf001):
    loaded = signups.signup_count_messages_load(spark, sf001)
    counts = signups.signups_per_minute_by_source(spark, sf001)
    assert as_bag(loaded.select(*counts.columns).collect()) == as_bag(counts.collect())


def test_greatest_count_stands(spark, scratch):
    # Made-up messages: out of order, repeated, with commas in a source and without a source.
    start, end = "2026-03-01 08:00:00", "2026-03-01 08:01:00"
    sent = [("a,b", 3), ("a,b", 5), ("a,b", 4), ("null", 2), ("", 1), ("null", 2)]
    for i, (source, count) in enumerate(sent):
        spark.createDataFrame([(start, f"{end},{source},{count}")], "key string, value string").write.parquet(f"{scratch}/topic/{i}")
    topic = spark.readStream.schema("key string, value string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic/*")
    for _ in range(2):
        rows = signups.load_count_messages(topic, f"{scratch}/run").selectExpr("app_source", "count", "unix_seconds(window_start)").collect()
        at = int(datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp())
        assert as_bag(rows) == as_bag([("a,b", 5, at), (None, 2, at), ("", 1, at)])


def test_weekly_retention(spark, sf001):
    cohorts, pairs = {}, {}

    def monday(at):
        day = (at + timedelta(hours=8)).date()
        return day - timedelta(days=day.weekday())

    # Seconds since 1970 keep the comparison free of this machine's time zone.
    history = binlog.member_change_history(spark, sf001).selectExpr("id", "unix_seconds(created_time) c", "unix_seconds(last_login_time) l")
    for member, created, login in history.collect():
        if created is not None:
            week = monday(datetime(1970, 1, 1) + timedelta(seconds=created))
            cohorts.setdefault(week, set()).add(member)
            if login is not None:
                pairs.setdefault((week, monday(datetime(1970, 1, 1) + timedelta(seconds=login))), set()).add(member)
    expected = [(*weeks, len(cohorts[weeks[0]]), len(members)) for weeks, members in pairs.items()]
    assert expected and as_bag(binlog.member_weekly_retention(spark, sf001).collect()) == as_bag(expected)


def test_weekly_retention_decodes_changes_once(spark, sf001, monkeypatch):
    computed = spark.sparkContext.accumulator(0)
    snapshot, changes = binlog._snapshot_and_changes(spark, sf001)
    monkeypatch.setattr(binlog, "_snapshot_and_changes", lambda *_: (snapshot, counted(changes, computed)))
    assert binlog.member_weekly_retention(spark, sf001).count()
    assert computed.value == changes.count() > 0
