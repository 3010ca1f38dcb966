"""Change-capture envelopes, typed images, column changes, routing and merged state on made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from ledgerline.cdc import envelopes as env
from ledgerline.cdc.rows import MEMBER_IMAGE_TYPES, signup_row_images, typed_member_images
from ledgerline.plans import binlog
from tables import topic_rows, write

MEMBER_TYPES = {
    "id": "bigint(20) unsigned", "old_id": "bigint(20) unsigned", "person_id": "bigint(20) unsigned",
    "gender": "enum('male','female','other')", "bill_status": "enum('none','has_bill','has_overdue','overdue')",
    "order_cnt": "smallint(5) unsigned", "is_get_authorize": "tinyint(1)", "created_time": "datetime",
    "last_login_time": "datetime", "updated_time": "timestamp", "biz_event_time": "datetime",
}


def member_image(member_id: str, **values) -> dict:
    # Made-up member row image; every column present as text or null.
    image = {c: None for c in MEMBER_IMAGE_TYPES}
    image.update({"id": member_id, "name": f"user {member_id}", "gender": "1", "bill_status": "1",
                  "created_time": "2026-03-02 08:00:00", "updated_time": "2026-03-02 08:00:00",
                  "order_cnt": "0", "is_get_authorize": "0", "app_source": "ios", "mobile": "13800000000"})
    image.update(values)
    return image


def message(kind: str, images: list[dict], es: int, ts: int | None = None, env_id: int = 1, old=None,
            database: str = "acct_v3", table: str = "member", **extra) -> bytes:
    types = {c: MEMBER_TYPES.get(c, "varchar(63)") for c in MEMBER_IMAGE_TYPES}
    body = {"data": images, "database": database, "es": es, "id": env_id, "isDdl": False, "mysqlType": types,
            "old": old, "sql": "", "sqlType": {}, "table": table, "ts": ts or es + 5, "type": kind}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False).encode()


def _records(spark, values):
    return spark.createDataFrame(topic_rows(values).to_pandas())


def test_quarantine_reasons(spark):
    # Made up for the test: a good message, then null, invalid UTF-8, truncated, non-object and empty payloads.
    good = message("INSERT", [member_image("1")], 1772409600000)
    values = [good, None, b'{"data": [\xff]}', good[:40], b"[1, 2]", b""]
    got = {r["offset"]: r["reason"] for r in env.quarantine(_records(spark, values)).collect()}
    assert got == {1: "null_value", 2: "invalid_utf8", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}
    assert [r["offset"] for r in env.decode_envelopes(_records(spark, values)).collect()] == [0]


def test_typed_images_follow_the_carried_types(spark):
    image = member_image("18446744073000000001", gender="0", bill_status="4", is_get_authorize="1",
                         order_cnt="07", person_id="-3", created_time="2026-03-02 08:00:00",
                         updated_time="2026-03-02T08:00:00", name="", console_remark="a$b \"q\"\n")
    values = [message("INSERT", [image], 1772409600000)]
    envelopes = env.decode_envelopes(_records(spark, values), with_types=True)
    row = typed_member_images(envelopes).collect()[0]
    assert str(row["id"]) == "18446744073000000001"
    assert row["gender"] is None and row["bill_status"] == "overdue"
    assert row["is_get_authorize"] is True and row["order_cnt"] == 7 and row["person_id"] is None
    assert row["created_time"] == dt.datetime(2026, 3, 2, 0, 0) and row["updated_time"] is None
    assert row["name"] == "" and row["console_remark"] == "a$b \"q\"\n"


def test_signup_images_and_column_changes(spark):
    old = [{"order_cnt": "0", "mobile": None}]
    values = [message("UPDATE", [member_image("5", order_cnt="1"), member_image("6")], 1772409600000, old=old),
              message("DELETE", [member_image("7")], 1772409601000, table="member_device")]
    envelopes = env.decode_envelopes(_records(spark, values))
    images = signup_row_images(envelopes).collect()
    assert [(r["pos"], str(r["id"])) for r in images] == [(0, "5"), (1, "6")]
    changes = sorted(tuple(r)[2:] for r in env.column_changes(envelopes).collect())
    assert changes == [(0, "member", "5", "mobile", None, "13800000000"), (0, "member", "5", "order_cnt", "0", "1")]


def test_filter_and_routing(spark):
    values = [message("INSERT", [member_image("1")], 1, database="acct_v3", table="member"),
              message("INSERT", [member_image("2")], 2, database="acct_v3", table="member_device"),
              message("INSERT", [member_image("3")], 3, database="acct_shadow", table="member"),
              message("ALTER", [], 4, isDdl=True, sql="ALTER TABLE member ADD x int"),
              message("UPDATE", [member_image("1"), member_image(None)], 5, database="ACCT_V3")]
    envelopes = env.decode_envelopes(_records(spark, values))
    kept = [r["offset"] for r in env.filter_tables(envelopes, binlog.ALLOW_TABLES, binlog.DENY_TABLES).collect()]
    assert kept == [0]
    routes = {(r["offset"], r["pos"]): (r["route_key"], r["route_partition"]) for r in env.route(envelopes).collect()}
    assert routes[(0, 0)][0] == "acct_v3.member:1"
    assert routes[(4, 0)][0] == "ACCT_V3.member:1"
    assert routes[(4, 1)] == (None, 0)
    assert all(0 <= p < 16 for _, p in routes.values())
    assert len({p for k, p in routes.values() if k and k.endswith(":1") and k.startswith("acct_v3")}) == 1


def test_latest_state_matches_brute_force(spark, scratch):
    rng = random.Random(3)
    snapshot_ids = list(range(1, 21))
    changes = []
    for i in range(120):
        member_id = rng.choice(range(1, 31))
        kind = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        es = 1772409600000 + rng.randrange(0, 50) * 1000
        changes.append((kind, member_id, es, es + rng.randrange(0, 3), i // 3, f"name-{i}"))
    values = [message(k, [member_image(str(m), name=n)], es, ts, env_id=e) for k, m, es, ts, e, n in changes]
    values += values[:10]          # repeated deliveries
    rng.shuffle(values)            # delivery order plays no part
    write(topic_rows(values, topic="acct.binlog"), scratch, "binlog_topic")
    member = spark.createDataFrame(
        [(i, f"snap-{i}") for i in snapshot_ids], "id bigint, name string")
    full = member.select("id", "name", *[F.lit(None).cast(t).alias(c) for c, t in _member_types().items()
                                         if c not in ("id", "name")])
    full.select(*MEMBER_IMAGE_TYPES).write.parquet(f"{scratch}/member.parquet")
    got = {r["id"]: r["name"] for r in binlog.member_latest_state(spark, scratch).collect()}

    expected = {i: f"snap-{i}" for i in snapshot_ids}
    last = {}
    for k, m, es, ts, e, n in changes:
        order = (es, ts, e, 0)
        if m not in last or order >= last[m][0]:
            last[m] = (order, k, n)
    for m, (_, k, n) in last.items():
        if k == "DELETE":
            expected.pop(m, None)
        else:
            expected[m] = n
    assert got == expected


def _member_types() -> dict[str, str]:
    kinds = {"decimal": "bigint", "string": "string", "timestamp": "timestamp", "int": "int",
             "boolean": "boolean", "enum": "string"}
    return {c: kinds[t] for c, t in MEMBER_IMAGE_TYPES.items()}


def test_capture_lag_and_repeats(spark):
    import numpy as np

    lags = [5, 7, 9, 1000, 3, 3]
    values = [message("INSERT", [member_image(str(i))], 1772409600000 + i * 60000, 1772409600000 + i * 60000 + lag)
              for i, lag in enumerate(lags)]
    values += [values[0], values[0], values[2]]   # the same payload delivered again
    records = _records(spark, values)
    got = env.capture_lag_per_hour(env.decode_envelopes(records)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["messages"], r["min_lag_ms"], r["max_lag_ms"]) == (9, 3, 1000)
    all_lags = lags + [lags[0], lags[0], lags[2]]
    assert abs(r["avg_lag_ms"] - float(np.mean(all_lags))) < 1e-9
    assert r["p95_lag_ms"] in all_lags
    repeats = sorted((x["offset"], x["copies"], x["first_offset"]) for x in env.repeated_deliveries(records).collect())
    assert repeats == [(0, 3, 0), (2, 2, 2), (6, 3, 0), (7, 3, 0), (8, 2, 2)]
