"""Batch jobs over small made-up tables with odd rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa

from ledgerline.operators.series import kaiser_weights, smooth_series
from ledgerline.plans import members, meters, people, scores, text
from tables import write

UTC = dt.timezone.utc


def test_word_count_keeps_empty_and_glued_words(spark, scratch):
    lines = ["job 7 started", "job  7 waits ", "", "disk is full, full\tagain"]
    write(pa.table({"file": ["a"] * 4, "line": pa.array(range(1, 5), pa.int32()), "value": lines}),
          scratch, "log_lines")
    got = {r["word"]: r["count"] for r in scores.word_count(spark, scratch).collect()}
    expected = {}
    for line in lines:
        for w in line.split(" "):
            expected[w] = expected.get(w, 0) + 1
    assert got == expected and got[""] == 3 and got["full,"] == 1 and got["full\tagain"] == 1


def test_scores_as_text(spark, scratch):
    lines = ["aa 97", "aa 97", "aa 80", "aa 78", "bb 9", "bb 100", "bb 07", "cc 5", "dd  3", "ee 1 2", "ff",
             "", "gg 1 ", "hh n/a", "hh -3", "hh １００", "hh 100.0", "hh 0042"]
    write(pa.table({"value": lines}), scratch, "score_lines")
    rows = sorted(tuple(r) for r in scores.top3_score_rows(spark, scratch).collect())
    assert [r for r in rows if r[0] == "aa"] == [("aa", 1, "97"), ("aa", 2, "97"), ("aa", 3, "80")]
    assert [r for r in rows if r[0] == "bb"] == [("bb", 1, "9"), ("bb", 2, "100"), ("bb", 3, "07")]
    lists = {r["key"]: r["scores"] for r in scores.top3_score_lists(spark, scratch).collect()}
    assert lists["cc"] == ["5"] and lists["aa"] == ["97", "97", "80"]
    assert all(lists[k] == [s for kk, _, s in rows if kk == k] for k in lists)
    totals = scores.score_total_observed(spark, scratch).collect()[0]
    assert (totals["lines"], totals["scored"], totals["total"]) == (13, 9, 97 + 97 + 80 + 78 + 9 + 100 + 7 + 5 + 42)


def test_people_lines(spark, scratch):
    # Made-up people records, including malformed lines on purpose.
    csv = ["Ana, 29", "Bo,9", "Cy,100", "Di, 19", "Ed", "", "Fa,20,extra", "Gü,21", 'He,"30"']
    js = ['{"name": "Ana", "age": 30}', '{"name": "Bo"}', '{"name": "Cy", "age": "31"}', '{"name": "Di", "age": 2.5}',
          "{'name': 'Ed', 'age': None}", '{"age": 19, "name": "Fa", "city": "x"}', "{}", '{"name": null, "age": null}']
    write(pa.table({"fmt": ["csv"] * len(csv) + ["json"] * len(js), "value": csv + js}), scratch, "people_lines")
    scan = [tuple(r) for r in people.people_csv_scan(spark, scratch).collect()]
    assert scan == [("Ana", " 29"), ("Bo", "9"), ("Cy", "100"), ("Di", " 19"), ("Ed", None), ("", None),
                    ("Fa", "20"), ("Gü", "21"), ("He", '"30"')]
    older = sorted(tuple(r) for r in people.people_older_than_19(spark, scratch).collect())
    assert older == [("Bo", "9"), ("Fa", "20"), ("Gü", "21")]
    lines = sorted(r["line"] for r in people.people_labelled_lines(spark, scratch).collect())
    assert lines == ["Name:Bo, Age:9", "Name:Fa, Age:20", "Name:Gü, Age:21"]
    parsed = [tuple(r) for r in people.people_json_scan(spark, scratch).collect()]
    assert parsed == [("Ana", 30, None), ("Bo", None, None), ("Cy", None, None), ("Di", None, None),
                      (None, None, "{'name': 'Ed', 'age': None}"), ("Fa", 19, None), (None, None, None),
                      (None, None, None)]
    shapes = {r["fields"]: r["lines"] for r in people.people_json_dynamic(spark, scratch).collect()}
    assert shapes == {"age,name": 4, "name": 1, None: 1, "": 1, "age,city,name": 1}


def test_extract_lines_and_records(spark, scratch):
    # Made-up members and extract lines, some malformed on purpose.
    created = [dt.datetime(2026, 3, 9, 16, 30, tzinfo=UTC), dt.datetime(2026, 3, 9, 15, 59, 59, tzinfo=UTC), None]
    table = pa.table({"id": pa.array([1, 2, 3], pa.int64()), "mobile": ["138", None, "139"],
                      "name": ["A$B", "C D", ""], "gender": ["male", None, "female"],
                      "app_source": ["ios", "", None],
                      "created_time": pa.array(created, pa.timestamp("us", tz="UTC"))})
    write(table, scratch, "member")
    out = os.path.join(scratch, "extract")
    lines = sorted(tuple(r) for r in members.day_extract_write(spark, scratch, target=out).collect())
    assert lines == [(20260309, "2$None$C D$None$$2026-03-09 23:59:59"),
                     (20260310, "1$138$A$B$male$ios$2026-03-10 00:30:00")]
    assert sorted(os.listdir(out))[:2] == ["_SUCCESS", "p_day_id=20260309"] or "p_day_id=20260310" in os.listdir(out)
    extract = pa.table({"p_day_id": pa.array([20260309] * 5, pa.int32()),
                        "value": ["2$None$C D$None$$2026-03-09 23:59:59\r", "1$2$3", "", "a$b$c$d$e$f$g$h",
                                  "4$None$N$None$x$2026-13-01 00:00:00"]})
    write(extract, scratch, "day_extract")
    records = [tuple(r) for r in members.day_extract_records(spark, scratch).collect()]
    assert records == [(20260309, "2", None, "C D", None, "", dt.datetime(2026, 3, 9, 15, 59, 59)),
                       (20260309, "4", None, "N", None, "x", None)]


def test_member_messages_parse_back(spark, scratch):
    row = {"id": 7, "name": 'Zoë "Z" \\ \n', "created_time": dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=UTC),
           "order_cnt": 3, "is_get_authorize": True, "email": None}
    df = spark.createDataFrame([row], "id bigint, name string, created_time timestamp, order_cnt int, "
                                      "is_get_authorize boolean, email string")
    msg = members.member_json_messages(df).collect()[0]
    assert msg["key"] == "7" and " " not in msg["value"].replace('"Zoë "', "").split('"name"')[0]
    back = json.loads(msg["value"])
    assert back == {"id": 7, "name": 'Zoë "Z" \\ \n', "created_time": "2026-03-02 08:00:01", "order_cnt": 3,
                    "is_get_authorize": True, "email": None}
    assert "Zoë" in msg["value"]


def test_meter_scan(spark, scratch):
    # Made-up meter file with missing, malformed and blank readings on purpose.
    header = "day;clock;active_kw;reactive_kw;volts;amps;sub1_wh;sub2_wh;sub3_wh\r"
    values = [header, "16/12/2006;17:24:00;4.216;0.418;234.840;18.400;000;1;017\r",
              "16/12/2006;17:25:00;?;?;?;?;?;?;?\r", "31/02/2006;17:26:00;1,5;.5;;x;2;-1;3\r", "    \r", ""]
    write(pa.table({"file": ["m1"] * 6, "line": pa.array(range(1, 7), pa.int64()), "value": values}),
          scratch, "meter_lines")
    got = [tuple(r) for r in meters.meter_feature_scan(spark, scratch).collect()]
    assert got == [("m1", 2, dt.datetime(2006, 12, 16, 17, 24), 4.216, 0.418, 234.84, 18.4, 0, 1, 17),
                   ("m1", 3, dt.datetime(2006, 12, 16, 17, 25), None, None, None, None, None, None, None),
                   ("m1", 4, None, None, 0.5, None, None, 2, -1, 3)]


def _smooth_reference(x, w):
    n, h = len(x), len(w) - 1
    if n < 2 * h + 1:
        return list(x)
    out = []
    for i in range(n):
        total = 0.0
        for k in range(-h, h + 1):
            p = i + k
            j = -p if p < 0 else (2 * n - 1 - p if p > n - 1 else p)
            total += w[abs(k)] * x[j]
        out.append(total)
    return out


def test_smoothing_matches_brute_force(spark):
    w = kaiser_weights()
    assert np.allclose(w, [0.11955325, 0.11624519, 0.10666080, 0.09177804, 0.07309418, 0.05244517], atol=5e-9)
    rng = np.random.default_rng(4)
    series = {"long": rng.normal(size=40), "short": rng.normal(size=7), "edge": rng.normal(size=11)}
    rows = [(k, i * 3 + (i % 3), float(v)) for k, xs in series.items() for i, v in enumerate(xs)]
    rows += [("long", 999, None), ("long", 1000, None)]
    df = spark.createDataFrame(rows, "s string, pos int, x double")
    for width in (1, 3, 7, 20, 1 << 16):
        got = {}
        for r in smooth_series(df, ["s"], "pos", "x", chunk_width=width).collect():
            got.setdefault(r["s"], []).append((r["pos"], r["smoothed"]))
        for k, xs in series.items():
            assert np.allclose([v for _, v in sorted(got[k])], _smooth_reference(list(xs), w)), (width, k)


def test_tokens_and_hashed_counts(spark, scratch):
    texts = ["A  b ", "   ", "", "Refund\tFEE\nnow", None, "Émile ÇA"]
    write(pa.table({"id": pa.array(range(6), pa.int64()), "text": texts,
                    "label": pa.array([1.0, 0.0, None, 1.0, None, 0.0])}), scratch, "text_labels")
    tokens = {r["id"]: r["tokens"] for r in text.text_tokens(spark, scratch).collect()}
    assert tokens == {0: ["a", "", "b"], 1: [], 2: [""], 3: ["refund", "fee", "now"], 5: ["émile", "ça"]}
    counts = {r["id"]: r for r in text.text_hashed_term_counts(spark, scratch).collect()}
    for i, toks in tokens.items():
        assert counts[i]["terms"] == len(toks) and sum(counts[i]["buckets"].values()) == len(toks)
        assert all(0 <= b < 1000 for b in counts[i]["buckets"])
    assert len(counts[0]["buckets"]) == 3


def test_classifier_learns_billing_words(spark, scratch):
    # Made-up customer messages: billing words mark complaints.
    rng = np.random.default_rng(5)
    billing = ["refund", "charge", "fee", "overdue", "bill"]
    other = ["login", "app", "screen", "password", "thanks", "great", "slow", "update", "help", "card"]
    ids, texts_, labels = [], [], []
    for i in range(400):
        complaint = i % 2 == 0
        words = list(rng.choice(other, 6)) + (list(rng.choice(billing, 2)) if complaint else [])
        ids.append(i)
        texts_.append(" ".join(w.upper() if rng.random() < 0.2 else w for w in words))
        labels.append(None if i % 10 == 9 else float(complaint))
    write(pa.table({"id": pa.array(ids, pa.int64()), "text": texts_, "label": pa.array(labels)}), scratch,
          "text_labels")
    fit = text.text_classifier_fit(spark, scratch).collect()
    assert np.mean([r["prediction"] == r["label"] for r in fit]) >= 0.9
    scored = text.text_classifier_score(spark, scratch).collect()
    assert len(scored) == 40 and all(abs(sum(r["probability"]) - 1) < 1e-9 for r in scored)
    acc = text.text_classifier_accuracy(spark, scratch).collect()[0]
    assert acc["train_rows"] + acc["test_rows"] == 360 and acc["accuracy"] >= 0.9


def test_classifier_laws_on_the_table(spark, sf01):
    from pyspark.sql import functions as F

    fit = text.text_classifier_fit(spark, sf01)
    assert fit.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] >= 0.9
    scored = text.text_classifier_score(spark, sf01)
    billing = F.lower("text").rlike("refund|charge|fee|overdue|bill")
    share = {r["b"]: r["p"] for r in scored.groupBy(billing.alias("b")).agg(
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("p")).collect()}
    assert share[True] > 0.8 and share[False] < 0.2
    assert text.text_classifier_accuracy(spark, sf01).first()["accuracy"] >= 0.9


def test_single_extract_run_equals_its_slice(spark, sf01):
    from pyspark.sql import functions as F

    from ledgerline.sources.topics import read_table

    slices = members.member_extract_recent(spark, sf01)
    as_of = slices.agg(F.max("slice_end")).first()[0].replace(tzinfo=UTC)
    one_run = members.extract_recent(read_table(spark, sf01, "member").select("id", "app_source", "created_time"),
                                     "created_time", as_of)
    want = sorted(r["id"] for r in slices.where(F.col("slice_end") == F.lit(as_of.replace(tzinfo=None))).collect())
    assert sorted(r["id"] for r in one_run.collect()) == want and want
