"""Property tests: operators agree with plain Python on generated rows, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerline.operators.ranking import top_k_array, top_k_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["aa", "bb", "k0_1", "", "é"])
scores = st.one_of(st.integers(0, 120).map(str), st.sampled_from(["07", "9", "100", "n/a", "", "１"]))
lines = st.text(alphabet=st.sampled_from(list("ab ,\tZé")), max_size=12)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, scores), max_size=40), parts=st.integers(1, 5), k=st.integers(1, 4))
def test_top_k_matches_sorting(spark, rows, parts, k):
    df = spark.createDataFrame(rows, "key string, score string").repartition(parts)
    got = sorted(tuple(r) for r in top_k_rows(df, "key", "score", k).collect())
    want = []
    by_key = {}
    for key, score in rows:
        by_key.setdefault(key, []).append(score)
    for key, values in by_key.items():
        ordered = sorted(values, key=lambda s: s.encode("utf-8"), reverse=True)[:k]
        want += [(key, i + 1, s) for i, s in enumerate(ordered)]
    assert got == sorted(want)
    lists = {r["key"]: r["values"] for r in top_k_array(df, "key", "score", k).collect()}
    assert lists == {key: [s for kk, _, s in sorted(want) if kk == key] for key in by_key}
