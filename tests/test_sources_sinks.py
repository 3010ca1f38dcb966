"""Readers and writers: day folders, positional files, count messages, text batches."""

from __future__ import annotations

import datetime as dt
import os
from ledgerline.sinks.streams import decode_count_messages, text_batches, to_messages
from ledgerline.sources.files import (idx_file_table, read_delimited_files, schema_from_names)
from ledgerline.streaming.signups import encode_window_counts


def test_positional_files_without_quoting(spark, scratch):
    path = os.path.join(scratch, "people.txt")
    with open(path, "w") as fh:
        fh.write('Ana, 29\n"Bo",9\nCy\nDi,40,extra\n')
    got = [tuple(r) for r in read_delimited_files(spark, path, schema_from_names("name age")).collect()]
    assert got == [("Ana", " 29"), ('"Bo"', "9"), ("Cy", None), ("Di", "40")]


def test_count_messages_round_trip(spark):
    counts = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 1), None, 3),
         (dt.datetime(2026, 3, 2, 0, 1), dt.datetime(2026, 3, 2, 0, 2), "", 1),
         (dt.datetime(2026, 3, 2, 0, 2), dt.datetime(2026, 3, 2, 0, 3), "a,b", 20)],
        "window_start timestamp, window_end timestamp, app_source string, count bigint")
    back = decode_count_messages(encode_window_counts(counts))
    assert sorted(back.collect(), key=repr) == sorted(counts.collect(), key=repr)


def test_messages_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, "x")], "id bigint, a string, b string")
    assert [tuple(r) for r in to_messages(df, "id").collect()] == [("1", '{"id":1,"a":null,"b":"x"}')]


def test_text_batches_overwrite_their_batch(spark, scratch):
    write_batch = text_batches(os.path.join(scratch, "out"))
    df = spark.createDataFrame([("hello", 2)], "word string, count bigint")
    write_batch(df, 3)
    write_batch(df, 3)
    assert [r["value"] for r in spark.read.text(os.path.join(scratch, "out-3")).collect()] == ["hello 2"]


def test_idx_names(spark):
    files = spark.createDataFrame([("/x/train-images-3.gz", bytearray(b"1")), ("/x/test-labels-0.gz", bytearray(b"2"))],
                                  "path string, content binary")
    got = sorted((r["split"], r["kind"], r["shard"]) for r in idx_file_table(files).collect())
    assert got == [("test", "labels", 0), ("train", "images", 3)]


def test_decode_json_messages_with_declared_schema(spark):
    from ledgerline.functions.json import decode_json_messages

    # Made up for the test: one good message, a Python-printed dict and a null payload.
    records = spark.createDataFrame([(0, 1, bytearray(b'{"a": 1, "b": "x", "extra": true}')),
                                     (0, 2, bytearray(b"{'a': 1}")), (1, 3, None)],
                                    "partition int, offset bigint, value binary")
    got = [tuple(r) for r in decode_json_messages(records, "a bigint, b string").orderBy("offset").collect()]
    assert got == [(0, 1, 1, "x", None), (0, 2, None, None, "{'a': 1}"), (1, 3, None, None, None)]
