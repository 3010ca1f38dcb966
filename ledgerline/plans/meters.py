"""Power-meter jobs over ``meter_lines`` (semicolon-separated meter files, one per meter)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import split_literal, strip_one_cr
from ledgerline.ml.regression import fit_linear, predicted
from ledgerline.operators.series import smooth_series
from ledgerline.sources.topics import read_table

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

METER_FIELDS = ["day", "clock", "active_kw", "reactive_kw", "volts", "amps", "sub1_wh", "sub2_wh", "sub3_wh"]


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def reading_time(day: Column, clock: Column) -> Column:
    """``dd/MM/yyyy`` and ``HH:mm:ss`` as a zone-less timestamp; anything else is null."""
    ok = day.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$") & clock.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    dp, cp = F.split(day, "/"), F.split(clock, ":")
    made = F.try_make_timestamp_ntz(F.get(dp, 2).try_cast("int"), F.get(dp, 1).try_cast("int"),
                                    F.get(dp, 0).try_cast("int"), F.get(cp, 0).try_cast("int"),
                                    F.get(cp, 1).try_cast("int"), F.get(cp, 2).try_cast("decimal(16,6)"))
    return F.when(ok, made)


def scan_feature_lines(lines: DataFrame, sep: str = ";", header_line: int = 1) -> DataFrame:
    """Typed meter readings from raw lines: header and blank lines dropped, ``?`` and bad text as null."""
    body = lines.where(F.col("line") != header_line).select("file", "line", strip_one_cr("value").alias("_v"))
    body = body.where(F.trim(F.col("_v")) != "")
    parts = body.select("file", "line", split_literal("_v", sep).alias("_p"))
    field = {name: F.get(F.col("_p"), i) for i, name in enumerate(METER_FIELDS)}
    return parts.select(
        "file", F.col("line").cast("bigint").alias("line"),
        reading_time(field["day"], field["clock"]).alias("reading_time"),
        *[_decimal(field[c]).alias(c) for c in ("active_kw", "reactive_kw", "volts", "amps")],
        *[_integer(field[c]).alias(c) for c in ("sub1_wh", "sub2_wh", "sub3_wh")],
    )


def meter_feature_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter files as typed readings, with question marks and unparsable text as nulls."""
    return scan_feature_lines(read_table(spark, tables_dir, "meter_lines"))


def meter_smoothed_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's active power smoothed by the centred 11-point Kaiser average with mirrored ends."""
    readings = meter_feature_scan(spark, tables_dir).select("file", "line", "active_kw")
    return smooth_series(readings, ["file"], "line", "active_kw").select("file", "line", "active_kw", "smoothed")


def meter_expected_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's current beside the one expected from its active and reactive power, by one linear model for all meters."""
    power = ["active_kw", "reactive_kw"]
    readings = meter_feature_scan(spark, tables_dir).select("file", "line", "amps", *power)
    expected = predicted(fit_linear(readings, "amps", power), power)
    return readings.dropna(subset=power).select("file", "line", "amps", expected.alias("expected_amps"))


METER_FEATURE_SCAN_SQL = r"""
WITH body AS (
  SELECT file, line, regexp_replace(value, '\r$', '') AS v FROM meter_lines WHERE line <> 1),
parts AS (SELECT file, line, string_split(v, ';') AS p FROM body WHERE trim(v) <> '')
SELECT file, CAST(line AS BIGINT) AS line,
       CASE WHEN regexp_full_match(p[1], '\d{1,2}/\d{1,2}/\d{4}') AND regexp_full_match(p[2], '\d{1,2}:\d{2}:\d{2}')
            THEN try_strptime(p[1] || ' ' || p[2], '%d/%m/%Y %H:%M:%S') END AS reading_time,
       CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(p[3] AS DOUBLE) END AS active_kw,
       CASE WHEN regexp_full_match(p[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(p[4] AS DOUBLE) END AS reactive_kw,
       CASE WHEN regexp_full_match(p[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(p[5] AS DOUBLE) END AS volts,
       CASE WHEN regexp_full_match(p[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(p[6] AS DOUBLE) END AS amps,
       CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS sub1_wh,
       CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS sub2_wh,
       CASE WHEN regexp_full_match(p[9], '[+-]?[0-9]+') THEN TRY_CAST(p[9] AS INTEGER) END AS sub3_wh
FROM parts
"""

METER_EXPECTED_CURRENT_SQL = """
WITH readings AS (""" + METER_FEATURE_SCAN_SQL + """),
complete AS (SELECT amps AS y, active_kw AS p, reactive_kw AS q FROM readings WHERE amps IS NOT NULL AND active_kw IS NOT NULL AND reactive_kw IS NOT NULL),
m AS (SELECT avg(y) AS y, avg(p) AS p, avg(q) AS q, var_pop(p) AS pp, var_pop(q) AS qq, covar_pop(p, q) AS pq, covar_pop(p, y) AS py, covar_pop(q, y) AS qy FROM complete),
w AS (SELECT *, (py * qq - qy * pq) / (pp * qq - pq * pq) AS b, (qy * pp - py * pq) / (pp * qq - pq * pq) AS c FROM m)
SELECT file, line, amps, w.y + b * (active_kw - w.p) + c * (reactive_kw - w.q) AS expected_amps
FROM readings, w WHERE active_kw IS NOT NULL AND reactive_kw IS NOT NULL
"""

METER_SMOOTHED_POWER_SQL = """
WITH readings AS (""" + METER_FEATURE_SCAN_SQL + """),
s AS (
  SELECT file, line, active_kw AS x, row_number() OVER (PARTITION BY file ORDER BY line) - 1 AS i,
         count(*) OVER (PARTITION BY file) AS n
  FROM readings WHERE active_kw IS NOT NULL),
w(k, wt) AS (VALUES (0, 0.11955325), (1, 0.11624519), (-1, 0.11624519), (2, 0.10666080), (-2, 0.10666080),
  (3, 0.09177804), (-3, 0.09177804), (4, 0.07309418), (-4, 0.07309418), (5, 0.05244517), (-5, 0.05244517)),
terms AS (
  SELECT s.file, s.line, s.x, s.n, w.wt,
         CASE WHEN s.i + w.k < 0 THEN -(s.i + w.k) WHEN s.i + w.k > s.n - 1 THEN 2 * s.n - 1 - (s.i + w.k)
              ELSE s.i + w.k END AS j
  FROM s, w)
SELECT t.file, t.line, t.x AS active_kw, CASE WHEN t.n >= 11 THEN sum(t.wt * s2.x) ELSE t.x END AS smoothed
FROM terms t JOIN s s2 ON s2.file = t.file AND s2.i = t.j
GROUP BY t.file, t.line, t.x, t.n
"""
