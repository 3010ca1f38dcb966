"""JSON decoding with a declared schema that keeps bad records visible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt"

# Strict JSON: Python-printed dicts (single quotes, None) and NaN literals are corrupt.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _enclosed(text: Column) -> Column:
    """``text`` as the first of two fields: unless it is one whole JSON value, the second isn't reached.

    Text that closes the object itself doesn't also make an array of one
    element, and is null here.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.concat(F.lit('{"v":'), text, F.lit(',"_end":1}')))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` as one JSON object with the declared fields; take the result with ``one_object``.

    Missing fields are null, as are those whose value doesn't fit their type;
    extra fields are ignored, and a non-string value in a string field gives
    its JSON text.
    """
    return F.from_json(_enclosed(text), f"v struct<{fields_ddl}>, _end int, {CORRUPT_FIELD} string", STRICT_JSON)


def one_object(parsed: Column) -> Column:
    """What ``parse_object`` read, or null if the text was not exactly one JSON object."""
    return F.when(parsed.getField("_end") == 1, parsed.getField("v"))


def parse_value(text: Column) -> Column:
    """Parse ``text`` as one JSON value of any kind; take the result with ``one_value``."""
    return F.try_parse_json(_enclosed(text))


def one_value(parsed: Column) -> Column:
    """What ``parse_value`` read, or null if the text was not exactly one JSON value."""
    return F.when(F.try_variant_get(parsed, "$._end", "int") == 1, F.try_variant_get(parsed, "$.v", "variant"))


def with_parsed(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` holding ``expr`` (a parse), evaluated exactly once per row.

    Filters on columns derived from a projected parse are pushed below the
    projection by alias substitution, which copies the parse into the filter
    once per reference. Exploding a one-element array puts a generator between
    the parse and later filters; filters are not pushed through it, so each
    record is parsed once. A null parse result still gives one row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def decode_json_messages(records: DataFrame, fields_ddl: str, keep: tuple[str, ...] = ("partition", "offset"),
                         column: str = "value") -> DataFrame:
    """Message bytes to UTF-8 to one JSON object to top-level columns, with a declared schema.

    Returns ``keep`` columns, the declared fields and ``corrupt`` (the text of
    records that are not one JSON object; their fields are null). Works on
    batch and streaming DataFrames.
    """
    text = F.make_valid_utf8(F.col(column).cast("string"))
    staged = with_parsed(records.select(*keep, text.alias("_text")), parse_object(F.col("_text"), fields_ddl), "_j")
    staged = staged.withColumn("_object", one_object(F.col("_j")))
    corrupt = F.when(F.col("_object").isNull(), F.col("_text"))
    names = [f.split()[0].strip("`") for f in fields_ddl.split(",")]
    return staged.select(*keep, *[F.col("_object").getField(n).alias(n) for n in names],
                         corrupt.alias("corrupt"))


def explode_json_objects(records: DataFrame, fields: list[str], keep: tuple[str, ...] = ("partition", "offset"),
                         column: str = "value") -> DataFrame:
    """One row per JSON object of payloads holding one object or an array of them.

    ``pos`` is the 0-based index in the array (0 for a lone object); ``fields``
    are read as text (a non-string scalar gives its JSON text). Text that is
    not valid JSON and array elements that are not objects give no row. Each
    payload is parsed once into a VARIANT, so arrays of mixed elements keep
    their object elements.
    """
    text = F.make_valid_utf8(F.col(column).cast("string"))
    parsed = with_parsed(records.select(*keep, text.alias("_text")), parse_value(F.col("_text")), "_parsed")
    parsed = parsed.withColumn("_doc", one_value(F.col("_parsed")))
    kind = F.schema_of_variant("_doc")
    elements = (F.when(kind.startswith("OBJECT"), F.array(F.col("_doc")))
                .when(kind.startswith("ARRAY"), F.try_variant_get("_doc", "$", "array<variant>")))
    exploded = (parsed.select(*keep, F.posexplode(elements).alias("pos", "_e"))
                .where(F.schema_of_variant(F.col("_e")).startswith("OBJECT")))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           *[F.try_variant_get(F.col("_e"), f"$.{name}", "string").alias(name) for name in fields])
