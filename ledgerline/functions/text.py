"""Text column expressions: byte decoding, literal splitting, null tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def split_literal(col: Column | str, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator (not a regular expression), keeping empty pieces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), limit)


def strip_one_cr(col: Column | str) -> Column:
    """Remove exactly one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\r\z", "")


def none_to_null(col: Column | str, token: str = "None") -> Column:
    """A field that is exactly ``token`` becomes null; everything else is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def null_to_token(col: Column | str, token: str) -> Column:
    """Render a value as text, writing ``token`` for null so positions hold."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(token))


def join_fields(columns: list[Column | str], sep: str, null_token: str) -> Column:
    """Join fields with ``sep``; null fields are written as ``null_token``.

    ``concat_ws`` skips null inputs, which would shift later positions, so
    every field is coalesced first.
    """
    return F.concat_ws(sep, *[null_to_token(c, null_token) for c in columns])
