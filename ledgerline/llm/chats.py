"""Chat formatting: records in many layouts become turns, and turns one text with marks and a loss mask.

A record is a JSON object. Its fingerprint is the hash of its nested field names, whatever they hold, and selects a
``Layout``, which says where roles and texts stand. ``FORMAT`` marks each turn. Inside roles and texts, control strings
are escaped so that ``read_back`` restores them exactly. The loss mask covers the text of the assistant's turns alone.

Odd input: null, invalid or unknown records, and JSON strings over 20 million characters, keep their row with null
``layout``, ``formatted`` and ``loss``; ``unknown_layouts`` counts them. A null role or text is an empty one, and an
empty list of messages gives an empty text. Repeated records are formatted each time. Extra columns stay in ``row``,
so their names can't clash. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED = "assistant"


class Layout(NamedTuple):
    """One layout of chat records, known by the field names of ``example``.

    ``turns`` gives a turn for each role, whose text joins the fields behind it. For a list of turns, ``listed`` names
    its field, then the fields of role and text in each element, and ``roles`` renames roles.
    """

    name: str
    example: dict[str, Any]
    turns: Sequence[tuple[str, ...]] = ()
    listed: tuple[str, str, str] | None = None
    roles: dict[str, str] = {}


SPEAKERS = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", {"messages": [{"role": "", "content": ""}]}, listed=("messages", "role", "content")),
    Layout("parts", {"messages": [{"role": "", "content": [{"type": "", "text": ""}]}]}, listed=("messages", "role", "content.text")),
    Layout("speakers", {"conversations": [{"from": "", "value": ""}]}, listed=("conversations", "from", "value"), roles=SPEAKERS),
    Layout("prompt", {"prompt": "", "completion": ""}, turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", {"instruction": "", "input": "", "output": ""}, turns=(("user", "instruction", "input"), ("assistant", "output"))),
    Layout("system prompt", {"system": "", "prompt": "", "completion": ""}, turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
)


def structure(value: Any) -> str:
    """The nested field names of parsed JSON, as ``field_names`` writes them."""
    if isinstance(value, dict):
        return f"OBJECT<{', '.join(f'{k}: {structure(v)}' for k, v in sorted(value.items()))}>"
    return f"ARRAY<{structure(value[0]) if value else '?'}>" if isinstance(value, list) else "?"


def field_names(record: Column) -> Column:
    """The nested field names of a JSON text, in order, with ``?`` for the types of their values."""
    types = F.schema_of_variant(F.try_parse_json(record))
    return F.regexp_replace(types, r"(: |ARRAY<)[A-Z_]+(?:\([0-9,]+\))?(?=[,>])", "$1?")


def _turns(record: Column, layout: Layout) -> Column:
    def text(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    def read(fields: Column) -> Column:
        if not layout.listed:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.nullif(fields[n], F.lit("")) for n in names]).alias("text")) for role, *names in layout.turns])
        turns, role, content = layout.listed

        def turn(item: Column) -> Column:
            said = item
            for name in content.split("."):
                said = said[name]
            named = text(item[role])
            for old, new in layout.roles.items():
                named = F.when(item[role] == old, new).otherwise(named)
            return F.struct(named.alias("role"), text(F.array_join(said, "") if "." in content else said).alias("text"))

        return F.transform(fields[turns], turn)

    # One element, so that the record is parsed once for all its fields.
    return F.transform(F.array(F.from_json(record, F.schema_of_json(json.dumps(layout.example)))), read)[0]


def fingerprints(layout: Layout) -> list[str]:
    """Those of ``layout``'s records: an empty list of turns has no field names in it."""
    examples = [layout.example, *([{**layout.example, layout.listed[0]: []}] if layout.listed else [])]
    return [hashlib.sha256(structure(example).encode()).hexdigest() for example in examples]


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a backslash goes between the two, behind those that stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def canonical(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``row``, the name of its ``layout`` and its ``turns`` as an array of role and text."""
    found = records.select(F.struct("*").alias("row"), F.sha2(field_names(F.col(record)), 256).alias("fingerprint"))
    name = turns = F.lit(None)
    for layout in layouts:
        matches = F.col("fingerprint").isin(fingerprints(layout))
        name = F.when(matches, layout.name).otherwise(name)
        turns = F.when(matches, _turns(F.col("row")[record], layout)).otherwise(turns)
    return found.select("row", name.alias("layout"), turns.alias("turns"))


def format_chats(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``row``, ``layout``, the ``formatted`` text and ``loss``: start (from 0) and length, in UTF-8 bytes, of each learned text."""
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text"), (t["role"] == LEARNED).alias("learned")))

    def place(done: Column, turn: Column) -> Column:
        start, length = done["at"] + F.octet_length(turn["head"]), F.octet_length(turn["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(END)).alias("at"), F.when(turn["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))
    return canonical(records, record, layouts).select("row", "layout", marked.alias("turns")).select(
        "row", "layout",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", nothing, place)["spans"].alias("loss"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` with the ``turns`` that ``formatted`` holds and the ``learned`` texts under its loss mask."""

    def turn(marked: Column) -> Column:
        role, text = F.substring_index(marked, MIDDLE, 1), F.substring_index(marked, MIDDLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring_index(text, END, 1)).alias("text"))

    split = F.split("formatted", F.lit(r"<\|im_start\|>"))
    data = F.col("formatted").cast("binary")
    learned = F.transform("loss", lambda s: unescape(F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")))
    return chats.withColumns({"turns": F.transform(F.slice(split, 2, F.size(split)), turn), "learned": learned})


def digests(chats: DataFrame, chat_id: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of what ``read_back`` finds in each formatted chat, to compare with its source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(chats).select(
        F.col("row")[chat_id].alias(chat_id), "layout", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def unknown_layouts(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Field names, number and one example of the records that no layout fits."""
    unknown = canonical(records, record, layouts).where("layout IS NULL").select(F.col("row")[record].alias("record"))
    return unknown.groupBy(field_names(F.col("record")).alias("fields")).agg(F.count("*").alias("records"), F.min("record").alias("example"))
