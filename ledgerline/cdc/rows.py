"""Typed rows from change-capture row images.

Image values arrive as text. Each column is converted by the database type the
message itself carries in ``mysqlType`` (for example ``bigint(20) unsigned``,
``smallint(5) unsigned``, ``tinyint(1)``, ``enum('a','b')``, ``datetime``,
``varchar(63)``). Values that are missing, null or do not convert give null,
never an error. Enums arrive as 1-based positions and become their labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.cdc.envelopes import row_changes
from ledgerline.functions.times import LOCAL_OFFSET, parse_local

# Target type of every member image column: decimal for unsigned bigints,
# int, boolean, enum label, timestamp or text.
MEMBER_IMAGE_TYPES = {
    "id": "decimal", "name": "string", "password_digest": "string", "mobile": "string", "email": "string",
    "created_time": "timestamp", "created_ip": "string", "last_login_time": "timestamp",
    "last_login_ip": "string", "old_id": "decimal", "weixin_open_id": "string", "gender": "enum",
    "person_id": "decimal", "utm_source": "string", "order_cnt": "int", "bill_status": "enum",
    "console_remark": "string", "updated_time": "timestamp", "app_source": "string",
    "is_get_authorize": "boolean", "user_address_list": "string", "bankNumber": "string",
    "biz_event_status": "string", "biz_event_time": "timestamp", "biz_event_data": "string",
    "invitation_code": "string", "used_invitation_code": "string",
}

def unsigned_decimal(text: Column) -> Column:
    """Unsigned decimal digits to decimal(20,0); anything else (signs, fractions, overflow) is null."""
    return F.when(text.rlike(r"\A[0-9]{1,20}\z"), text.try_cast("decimal(20,0)"))


def enum_labels(mysql_type: Column) -> Column:
    """The labels listed in an ``enum('a','b',...)`` type text, in order."""
    quoted = F.regexp_extract_all(mysql_type, F.lit(r"'((?:[^']|'')*)'"), F.lit(1))
    return F.transform(quoted, lambda label: F.replace(label, F.lit("''"), F.lit("'")))


def enum_label(text: Column, labels: Column) -> Column:
    """The label at the 1-based position ``text`` within ``labels``; null when out of range."""
    position = F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
    return F.when(position >= 1, F.get(labels, position - 1))


def tinyint_flag(text: Column) -> Column:
    """``tinyint(1)`` text: '1' is true, '0' is false, anything else null."""
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def typed_value(text: Column, kind: Column, target: str, labels: Column | None = None,
                offset: str = LOCAL_OFFSET) -> Column:
    """Convert one image value to ``target`` as the message's database type ``kind`` (lower case) says.

    The conversion applies only when the carried type is of the expected kind;
    otherwise the value is null. ``labels`` are the enum's labels.
    """
    if target == "decimal":
        return F.when(kind.startswith("bigint"), unsigned_decimal(text))
    if target == "int":
        return F.when(kind.rlike("^(tiny|small|medium)?int|^int"), text.try_cast("int"))
    if target == "boolean":
        return F.when(kind.startswith("tinyint(1)"), tinyint_flag(text))
    if target == "enum":
        return F.when(kind.startswith("enum("), enum_label(text, labels))
    if target == "timestamp":
        return F.when(kind.startswith("datetime") | kind.startswith("timestamp"), parse_local(text, offset))
    return text


def member_images(envelopes: DataFrame) -> DataFrame:
    """Row images of the member table's row changes: envelope fields plus ``pos`` and ``_img``."""
    changes = envelopes.where((F.col("table") == "member") & row_changes(envelopes))
    return changes.select("*", F.posexplode("data").alias("pos", "_img"))


def signup_row_images(envelopes: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The eight sign-up columns of every member row image, typed from their text."""
    images = member_images(envelopes)
    img = F.col("_img")
    return images.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "type", "es",
        unsigned_decimal(img.getItem("id")).alias("id"),
        img.getItem("mobile").alias("mobile"),
        parse_local(img.getItem("created_time"), offset).alias("created_time"),
        img.getItem("gender").alias("gender"),
        unsigned_decimal(img.getItem("person_id")).alias("person_id"),
        img.getItem("utm_source").alias("utm_source"),
        parse_local(img.getItem("updated_time"), offset).alias("updated_time"),
        img.getItem("app_source").alias("app_source"),
    )


def typed_member_images(envelopes: DataFrame, offset: str = LOCAL_OFFSET, keep: list[str] | None = None,
                        earlier: bool = False) -> DataFrame:
    """Every member row image with all 27 columns typed by the message's ``mysql_type``.

    ``envelopes`` must come from ``decode_envelopes(..., with_types=True)``.
    ``keep`` lists extra envelope columns to carry along. Type kinds and enum
    labels are worked out once per message, before its row images are
    exploded. With ``earlier``, ``old`` holds the image's earlier values as
    sent, and ``earlier`` the same values typed like the columns.
    """
    enums = [c for c, t in MEMBER_IMAGE_TYPES.items() if t == "enum"]
    changes = envelopes.where((F.col("table") == "member") & row_changes(envelopes))
    kinds = F.transform_values("mysql_type", lambda _, v: F.lower(v))
    per_message = changes.select(
        "*", kinds.alias("_kinds"), *[enum_labels(F.col("mysql_type").getItem(c)).alias(f"_labels_{c}") for c in enums])
    images = per_message.select("*", F.posexplode("data").alias("pos", "_img"))
    kind = F.col("_kinds")

    def typed(image: Column) -> list[Column]:
        return [typed_value(image.getItem(c), F.coalesce(kind.getItem(c), F.lit("")), t,
                            F.col(f"_labels_{c}") if t == "enum" else None, offset).alias(c)
                for c, t in MEMBER_IMAGE_TYPES.items()]

    old = F.get("old", F.col("pos"))
    before = [old.alias("old"), F.struct(*typed(old)).alias("earlier")] if earlier else []
    return images.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "type", *(keep or []),
                         *typed(F.col("_img")), *before)
