"""Raw message parsing: NULL filtering, splitting into the 33 typed fields, reject policies.

A message value is split once on U+0003.  A line with any field count other than
33 is rejected with a reason; inside a well-formed line an empty field is NULL
and a malformed number is NULL, so one bad field never costs the whole view.
The result keeps the message columns (key, topic, partition, offset, timestamp)
beside the fields, so later steps can de-duplicate and report by broker time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.functions.numbers import strict_flag, strict_integer
from pvlens.schemas import FIELD_SEPARATOR, MESSAGE_SCHEMA, RAW_FIELDS, RAW_FIELD_NAMES

EXPECTED_FIELDS = len(RAW_FIELDS)
REJECT_NULL = "null"
REJECT_FIELD_COUNT = "field_count"
# Integer fields whose non-empty text failing to parse marks a row in the quality report.
CHECKED_NUMBER_FIELDS = ["log_version", "log_time", "page_type_id", "is_new_user"]


def drop_null_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not NULL, unchanged; an empty string is kept."""
    return messages.filter(F.col("value").isNotNull())


def field_count(value: Column) -> Column:
    """Fields of a line, from its one-byte separators: filters on it need not split the line."""
    without = F.replace(value, F.lit(FIELD_SEPARATOR), F.lit(""))
    return F.octet_length(value) - F.octet_length(without) + 1


def _typed_field(text: Column, type_name: str) -> Column:
    if type_name in ("int", "bigint"):
        return strict_integer(text, type_name)
    if type_name == "double":
        return strict_flag(text)
    return text


def parse_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every message with ``reject_reason`` and the 33 typed fields.

    ``reject_reason`` is 'null' for a NULL value, 'field_count' for a line that
    does not split into exactly 33 fields, and NULL for a parsed line.  Rejected
    rows carry NULL in every field.  With ``keep_text`` the raw field array is kept
    as ``_fields`` for quality checks.
    """
    message_cols = [c for c in MESSAGE_SCHEMA.fieldNames() if c in messages.columns]
    other_cols = [c for c in messages.columns if c not in message_cols]
    split = messages.select(
        *message_cols,
        *other_cols,
        F.split(F.col("value"), FIELD_SEPARATOR, -1).alias("_fields"),
    )
    reason = F.when(F.col("value").isNull(), F.lit(REJECT_NULL)).when(
        field_count(F.col("value")) != EXPECTED_FIELDS, F.lit(REJECT_FIELD_COUNT)
    )
    # Blanked as a whole and not field by field: compiled code of 33 such conditions is too long to run fast.
    texts = F.when(reason.isNull(), F.transform("_fields", lambda text: F.nullif(text, F.lit(""))))
    with_texts = split.withColumns({"reject_reason": reason, "_texts": texts})
    fields = [_typed_field(F.get("_texts", i), type_name).alias(name) for i, (name, type_name) in enumerate(RAW_FIELDS)]
    out = with_texts.select(
        *message_cols, *other_cols, "reject_reason", *fields, *(["_fields"] if keep_text else [])
    )
    return out


def parse_raw_lines(messages: DataFrame) -> DataFrame:
    """Staging rows: partition, offset, reject_reason and the 33 fields, one per message."""
    return parse_messages(messages).select("partition", "offset", "reject_reason", *RAW_FIELD_NAMES)


def drop_unparsed(parsed: DataFrame) -> DataFrame:
    """The scoring job's policy: keep only parsed lines, without ``reject_reason``."""
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def keep_unparsed_as_blank(parsed: DataFrame) -> DataFrame:
    """The audit job's policy: every non-NULL message yields a row.

    Unusable lines become blank rows (``is_blank`` true, all fields NULL) that are
    still counted and stored.
    """
    kept = parsed.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") != REJECT_NULL))
    return kept.withColumn("is_blank", F.col("reject_reason").isNotNull()).drop("reject_reason")


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages with their reason and field count, for inspection and replay."""
    n_fields = field_count(F.col("value"))
    parsed = parse_messages(messages)
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        "reject_reason",
        F.when(F.col("value").isNotNull(), n_fields).cast("int").alias("n_fields"),
    )


def repaired_lines(messages: DataFrame) -> DataFrame:
    """Parsed lines of the messages whose ``ext`` field holds separators of its own.

    Such a line has more than 33 fields.  The fields before ``ext`` and after it stand,
    and everything between them is ``ext``.  Other messages are left out.
    """
    before = RAW_FIELD_NAMES.index("ext")
    after = EXPECTED_FIELDS - before - 1
    parts = F.split("value", FIELD_SEPARATOR, -1)
    ext = F.concat_ws(FIELD_SEPARATOR, F.slice(parts, F.lit(before + 1), F.size(parts) - before - after))
    without = F.concat_ws(FIELD_SEPARATOR, F.slice(parts, 1, before), F.lit(""), F.slice(parts, -after, after))
    leaked = messages.where(field_count(F.col("value")) > EXPECTED_FIELDS)
    parsed = parse_messages(leaked.withColumn("_ext", ext).withColumn("value", without))
    return drop_unparsed(parsed).withColumn("ext", F.col("_ext")).drop("_ext")


def bad_number_flag(parsed_with_text: DataFrame) -> Column:
    """True for a parsed row where a checked integer field has text but no number."""
    flags = []
    for name in CHECKED_NUMBER_FIELDS:
        i = RAW_FIELD_NAMES.index(name)
        text = F.get(F.col("_fields"), i)
        flags.append(F.coalesce((text != "") & F.col(name).isNull(), F.lit(False)))
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return F.col("reject_reason").isNull() & out
