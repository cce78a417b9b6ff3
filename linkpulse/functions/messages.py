"""Wire format of position messages: encode rows to JSON and decode them back.

Decoding is lenient, as a stream consumer must be: a field of the wrong type
becomes null without losing the rest of the message, a JSON number or boolean
in a text field keeps its text, unknown fields are ignored, and a null,
unparsable or non-object payload yields a row whose fields are all null. Text
after the object makes a payload unparsable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import format_wire_time, parse_wire_time
from linkpulse.schemas import POSITION_COLUMNS, TEXT_FIELDS, WIRE_MESSAGE_SCHEMA

# "NaN" or "Infinity" given as JSON strings are not numbers on this wire.
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """The message payload as UTF-8 text (null stays null)."""
    return value.cast("string")


def is_one_value(text: Column) -> Column:
    """Whether nothing follows the JSON object at the start of a text.

    JSON readers stop at the end of the first value. A flat object ends at its
    first closing brace; other texts are read as the first of two array
    elements, where the second, a hash of the text, must still be found.
    """
    ends_at_first_brace = F.locate("}", text) == F.length(F.rtrim(text, F.lit(" \t\r\n")))
    seal = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), "array<string>")
    return ends_at_first_brace | F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1)) == seal), F.lit(False))


def decode_payload(value: Column) -> Column:
    """Decode payload bytes into the eight-field wire struct (time still text)."""
    text = payload_text(value)
    return F.when(is_one_value(text), F.from_json(text, WIRE_MESSAGE_SCHEMA, _DECODE_OPTIONS))


def _text_field(name: str) -> Column:
    """A decoded text field, null where the message holds an object or array.

    Only text that looks like one is parsed again, to tell it from a string.
    """
    text = F.col(f"m.{name}")
    kind = F.schema_of_variant(F.from_json(payload_text(F.col("_value")), f"{name} variant")[name])
    nested = F.substring(text, 1, 1).isin("{", "[") & kind.rlike("^(OBJECT|ARRAY)")
    return F.when(nested, F.lit(None)).otherwise(text).alias(name)


def decode_messages(records: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decoded observations, one per record, with ``time`` typed.

    ``keep`` names record columns (for example ``timestamp``, ``partition``,
    ``offset``) carried next to the eight observation fields.
    """
    payload = records.select(*keep, F.col("value").alias("_value"), decode_payload(F.col("value")).alias("m"))
    fields = {c: _text_field(c) if c in TEXT_FIELDS else F.col(f"m.{c}").alias(c) for c in POSITION_COLUMNS}
    fields["time"] = parse_wire_time(F.col("m.time")).alias("time")
    return payload.select(*[fields[c] for c in POSITION_COLUMNS], *keep)


def encode_messages(positions: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Encode observations as JSON message text with explicit nulls.

    Time is written as zero-padded day-first text; measures are float32 as on
    the wire. Columns named in ``extra`` are kept beside ``value``.
    """
    body = F.struct(
        *[
            format_wire_time(F.col("time")).alias("time")
            if c == "time"
            else F.col(c).cast(WIRE_MESSAGE_SCHEMA[c].dataType).alias(c)
            for c in POSITION_COLUMNS
        ]
    )
    return positions.select(*extra, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


# Reference SQL (DuckDB): the same lenient decoding, as a CTE named
# ``decoded`` over ``position_messages`` with the record columns kept.
_TEXT_FIELD = """CASE WHEN json_type(j, '$.{f}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                  THEN j ->> '$.{f}' END AS {f}"""
_NUMBER_FIELD = """CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(CAST(j ->> '$.{f}' AS DOUBLE) AS FLOAT) END AS {f}"""

DECODED_MESSAGES_CTE = f"""
texts AS (
    SELECT *, try(decode(value)) AS txt FROM position_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM texts
),
decoded AS (
    SELECT topic, partition, "offset", timestamp, value, txt AS value_text, j,
           {_TEXT_FIELD.format(f="name")},
           {_TEXT_FIELD.format(f="origin")},
           {_TEXT_FIELD.format(f="destination")},
           CASE WHEN json_type(j, '$.time') = 'VARCHAR'
                THEN try_strptime(j ->> '$.time', '%d/%m/%Y %H:%M:%S') END AT TIME ZONE 'UTC' AS time,
           {_TEXT_FIELD.format(f="link")},
           {_NUMBER_FIELD.format(f="position")},
           {_NUMBER_FIELD.format(f="spacing")},
           {_NUMBER_FIELD.format(f="speed")}
    FROM objects
)"""
