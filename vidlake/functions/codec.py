"""JSON message encoding and decoding.

Records travel as keyless UTF-8 JSON objects.  Decoding is permissive: fields
match by exact, case-sensitive name, extra fields are ignored, missing fields
are NULL, and a value that is not a JSON object yields a row of NULLs rather
than an error, so one bad message never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.entities import Entity
from vidlake.functions.parsing import parse_counter, parse_day_text, parse_iso_utc, utc_midnight


def encode_json(columns: list[str]) -> Column:
    """The named columns as one UTF-8 JSON object, NULL fields written as null."""
    doc = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.encode(doc, "UTF-8")


def message_text(value: Column | str = "value") -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (not empty, truncated or a scalar)."""
    return F.json_object_keys(text).isNotNull()


def decode_fields(df: DataFrame, entity: Entity, value: str = "value") -> DataFrame:
    """Add the entity's message fields as raw strings (column ``_msg``) to ``df``.

    Counters arrive either as JSON strings or JSON numbers; both are read as text
    (a number keeps its JSON spelling) and parsed strictly afterwards.
    """
    return df.withColumn("_msg", F.from_json(message_text(value), entity.message_schema))


def typed_fields(entity: Entity, struct_col: str = "_msg", counter_type: str = "bigint") -> list[Column]:
    """Typed record columns from the decoded message struct."""
    cols = []
    for f in entity.fields:
        raw = F.col(f"{struct_col}.{f}")
        if f in entity.counters:
            cols.append(parse_counter(raw, counter_type).alias(f))
        elif f in entity.timestamps:
            cols.append(parse_iso_utc(raw).alias(f))
        elif f in entity.days:
            cols.append(utc_midnight(parse_day_text(raw)).alias(f))
        else:
            cols.append(raw.alias(f))
    return cols


def decode_records(df: DataFrame, entity: Entity, value: str = "value", keep: tuple[str, ...] = (),
                   counter_type: str = "bigint") -> DataFrame:
    """Decode message values into typed record columns (plus any ``keep`` columns)."""
    decoded = decode_fields(df, entity, value)
    return decoded.select(*[F.col(k) for k in keep], *typed_fields(entity, counter_type=counter_type))
