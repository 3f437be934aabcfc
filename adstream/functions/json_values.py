"""Strict JSON decoding with Spark's VARIANT type.

``try_parse_json`` accepts only standard JSON (no single quotes, no truncated
text) and keeps each value's JSON type, so a quoted number can be told apart
from a number.  It would also accept a complete value followed by other text,
so texts are parsed inside an array that ends with a known element.  Every
helper returns a Column and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# ISO-8601 date-time: date, literal T, time, optional fraction up to
# microseconds, optional zone (Z or +hh:mm / -hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Epoch seconds accepted for integer timestamps: years 0001 to 9999.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


# Closes the array around a parsed text; nothing else may stand between the two.
END = "end of text"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is not one complete JSON value."""
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    one_value = (F.try_variant_get(closed, "$[1]", "string") == END) & F.try_variant_get(closed, "$[2]", "variant").isNull()
    return F.when(one_value, F.try_variant_get(closed, "$[0]", "variant"))


def parse_struct(text: Column, schema: StructType, options: dict) -> Column:
    """One complete JSON object as ``schema``, NULL for anything else."""
    closed = ArrayType(StructType([*schema.fields, StructField(END, StringType())]))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"{END}"}}]')), closed, options)
    return F.when(text_is_object(text) & (F.size(items) == 2) & (F.get(items, F.lit(1))[END] == END), F.get(items, F.lit(0)))


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT: OBJECT<..>, ARRAY<..>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def text_is_object(text: Column) -> Column:
    """For text that parses as JSON: it is an object."""
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def text_is_array(text: Column) -> Column:
    """For text that parses as JSON: it is an array."""
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\["), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level key, NULL when missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    return json_type(field(v, name))


def int32_field(v: Column, name: str) -> Column:
    """A JSON integer within the signed 32-bit range, else NULL."""
    return F.when(field_type(v, name) == "BIGINT",
                  F.try_variant_get(v, f"$.{name}", "int"))


def string_field(v: Column, name: str) -> Column:
    """A JSON string exactly as sent, else NULL."""
    return F.when(field_type(v, name) == "STRING",
                  F.variant_get(v, f"$.{name}", "string"))


def text_field(v: Column, name: str) -> Column:
    """Strings as sent, numbers and booleans as their JSON text, else NULL."""
    return F.try_variant_get(v, f"$.{name}", "string")


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 date-time text as a UTC timestamp; impossible dates are NULL.

    A text without a zone is read as UTC (the session zone).
    """
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text))


def event_timestamp(v: Column, name: str = "timestamp") -> Column:
    """ISO-8601 string or integer epoch seconds, else NULL."""
    kind = field_type(v, name)
    seconds = F.try_variant_get(v, f"$.{name}", "bigint")
    return (F.when(kind == "STRING",
                   iso_timestamp(F.variant_get(v, f"$.{name}", "string")))
            .when((kind == "BIGINT") & seconds.between(_MIN_EPOCH, _MAX_EPOCH),
                  F.timestamp_seconds(seconds)))
