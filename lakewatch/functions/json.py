"""Strict JSON decoding with a declared schema, never inference.

``from_json`` stops reading once it has a complete value, so text after an
object goes unnoticed, and it converts some wrongly typed fields.  Here the
text is parsed as the first element of an array that ends with a marker: the
marker is reached, in second place, only if the text is exactly one value.
A wrongly typed field is NULL while the others survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_end_of_text"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# Text that may have been another JSON type; the parser hands an unquoted NaN over in quotes.
_DOUBTFUL = r"""^(-?[0-9]|true$|false$|[\[{"])"""
_OTHER_TYPES = ("double", "boolean", "array<string>", "map<string,string>")


def parse_marked(text: Column, schema: T.StructType) -> Column:
    """``text`` and the end marker as an array; read it with ``only_object``."""
    fields = T.StructType([*schema.fields, T.StructField(_MARKER, T.BooleanType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":true}}]')), T.ArrayType(fields), _STRICT)


def only_object(marked: Column) -> Column:
    """The object's fields, or NULL unless the text was one complete JSON object."""
    whole = (F.size(marked) == 2) & F.get(marked, F.lit(1)).getField(_MARKER) & F.get(marked, F.lit(0)).isNotNull()
    return F.when(whole, F.get(marked, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (``NaN`` counts as a number); never NULL."""
    return only_object(parse_marked(text, T.StructType([]))).isNotNull()


def field_as_typed(text: Column, name: str, value: Column, kind: T.DataType) -> Column:
    """``value``, read from the object ``text``, or NULL if the field had another JSON type.

    The parser turns a quoted "NaN" into a number, and any JSON value into
    text.  Only values that can have come about that way are looked up again,
    by the same parser, so whatever else the object holds makes no difference.
    """
    def sent_as(other: str) -> Column:
        return F.from_json(text, f"`{name}` {other}", _STRICT).getField(name)

    if isinstance(kind, T.StringType):
        return F.when(~value.rlike(_DOUBTFUL) | F.coalesce(*(sent_as(other).cast("string") for other in _OTHER_TYPES)).isNull(), value)
    if isinstance(kind, T.DoubleType):
        doubtful = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        return F.when(~F.coalesce(doubtful, F.lit(False)) | sent_as("string").startswith('"'), value)
    return value
