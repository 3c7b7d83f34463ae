"""Expressions over the parsed weather payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON as its standard has it: only double quotes, and no NaN or Infinity.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """True when the whole text is one valid JSON value, of any size; NULL counts as invalid.

    The text is read as the only field of an object, by the strict rules. Text that closes
    the object early fails as the only value of an array.
    """
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, broken string", STRICT | {"columnNameOfCorruptRecord": "broken"})
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(field["broken"].isNull() & alone, F.lit(False))


def text_value(value: Column) -> Column:
    """A JSON value if it is text, otherwise NULL: a number or an object isn't read as text."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _untyped_text(kind: T.DataType) -> T.DataType:
    """The type with every text field left as the JSON value that stands there."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_text(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.struct(*[_typed_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _typed_text(x, kind.elementType))
    return text_value(value) if isinstance(kind, T.StringType) else value


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Read JSON text into a struct; a value that doesn't fit its field's type makes only that field NULL.

    Every field is NULL when the text as a whole isn't valid JSON. ``from_json`` alone keeps the
    fields that it read before a text breaks off, and takes any value for text.
    """
    parsed = F.from_json(F.when(is_json(text), text), _untyped_text(schema), STRICT)
    # As an element of an array the text is parsed once, not once for each field that is used.
    return F.get(F.transform(F.array(parsed), lambda x: _typed_text(x, schema)), 0)


def primary_condition(weather: Column, field: str) -> Column:
    """A field of the first element of the ``weather`` array; later elements are ignored.

    NULL when the array is empty or absent (``get`` does not fail out of range).
    """
    return F.get(weather, 0)[field]
