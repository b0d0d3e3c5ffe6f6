"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_object(value: str, schema: T.StructType) -> Column:
    """The text as a struct if it is exactly one JSON object, else NULL.

    A parser of single values stops after the first one.  The text is therefore
    read as the first of two array elements; the second names the text's hash,
    which the text cannot hold itself.  Anything that follows the object, a
    closing bracket included, hides or moves that second element.
    """
    mark = F.xxhash64(F.lit("end"), value).cast("string")
    text = F.concat(F.lit("["), F.col(value), F.lit(',{"_end":"'), mark, F.lit('"}]'))
    parsed = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.StringType())])))
    whole = F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["_end"] == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def json_type(value: Column) -> Column:
    """STRING, BOOLEAN, BIGINT, DECIMAL(p,s), ... of a VARIANT value."""
    return F.schema_of_variant(value)
