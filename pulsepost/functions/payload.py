"""Classification of raw message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pulsepost.schemas import STRICT_JSON


def payload_text(value) -> Column:
    """Message bytes as UTF-8 text."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def one_object(text: Column, schema: StructType) -> Column:
    """The text as an array that holds its JSON object under ``schema``, or NULL if it isn't exactly one object.

    Spark's JSON functions stop after the first value. Here the text stands in
    an array before an end mark, so anything that follows the object, or a second
    one, moves or breaks the mark.
    """
    marked = StructType([*schema.fields, StructField("_end", IntegerType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), ArrayType(marked), STRICT_JSON)


def payload_problem(value) -> Column:
    """Why a payload cannot be decoded as one JSON object, or NULL when it can.

    'null' for a NULL payload, 'empty' for zero bytes, 'not_json' when the text
    is not one strict JSON value (truncated text, single quotes, None, text after
    the value), and 'not_object' for a valid array, number, string or null literal.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = payload_text(v)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',"_end"]')), "array<string>", STRICT_JSON)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == "_end"), F.lit(False)), F.lit("not_json"))
        .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
    )
