"""Column expressions that encode and decode message values.

A text record is the UTF-8 JSON object ``{"content": <string>}`` (extra fields ignored); a lemma
record is ``{"lemmas": [<string>, ...]}``.  Plain-string values carry the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_OFFLOADED = "offloaded"
STATUS_UNDECODABLE = "undecodable"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def text_record_content(value: Column) -> Column:
    """``content`` of a valid text record, else null (bad bytes, not JSON, not an object, not a string).

    The parser stops at the end of the first JSON value, so the record is parsed inside an array and inside an
    object: whatever follows it breaks one of the two or adds an element to the array.
    """
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<STRUCT<content: VARIANT>>", _STRICT)
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v STRUCT<content: VARIANT>", _STRICT)
    # A lambda's argument is evaluated once, so the record isn't parsed again for its second use.
    strings = F.transform(F.array(inside["v"]["content"]), lambda field: F.when(
        F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string")))
    return F.when(F.size(alone) == 1, F.get(strings, F.lit(0)))


def encode_text_record(content: Column) -> Column:
    """A text record as UTF-8 JSON bytes."""
    return F.to_json(F.struct(content.alias("content"))).cast("binary")


def encode_lemma_record(lemmas: Column) -> Column:
    """A lemma record as UTF-8 JSON bytes; the list keeps order and repeats."""
    return F.to_json(F.struct(lemmas.alias("lemmas"))).cast("binary")


def decode_lemma_record(value: Column) -> Column:
    """The ``lemmas`` list of a lemma record, else null."""
    return F.from_json(value.cast("string"), "lemmas ARRAY<STRING>").getField("lemmas")


def decode_status(value: Column, value_uri: Column) -> Column:
    """'offloaded' when the value lives in the object store, 'ok' for a text record, else 'undecodable'."""
    return (
        F.when(value.isNull() & value_uri.isNotNull(), F.lit(STATUS_OFFLOADED))
        .when(text_record_content(value).isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_UNDECODABLE))
    )
