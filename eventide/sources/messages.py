"""Decoding of tagged JSON messages into one flat row of three variants.

A message value is accepted when it is exactly one JSON object (blanks
around it allowed) whose ``type`` names a variant, with that variant's
required fields present and of the right JSON type:

* ``SampleBean``: ``first`` string, ``second`` int, ``third`` time;
* ``SampleBean2``: the same plus ``fourth`` int;
* ``SampleBean3``: ``first`` int.

An int is a JSON integer within 32 bits; a time is text
``yyyy-MM-ddTHH:mm[:ss[.fraction up to 9 digits]]`` with ``Z`` or
``+HH:MM``/``-HH:MM``. Other fields are ignored. Decoding uses Spark's
variant type, which keeps JSON types apart (``7`` is not ``"7"``), on the
JVM. Rejects carry a reason: ``json``, ``tag`` or ``field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.staging import computed_once

# The variant names and the tag field that selects among them.
TAG_FIELD = "type"
VARIANTS = ("SampleBean", "SampleBean2", "SampleBean3")

TIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

DECODED_COLUMNS = ["type", "first_str", "first_int", "second", "third", "third_offset", "fourth"]


def _single_object(value: Column) -> Column:
    """True when ``value`` is exactly one JSON object.

    The parser stops after the first complete value and ignores what
    follows, so the text is also parsed inside two array shells: ``[v]`` must
    hold one element and ``[v,0]`` two. Text after the object breaks one of
    the two.
    """
    doc = F.try_parse_json(value)
    one = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))
    size_one = F.try_variant_get(one, "$", "array<variant>")
    size_two = F.try_variant_get(two, "$", "array<variant>")
    return F.coalesce(
        F.schema_of_variant(doc).startswith("OBJECT")
        & (F.size(size_one) == 1) & (F.size(size_two) == 2), F.lit(False))


def _kind(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))


def _int_field(doc: Column, field: str) -> Column:
    n = F.try_variant_get(doc, f"$.{field}", "bigint")
    ok = (_kind(doc, field) == "BIGINT") & n.between(INT32_MIN, INT32_MAX)
    return F.when(ok, n.cast("int"))


def _str_field(doc: Column, field: str) -> Column:
    return F.when(_kind(doc, field) == "STRING", F.try_variant_get(doc, f"$.{field}", "string"))


def offset_time(text: Column) -> tuple[Column, Column]:
    """(UTC instant truncated to microseconds, offset text) of a time text."""
    ok = text.rlike(TIME_TEXT)
    base = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})", 1)
    secs = F.regexp_extract(text, r"^.{16}:(\d{2})", 1)
    frac = F.regexp_extract(text, r"^.{19}\.(\d{1,9})", 1)
    offset = F.regexp_extract(text, r"(Z|[+-]\d{2}:\d{2})\z", 1)
    norm = F.concat(base, F.lit(":"), F.when(secs == "", F.lit("00")).otherwise(secs), F.lit("."),
                    F.rpad(F.substring(frac, 1, 6), 6, "0"), offset)
    written = F.when(F.substring(offset, 2, 5) == "00:00", "Z").otherwise(offset)
    instant = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, instant), F.when(ok & instant.isNotNull(), written)


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded variant columns and ``reason`` (NULL when accepted)."""
    value = F.col(value_col)
    doc = F.try_parse_json(value)
    tag = _str_field(doc, TAG_FIELD)
    third_text = _str_field(doc, "third")
    third, third_offset = offset_time(third_text)
    staged = messages.select(
        "*", _single_object(value).alias("_object"), tag.alias("type"),
        _str_field(doc, "first").alias("_first_s"), _int_field(doc, "first").alias("_first_i"),
        _int_field(doc, "second").alias("_second"), third.alias("_third"),
        third_offset.alias("_third_offset"), _int_field(doc, "fourth").alias("_fourth"))
    t = F.col("type")
    bean12 = t.isin("SampleBean", "SampleBean2")
    fields_ok = (F.when(bean12, F.col("_first_s").isNotNull() & F.col("_second").isNotNull()
                        & F.col("_third").isNotNull()
                        & ((t == "SampleBean") | F.col("_fourth").isNotNull()))
                 .otherwise(F.col("_first_i").isNotNull()))
    reason = (F.when(~F.col("_object"), F.lit("json"))
              .when(t.isNull() | ~t.isin(*VARIANTS), F.lit("tag"))
              .when(~fields_ok, F.lit("field")))
    return computed_once(staged.select(
        *messages.columns,
        F.when(F.col("_object"), t).alias("type"),
        F.when(bean12, F.col("_first_s")).alias("first_str"),
        F.when(t == "SampleBean3", F.col("_first_i")).alias("first_int"),
        F.when(bean12, F.col("_second")).alias("second"),
        F.when(bean12, F.col("_third")).alias("third"),
        F.when(bean12, F.col("_third_offset")).alias("third_offset"),
        F.when(t == "SampleBean2", F.col("_fourth")).alias("fourth"),
        reason.alias("reason")))


def first_as_text() -> Column:
    """The ``first`` field as text: the string, or the integer in decimal."""
    return F.coalesce(F.col("first_str"), F.col("first_int").cast("string"))
