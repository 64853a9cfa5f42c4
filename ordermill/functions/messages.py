"""Order messages: flat UTF-8 JSON objects, one order each, with no key.

Decoding is strict about JSON types, because Spark's ``from_json`` would turn a
number into text for a string field.  The value is parsed once into a VARIANT
and each field's JSON type is checked with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.clock import wall_clock_text
from ordermill.schemas import MESSAGE_ORDER_SCHEMA

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Reasons a message cannot become an order, in the order they are tested.
NULL_VALUE, BAD_UTF8, NOT_JSON, INCOMPLETE = "null_value", "bad_utf8", "not_json", "incomplete"


def value_text(value: str | Column = "value") -> Column:
    """The value decoded as UTF-8; NULL when NULL or not valid UTF-8."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _field_type(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def _is_text(variant: Column, name: str) -> Column:
    return _field_type(variant, name) == F.lit("STRING")


def _is_integer(variant: Column, name: str) -> Column:
    return _field_type(variant, name).isin(*_INTEGER_TYPES)


def _is_number(variant: Column, name: str) -> Column:
    t = _field_type(variant, name)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _time(variant: Column, name: str) -> Column:
    text = F.try_variant_get(variant, f"$.{name}", "string")
    ok = _is_text(variant, name) & text.rlike(TIME_PATTERN)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def with_json_object(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``value_text``, ``_v``, its parsed JSON, and ``_obj``, whether the text is exactly one JSON object.

    If an object gives a name twice, the last value counts; for that, the session
    setting ``spark.sql.variant.allowDuplicateKeys`` is switched on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a complete value.  Inside an array, and
    # followed by the text's own checksum, a value with anything after it fails.
    check = F.crc32("value_text")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value_text"), F.lit(","), check.cast("string"), F.lit("]")))
    variant = F.when(F.try_variant_get(F.col("_list"), "$[1]", "bigint") == check,
                     F.try_variant_get(F.col("_list"), "$[0]", "variant"))
    return (df.withColumn("value_text", value_text(value)).withColumn("_list", listed).withColumn("_v", variant)
            .withColumn("_obj", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))).drop("_list"))


def parse_order_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``value_text``, ``reason`` and the parsed order fields.

    ``reason`` is NULL for a complete order, else the first that applies of
    ``null_value``, ``bad_utf8``, ``not_json`` and ``incomplete``.  The text must
    be one JSON object with nothing but JSON white space around it.  A complete
    order has string ``user_mail``, ``status`` and ``city``, an integer
    ``good_count`` in the range of INT, a numeric ``amount`` and ``create_time``/``update_time`` as
    ``yyyy-MM-dd HH:mm:ss`` text, none NULL; ``creator_id`` is an integer or
    NULL.  Extra fields are ignored.  Parsed fields are NULL unless complete.
    If an object gives a name twice, the last value counts; for that, the session
    setting ``spark.sql.variant.allowDuplicateKeys`` is switched on.
    """
    v = F.col("_v")
    creator_t = _field_type(v, "creator_id")
    complete = (_is_text(v, "user_mail") & _is_text(v, "status") & _is_text(v, "city")
                & _is_integer(v, "good_count") & F.try_variant_get(v, "$.good_count", "int").isNotNull()
                & _is_number(v, "amount")
                & F.col("_create").isNotNull() & F.col("_update").isNotNull()
                & (creator_t.isNull() | creator_t.isin("VOID", *_INTEGER_TYPES)))
    reason = (F.when(F.col(value).isNull(), F.lit(NULL_VALUE))
              .when(F.col("value_text").isNull(), F.lit(BAD_UTF8))
              .when(~F.col("_obj"), F.lit(NOT_JSON))
              .when(~F.coalesce(F.col("_complete"), F.lit(False)), F.lit(INCOMPLETE)))
    ok = F.col("reason").isNull()
    parsed = (with_json_object(df, value)
              .withColumn("_create", _time(v, "create_time"))
              .withColumn("_update", _time(v, "update_time"))
              .withColumn("_complete", complete)
              .withColumn("reason", reason)
              .select(*df.columns, "value_text", "reason",
                      *[_field(v, f, ok) for f in MESSAGE_ORDER_SCHEMA.fields]))
    return materialized(parsed)


def materialized(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters stay above the parse.

    A filter on ``reason`` would otherwise be pushed below the projections,
    and Catalyst would substitute the JSON parse into the condition once for
    every field check.  Filters are never pushed below a generator's output.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _field(v: Column, field, ok: Column) -> Column:
    """A parsed field of a complete order, typed by the declared message schema."""
    if field.name == "create_time":
        value = F.col("_create")
    elif field.name == "update_time":
        value = F.col("_update")
    else:
        value = F.try_variant_get(v, f"$.{field.name}", field.dataType.simpleString())
    return F.when(ok, value).alias(field.name)


JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def numbers_from_text(messages: DataFrame, fields: tuple[str, ...] = ("good_count", "amount", "creator_id")) -> DataFrame:
    """The messages of which a JSON string in one of ``fields`` is wholly a number, with that number in its place in ``value``.

    The number is added at the end of the object, where it counts instead of the
    earlier value of the same name; the rest of the text stays as it was sent.
    """
    parsed = with_json_object(messages)
    added = []
    for name in fields:
        text = F.try_variant_get(F.col("_v"), f"$.{name}", "string")
        added.append(F.when(_is_text(F.col("_v"), name) & text.rlike(JSON_NUMBER), F.concat(F.lit(f', "{name}": '), text)))
    found = materialized(parsed.withColumn("_added", F.when(F.col("_obj"), F.concat_ws("", *added))).select(*messages.columns, "value_text", "_added"))
    open_end = F.regexp_replace("value_text", r"\}[ \t\r\n]*\z", "")
    return (found.filter("_added != ''").withColumn("value", F.encode(F.concat(open_end, "_added", F.lit("}")), "UTF-8"))
            .select(*messages.columns))


def encode_order_json(df: DataFrame, columns: list[str]) -> Column:
    """One flat JSON object per row, timestamps as ``yyyy-MM-dd HH:mm:ss`` text.

    NULL columns are left out of the object, which reads back as NULL.  A NaN
    amount is written as the ``NaN`` token, which Spark's JSON reader accepts.
    """
    fields = []
    for name in columns:
        dtype = df.schema[name].dataType.typeName()
        col = F.col(name)
        if dtype in ("timestamp_ntz", "timestamp"):
            col = wall_clock_text(col)
        fields.append(col.alias(name))
    return F.to_json(F.struct(*fields))
