"""Broker message payloads: UTF-8 JSON, sometimes encoded twice as a JSON string.

Decoding never raises: text that is not a JSON object yields null fields and a flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.functions.numbers import plain_double
from barrelcast.functions.text import strip_ws, with_value
from barrelcast.functions.times import event_time, message_time

# Field names of an FX quote message, as published.
FX_CURRENCY = "Mata Uang"
FX_UNITS = "Nilai"
FX_SELL = "Kurs Jual"
FX_BUY = "Kurs Beli"
FX_MID = "Middle Rate"
FX_DATE = "Tanggal"
FX_FIELDS = [FX_CURRENCY, FX_UNITS, FX_SELL, FX_BUY, FX_MID, FX_DATE]

TICK_FIELDS = ["timestamp", "price"]


def payload_text(value: Column) -> Column:
    """Kafka value bytes as UTF-8 text."""
    return value.cast("string")


def _json_value(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; null if it holds anything besides or has errors.

    The parser stops after the first value. As an array's first item, followed by a number that depends
    on the text and ends the array, the text must end where its value ends.
    """
    mark = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def value(items: Column) -> Column:
        whole = (F.try_variant_get(items, "$[1]", "bigint") == mark) & F.try_variant_get(items, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))

    return with_value(framed, value)


def unwrap(text: Column) -> Column:
    """A struct of the object that a message holds: ``found`` (a variant), ``encoding`` and ``content`` (its text).

    ``encoding`` is ``plain`` for a JSON object, ``double`` for a JSON string whose
    text is an object, and ``invalid`` otherwise, when the others are null.
    """
    def described(encoding: str, content: Column) -> Column:
        def fields(found: Column) -> Column:
            valid = found.isNotNull()
            return F.struct(
                found.alias("found"), F.when(valid, encoding).otherwise("invalid").alias("encoding"), F.when(valid, content).alias("content")
            )

        return with_value(F.when(content.rlike(r"^\s*\{"), _json_value(content)), fields)

    quoted = F.coalesce(text.rlike(r'^\s*"'), F.lit(False))
    inner = F.try_variant_get(_json_value(text), "$", "string")
    return F.when(quoted, with_value(inner, lambda content: described("double", content))).otherwise(described("plain", text))


def has_field(found: Column, name: str) -> Column:
    """Whether an object has a field of exactly this name; a field that holds JSON null counts."""
    return F.try_variant_get(found, f'$["{name}"]', "variant").isNotNull()


def text_field(found: Column, name: str) -> Column:
    """A field's value if it is JSON text; numbers and other types are null."""
    value = F.try_variant_get(found, f'$["{name}"]', "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(found, f'$["{name}"]', "string"))


def json_fields(found: Column, fields: list[str]) -> Column:
    """Struct of an object's named fields as text; decimal numbers keep all their digits."""
    return F.struct(*[F.try_variant_get(found, f'$["{name}"]', "string").alias(name) for name in fields])


def evaluate_once(df: DataFrame, keep: list[str], exprs: dict[str, Column]) -> DataFrame:
    """Add ``exprs`` as columns computed once per row.

    Catalyst would otherwise inline a struct-valued expression into every field and
    filter that reads it (and split one JSON parse into one parse per field). A
    one-element ``inline`` generator is a boundary it does not inline through.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def typed_tick_fields(ts_text: Column, p_text: Column) -> dict[str, Column]:
    """Event time (microseconds, UTC) and decimal price from the two field texts."""
    return {"event_time": event_time(ts_text), "price": strip_ws(p_text).try_cast("decimal(18,4)")}


def tick_reject_reason(invalid: Column, ts_text: Column, p_text: Column, ts: Column, price: Column) -> Column:
    """First failing check of a tick message, or null for a valid tick."""
    return (
        F.when(invalid, F.lit("not_json"))
        .when(ts_text.isNull() | p_text.isNull(), F.lit("missing_field"))
        .when(ts.isNull() | price.isNull(), F.lit("bad_value"))
    )


def typed_fx_fields(fields: Column) -> dict[str, Column]:
    """Typed quote fields from the struct of field texts; ``complete`` needs currency, mid, time."""
    currency = strip_ws(fields[FX_CURRENCY])
    mid = plain_double(fields[FX_MID])
    observed_at = message_time(fields[FX_DATE])
    complete = F.coalesce((F.length(currency) > 0) & mid.isNotNull() & observed_at.isNotNull(), F.lit(False))
    return {
        "currency": currency,
        "units": strip_ws(fields[FX_UNITS]).try_cast("decimal(18,4)"),
        "sell": plain_double(fields[FX_SELL]),
        "buy": plain_double(fields[FX_BUY]),
        "mid": mid,
        "observed_at": observed_at,
        "complete": complete,
    }


def encode_json(*cols: Column) -> Column:
    """One JSON object per row, as UTF-8 bytes ready for a message value; null fields are kept as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
