"""JSON codecs for ticks and raw exchange trades, as column expressions.

Decoding is permissive: a bad message never fails a job. Undecodable text
yields all-null tick fields, a field of the wrong JSON type yields null for
that field, and a ``corrupt`` flag records both cases so the message can be
set aside for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Closes the array that a payload is parsed in; see :func:`_object`.
_END = "~end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Decimal number text accepted for trade price and quantity (white space
# around it is ignored), plus the IEEE special values.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
SPECIAL_NUMBER_TEXT = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"

_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payload_text(value: Column) -> Column:
    """Message payload as text: binary payloads are UTF-8."""
    return value.cast("string")


def _object(text: Column, fields: tuple[str, ...]) -> Column:
    """An array of one element: the fields of the JSON object that ``text`` holds, or null.

    Spark stops reading at an object's closing brace. The text is therefore parsed
    as the first of two array elements, so anything after the brace breaks the array
    or moves its second element. Fields are VARIANT, which keeps their JSON type.
    """
    columns = ", ".join(f"{f}: VARIANT" for f in fields)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')),
                         f"array<struct<{columns}, `{_END}`: BOOLEAN>>", _STRICT)

    def first(p: Column) -> Column:
        whole = (F.size(p) == 2) & F.get(p, F.lit(1))[_END]
        return F.when(whole, F.get(p, F.lit(0)))

    return F.transform(F.array(parsed), first)


def _with_object(df: DataFrame, text: Column, fields: tuple[str, ...], keep: list[str]) -> DataFrame:
    """``keep``, the text as ``_text`` and its object as ``_object``.

    ``explode`` makes one row of each message. The optimizer moves no filter on its
    output below it, so every payload is parsed once, whatever is asked of the fields.
    """
    return df.select(*keep, text.alias("_text"), F.explode(_object(text, fields)).alias("_object"))


def _kind(v: Column) -> Column:
    """JSON type of a field; VOID when it is absent or null."""
    return F.coalesce(F.schema_of_variant(v), F.lit("VOID"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGERS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


_TICK = {"timestamp": ("string", lambda k: k == "STRING"), "symbol": ("string", lambda k: k == "STRING"),
         "price": ("double", _is_number), "quantity": ("double", _is_number),
         "trade_id": ("bigint", lambda k: k.isin(*_INTEGERS))}


def _tick(p: Column, text: Column) -> list[Column]:
    """The five tick fields and ``corrupt`` from a parsed object and its text."""
    values, corrupt = [], p.isNull() & (F.length(text) > 0)
    for name, (target, fits) in _TICK.items():
        kind = _kind(p[name])
        values.append(F.when(fits(kind), F.try_variant_get(p[name], "$", target)).alias(name))
        corrupt = corrupt | ~(fits(kind) | (kind == "VOID"))
    return [*values, F.coalesce(corrupt, F.lit(False)).alias("corrupt")]


def parse_tick(text: Column) -> Column:
    """Parse tick JSON text into a struct of the five fields and ``corrupt``.

    ``corrupt`` is true for non-empty text that is not a JSON object, or when a
    present field has the wrong JSON type; false for null, empty or ``{}``
    text and for well-typed objects, whatever keys are missing.
    """
    return F.struct(*_tick(_object(text, tuple(_TICK))[0], text))


def decode_ticks(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, the five tick fields and ``corrupt`` of each payload, see :func:`parse_tick`."""
    parsed = _with_object(df, payload_text(F.col(value)), tuple(_TICK), keep)
    return parsed.select(*keep, *_tick(F.col("_object"), F.col("_text")))


def encode_tick(timestamp: Column, symbol: Column, price: Column, quantity: Column,
                trade_id: Column) -> Column:
    """Serialise a tick as the producer publishes it: UTF-8 JSON bytes.

    Every key is present (null fields as JSON null) and non-finite numbers are
    written as the bare tokens NaN, Infinity and -Infinity.
    """
    text = F.to_json(
        F.struct(timestamp.alias("timestamp"), symbol.alias("symbol"), price.alias("price"),
                 quantity.alias("quantity"), trade_id.alias("trade_id")),
        {"ignoreNullFields": "false"},
    )
    bare = F.regexp_replace(text, r'"(price|quantity)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return F.encode(bare, "UTF-8")


def _number(kind: str, value: str) -> Column:
    """The number that a JSON number or a text holds, else null; its JSON type and VARIANT are given."""
    text = F.try_variant_get(value, "$", "string")
    readable = text.rlike(DECIMAL_TEXT) | text.rlike(SPECIAL_NUMBER_TEXT)
    from_text = F.when(readable, F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))
    return F.when(_is_number(F.col(kind)), F.try_variant_get(value, "$", "double")).when(F.col(kind) == "STRING", from_text)


def decode_trades(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """Parse raw exchange trade messages: ``keep`` columns plus ``price``,
    ``quantity`` and ``trade_id`` (null unless usable) and ``reason``: null for
    a usable trade, else the first of ``empty``, ``not_json``,
    ``missing_field`` and ``bad_number`` that applies.
    """
    keys = ("p", "q", "t")
    typed = _with_object(df, F.col(value), keys, keep).select(
        *keep, "_text", "_object", *(F.col("_object")[k].alias(f"_{k}") for k in keys),
        *(_kind(F.col("_object")[k]).alias(f"_{k}_kind") for k in keys))
    trade_id = F.when(F.col("_t_kind").isin(*_INTEGERS), F.try_variant_get("_t", "$", "bigint"))
    read = {"price": _number("_p_kind", "_p"), "quantity": _number("_q_kind", "_q"), "trade_id": trade_id}
    missing = (F.col("_p_kind") == "VOID") | (F.col("_q_kind") == "VOID") | (F.col("_t_kind") == "VOID")
    # Several fields need each number and the reason: a second explode keeps them computed once.
    numbers = typed.select(*keep, F.explode(F.array(F.struct(
        *(c.alias(name) for name, c in read.items()), missing.alias("missing"), F.col("_object").isNull().alias("not_json"),
        (F.col("_text").isNull() | F.col("_text").rlike(r"^\s*$")).alias("empty")))).alias("_trade"))
    trade = F.col("_trade")
    unread = trade["price"].isNull() | trade["quantity"].isNull() | trade["trade_id"].isNull()
    reason = (F.when(trade["empty"], "empty").when(trade["not_json"], "not_json")
              .when(trade["missing"], "missing_field").when(unread, "bad_number"))
    return numbers.select(*keep, *(F.when(~unread, trade[name]).alias(name) for name in read), reason.alias("reason"))


def decode_trade_time(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """``keep`` and ``traded_ms``, the exchange's trade time in epoch milliseconds (key ``T``).

    Null where the message is no JSON object or holds no whole number from 0 to the end of year 9999.
    """
    time = F.col("_object")["T"]
    millis = F.when(_kind(time).isin(*_INTEGERS), F.try_variant_get(time, "$", "bigint"))
    return _with_object(df, F.col(value), ("T",), keep).select(
        *keep, F.when(millis.between(0, 253_402_300_799_999), millis).alias("traded_ms"))
