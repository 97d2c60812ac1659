"""Decoding of wire messages (a JSON object with 13 fields) into typed columns.

Two decoders exist because two consumers of the topic accept different input:

* ``strict``: what the rollup streams accept. The value must be one standard
  JSON object with all 13 fields present, non-null and of the right JSON kind;
  numbers must be integers written without fraction or exponent.
* ``lenient``: what the raw archiver accepts. Single quotes are fine, missing
  numbers become 0, missing strings null, quoted integers are read as numbers
  and a number where a string is expected is kept as its JSON text.

Both are plain column expressions (JVM-side, no Python), so decoding runs at
scan speed and is shared by batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyshop.functions.rows import project_where
from tallyshop.schema import INT32_MAX, INT32_MIN, MESSAGE_FIELDS

_INT64_TEXT = r"^-?[0-9]{1,19}$"
# A value that starts with "{" and ends with "}", give or take white space.
_BRACED = r"(?s)^\s*\{.*\}\s*$"
# The same without any other brace: no second object can hide in it.
_PLAIN = r"^\s*\{[^{}]*\}\s*$"


def single_object(value: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing else.

    Spark's JSON readers stop after the first complete value, so text after it (a
    second object, stray characters) must be refused separately. A value with
    inner braces is read again as the first element of an array whose second and
    last is the value's digest; only one complete value leaves the digest there.
    """
    digest = F.md5(value.cast("binary"))
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')), "array<string>", {"allowSingleQuotes": "true"})
    alone = F.coalesce((F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == digest), F.lit(False))
    return F.when(value.rlike(_PLAIN), F.lit(True)).otherwise(value.rlike(_BRACED) & alone)


def _in_int32(col: Column) -> Column:
    return col.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def _fields_and_text(kind: T.DataType) -> T.StructType:
    """All message fields read as one type, and the text of a value that can't be read."""
    return T.StructType([*(T.StructField(name, kind) for name, _ in MESSAGE_FIELDS), T.StructField("_corrupt_record", T.StringType())])


# ---------------------------------------------------------------- strict

_STRICT_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def strict_columns(value: Column, product_id_32bit: bool = False) -> tuple[dict[str, Column], Column]:
    """Typed fields and a validity flag for the strict decoder.

    The value is parsed once, each known field into a VARIANT; unknown fields are
    skipped, however often they occur. A field is valid when its JSON kind is
    right: integers are stored as BIGINT in a variant, while 3.0 becomes a
    DECIMAL, 3e0 a DOUBLE and numbers beyond 64 bits a wide DECIMAL, so
    ``schema_of_variant`` tells them apart. Single quotes, truncation, empty
    and blank text fail to parse; arrays, scalars and ``null`` have no fields.
    """
    parsed = F.from_json(value, _fields_and_text(T.VariantType()), _STRICT_OPTIONS)
    fields: dict[str, Column] = {}
    checks: list[Column] = [single_object(value), parsed["_corrupt_record"].isNull()]
    for name, kind in MESSAGE_FIELDS:
        sub = parsed[name]
        json_kind = F.schema_of_variant(sub)
        if kind == "string":
            fields[name] = F.try_variant_get(sub, "$", "string")
            checks.append(json_kind == F.lit("STRING"))
        else:
            as_long = F.try_variant_get(sub, "$", "bigint")
            ok = (json_kind == F.lit("BIGINT")) & as_long.isNotNull()
            if kind == "int" or (name == "productId" and product_id_32bit):
                ok = ok & _in_int32(as_long)
            checks.append(ok)
            fields[name] = as_long.try_cast("int") if kind == "int" else as_long
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return fields, F.coalesce(valid, F.lit(False))


def decode_strict(messages: DataFrame, value_col: str = "value", keep=("topic", "kafka_partition", "kafka_offset"),
                  product_id_32bit: bool = False) -> DataFrame:
    """Rows whose value satisfies the strict message schema, with the 13 typed fields.

    ``keep`` columns are carried through in front of the fields.
    """
    fields, valid = strict_columns(F.col(value_col), product_id_32bit)
    return project_where(messages, [*[F.col(k) for k in keep], *[c.alias(n) for n, c in fields.items()]], valid)


# ---------------------------------------------------------------- lenient


def lenient_columns(value: Column) -> tuple[dict[str, Column], Column]:
    """Typed fields and a "decodes" flag for the lenient decoder.

    The value is read with ``from_json`` into all-string fields (single quotes
    allowed). A number read into a string field comes back as its JSON text,
    so a numeric field decodes when that text is a whole number in range;
    3.0, 3.5 and 3e0 come back as decimals and fail.
    """
    parsed = F.from_json(
        value,
        _fields_and_text(T.StringType()),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "true"},
    )
    ok = (
        value.isNotNull()
        & single_object(value)
        & parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
    )
    fields: dict[str, Column] = {}
    for name, kind in MESSAGE_FIELDS:
        text = parsed[name]
        if kind == "string":
            fields[name] = text
            continue
        as_long = F.when(text.rlike(_INT64_TEXT), text.try_cast("bigint"))
        in_range = as_long.isNotNull()
        if kind == "int":
            in_range = in_range & _in_int32(as_long)
        ok = ok & (text.isNull() | in_range)
        typed = F.coalesce(as_long, F.lit(0).cast("bigint"))
        fields[name] = typed.try_cast("int") if kind == "int" else typed
    return fields, F.coalesce(ok, F.lit(False))


def decode_lenient(messages: DataFrame, value_col: str = "value",
                   keep=("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """Rows whose value the lenient decoder accepts, with the 13 typed fields."""
    fields, ok = lenient_columns(F.col(value_col))
    return project_where(messages, [*[F.col(k) for k in keep], *[c.alias(n) for n, c in fields.items()]], ok)
