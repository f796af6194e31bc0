"""JSON decoding and event schema checks as Spark column expressions.

Everything here runs inside the JVM (variant parsing, ``from_json``), so the
checks stay in whole-stage code generation and never call Python per row.

Decoding follows strict JSON: a payload decodes only when its bytes are UTF-8
and its text is exactly one JSON value with optional JSON white space around
it. ``try_parse_json`` already rejects NaN, Infinity and repeated object keys
but accepts trailing text after a complete value. Parsing the text wrapped as
``[text]`` and as ``{"v":text}`` rejects every tail: no tail can close both an
array and an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The closed raw payment event schema: its six keys and the accepted devices.
RAW_EVENT_FIELDS = ("event_id", "user_id", "amount", "device_type", "country", "timestamp")
DEVICE_TYPES = ("mobile", "web", "tablet")
COUNTRY_MIN_CHARS = 2
COUNTRY_MAX_CHARS = 3

# Rejection rules of the raw event schema, in the order they are checked.
RAW_RULES = (
    "not_utf8",
    "not_json",
    "not_object",
    "missing_field",
    "extra_field",
    "bad_event_id",
    "bad_user_id",
    "bad_amount",
    "bad_device_type",
    "bad_country",
    "bad_timestamp",
)

# Field kinds read from a variant's schema string.
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BOOLEAN, VOID (JSON null), a number type,
    OBJECT<...> or ARRAY<...>; null when the variant itself is null (absent)."""
    return F.call_function("schema_of_variant", v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(variant_kind(v).rlike(_NUMBER_KIND), F.lit(False))


def is_json_boolean(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("BOOLEAN"), F.lit(False))


def variant_as(v: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name))


def strict_parse(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else null.

    Two parses suffice: when both ``[text]`` and ``{"v":text}`` parse, no tail
    follows the value, and the value is read back out of the second parse."""
    as_item = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), text, F.lit("}")))
    value = F.call_function("try_variant_get", as_member, F.lit("$.v"), F.lit("variant"))
    return F.when(as_member.isNotNull() & as_item.isNotNull(), value)


def is_utf8(value: Column) -> Column:
    return F.call_function("is_valid_utf8", value)


def decode_payload(value: Column, utf8: Column) -> Column:
    """Variant of a binary payload that is UTF-8 and exactly one JSON value."""
    return F.when(utf8, strict_parse(value.cast("string")))


def decode_outcome(utf8: Column, parsed: Column) -> Column:
    """``unknown`` for bytes that are not UTF-8, ``json_decode`` for text that
    is not exactly one JSON value, else ``decoded``."""
    return (
        F.when(~utf8, F.lit("unknown"))
        .when(parsed.isNull(), F.lit("json_decode"))
        .otherwise(F.lit("decoded"))
    )


def as_object(parsed: Column) -> Column:
    """The variant as a map of its top-level members; null unless an object."""
    return variant_as(parsed, "map<string,variant>")


def raw_event_parts(obj: Column) -> list[dict[str, Column]]:
    """Stages of per-field columns for a raw event's member map, each stage
    computed once and referenced by the next: the field variants
    (``_f_<name>``), their JSON kinds (``_k_<name>``), then the typed values
    (``_v_<name>``; strings only when the JSON value is a string, amount only
    when it is a number)."""
    fields = {f"_f_{n}": obj[n] for n in RAW_EVENT_FIELDS}
    kinds = {f"_k_{n}": variant_kind(F.col(f"_f_{n}")) for n in RAW_EVENT_FIELDS}
    values = {}
    for n in RAW_EVENT_FIELDS:
        kind = F.col(f"_k_{n}")
        if n == "amount":
            values[f"_v_{n}"] = F.when(kind.rlike(_NUMBER_KIND), variant_as(F.col(f"_f_{n}"), "double"))
        else:
            values[f"_v_{n}"] = F.when(kind == F.lit("STRING"), variant_as(F.col(f"_f_{n}"), "string"))
    return [fields, kinds, values]


def raw_event_checks(parsed: Column, obj: Column, country_max: int | None = COUNTRY_MAX_CHARS) -> dict[str, Column]:
    """Boolean column per raw schema rule (true = rule broken), over the
    columns of :func:`raw_event_parts`. Field rules apply only to objects and
    only to present fields. ``country_max`` None accepts country names of any length."""
    is_obj = obj.isNotNull()
    present = {n: F.col(f"_f_{n}").isNotNull() for n in RAW_EVENT_FIELDS}
    value = {n: F.col(f"_v_{n}") for n in RAW_EVENT_FIELDS}
    n_present = sum((F.when(present[n], 1).otherwise(0) for n in RAW_EVENT_FIELDS), F.lit(0))

    country_ok = F.length(value["country"]) >= COUNTRY_MIN_CHARS
    if country_max is not None:
        country_ok = country_ok & (F.length(value["country"]) <= country_max)

    def broken(name: str, ok: Column) -> Column:
        return is_obj & present[name] & ~F.coalesce(ok, F.lit(False))

    return {
        "not_object": parsed.isNotNull() & ~is_obj,
        "missing_field": is_obj & (n_present < len(RAW_EVENT_FIELDS)),
        "extra_field": is_obj & (F.size(obj) > n_present),
        "bad_event_id": broken("event_id", F.length(value["event_id"]) >= 1),
        "bad_user_id": broken("user_id", F.length(value["user_id"]) >= 1),
        "bad_amount": broken("amount", value["amount"] >= 0),
        "bad_device_type": broken("device_type", value["device_type"].isin(*DEVICE_TYPES)),
        "bad_country": broken("country", country_ok),
        "bad_timestamp": broken("timestamp", value["timestamp"].isNotNull()),
    }


_PYTHON_JSON = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_object_fields(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse ``text`` as one JSON object into a struct of variant fields.

    Unlike ``try_parse_json`` this accepts NaN and Infinity, as files written by
    Python's JSON encoder contain them, but no other spelling of either and no
    single quotes. Returns a struct with ``ok`` (text is
    exactly one JSON object) and ``v`` (the fields as variants, null when
    absent).
    """
    inner = ", ".join(f"`{f}` variant" for f in fields)
    schema = f"v struct<{inner}>, _corrupt string"
    parsed = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        schema,
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", **_PYTHON_JSON},
    )
    # Text after the object can still close the first wrapping, but not this one as well.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_none:int>>", _PYTHON_JSON)
    # The parser also takes INF and +Infinity. Few texts have such letters at all, and fewer outside their strings.
    bare = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    misspelt = F.when(text.contains("INF") | text.contains("+Inf"), bare.rlike(r"INF|\+Inf")).otherwise(F.lit(False))
    ok = ~misspelt & parsed.isNotNull() & parsed["_corrupt"].isNull() & parsed["v"].isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))
    return F.struct(ok.alias("ok"), parsed["v"].alias("v"))
