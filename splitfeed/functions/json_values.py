"""Column expressions over VARIANT values parsed from JSON text.

All functions take and return ``Column`` objects and compile to built-in Spark
expressions (no Python UDF), so they stay inside whole-stage code generation. They are
written to be safe under ANSI mode: nothing here raises on odd input, it yields NULL or
the documented default instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Epoch milliseconds that a TIMESTAMP_NTZ, which counts microseconds in 64 bits, can hold.
_MIN_MS = -9223372036854775
_MAX_MS = 9223372036854775
_DAY_MS = 86_400_000
# Ends the array that ``parse_json`` wraps around a text; no text is expected to hold it.
_END = "end of text 5f1c0e7a"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; NULL otherwise.

    ``try_parse_json`` ignores what follows the first value. Inside an array that ends in a known
    element, any such rest breaks the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.filter(F.array(wrapped), lambda w: F.try_variant_get(w, "$[1]", "string") == _END)
    return F.variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def parse_members(text: Column, *paths: str) -> Column:
    """The VARIANT of a text that is one JSON value, also if objects in it repeat a member name.

    VARIANT itself refuses repeated names. Such a text keeps only the members at ``paths`` (names separated by
    dots), each with its last value.
    """
    tree: dict = {}
    for path in sorted(paths, key=len):
        node, names = tree, path.split(".")
        for name in names[:-1]:
            node = node.setdefault(name, {})
            if node is None:
                break
        if node is not None:
            node.setdefault(names[-1], None)

    def declared(node: dict) -> str:
        return ", ".join(f"`{name.replace('`', '``')}`: {'variant' if below is None else f'struct<{declared(below)}>'}"
                         for name, below in node.items())

    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')),
                          f"array<struct<{declared(tree)}, `{_END}`: boolean>>", strict)
    whole = F.filter(F.array(wrapped), lambda w: (F.size(w) == 2) & F.get(w, F.lit(1))[_END])
    return F.coalesce(parse_json(text), F.to_variant_object(F.get(F.get(whole, F.lit(0)), F.lit(0))))


def member_path(*names: str) -> str:
    """Variant path that reads nested members by exact name, e.g. ``$["a"]["$date"]``."""
    parts = []
    for name in names:
        escaped = name.replace("\\", "\\\\").replace('"', '\\"')
        parts.append(f'["{escaped}"]')
    return "$" + "".join(parts)


def member(v: Column, *names: str) -> Column:
    """The VARIANT at a nested member; SQL NULL when absent or when a parent is not an object."""
    return F.variant_get(v, member_path(*names), "variant")


def json_type(v: Column) -> Column:
    """One of null, boolean, number, string, array, object; SQL NULL for a missing value."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "STRING", "string")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("number"))


def is_integral(v: Column) -> Column:
    """True for a JSON number written without fraction or exponent that fits 64 bits."""
    return F.coalesce(F.schema_of_variant(v).isin(*_INTEGRAL), F.lit(False))


def with_types(df, columns: dict[str, Column]):
    """Adds each VARIANT as column ``name`` and its JSON type as ``name + '_t'``.

    Staging values and types as columns keeps each one computed once: Spark does not merge
    a projection into the next when that would repeat an expensive expression.
    """
    staged = df.select("*", *[v.alias(n) for n, v in columns.items()])
    return staged.select("*", *[json_type(F.col(n)).alias(n + "_t") for n in columns])


def compact_json(v: Column) -> Column:
    """Compact JSON text of a VARIANT; SQL NULL stays NULL, JSON null gives ``null``."""
    return F.to_json(v)


def json_key(text: Column) -> Column:
    """A text that two compact JSON texts share if and only if they state the same value: 7, 7.0 and 7e0
    are one number, strings count as they stand."""
    return F.array_join(_pieces(text), "")


def same_json(a: Column, b: Column) -> Column:
    """Whether two compact JSON texts state the same value (see ``json_key``); two SQL NULLs are equal."""
    return a.eqNullSafe(b) | F.coalesce(_pieces(a) == _pieces(b), F.lit(False))


def _pieces(text: Column) -> Column:
    """Strings, numbers and signs of a JSON text, numbers in one spelling."""
    found = F.regexp_extract_all(text, F.lit(r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++)'), F.lit(1))
    # Decimals tell long integers apart, doubles numbers beyond the reach of decimals.
    return F.transform(found, lambda p: F.when(p.rlike("^-?[0-9]"), F.concat_ws(
        " ", p.try_cast("decimal(38,10)").cast("string"), (p.try_cast("double") + F.lit(0.0)).cast("string"))).otherwise(p))


def lenient_text(v: Column, t: Column | None = None) -> Column:
    """Text reading that never fails: string as is, JSON null 'null', number or boolean its
    JSON text, object or array ''. A missing member gives NULL."""
    t = json_type(v) if t is None else t
    return (F.when(t == "string", F.try_variant_get(v, "$", "string"))
            .when(t == "null", F.lit("null"))
            .when(t.isin("object", "array"), F.lit(""))
            .otherwise(F.try_variant_get(v, "$", "string")))


def strict_text(v: Column, t: Column | None = None) -> Column:
    """Text reading that keeps only scalars: NULL for JSON null, objects and arrays."""
    t = json_type(v) if t is None else t
    return F.when(t.isin("string", "number", "boolean"), F.try_variant_get(v, "$", "string"))


def lenient_long(v: Column, t: Column | None = None) -> Column:
    """64-bit integer reading that never fails: integers as is, fractional or exponent
    numbers and numeric text truncated toward zero, true 1, false 0, anything else 0."""
    t = json_type(v) if t is None else t
    number = F.try_variant_get(v, "$", "bigint")
    text = text_to_long(F.try_variant_get(v, "$", "string"))
    boolean = F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    out = (F.when(t == "number", number)
           .when(t == "string", text)
           .when(t == "boolean", boolean))
    return F.when(v.isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(out, F.lit(0).cast("bigint")))


def strict_long(v: Column, t: Column | None = None) -> Column:
    """64-bit integer reading that keeps usable values only: numbers (truncated), numeric
    text, and ``{"$numberLong": numeric text}``; NULL otherwise."""
    t = json_type(v) if t is None else t
    wrapped = member(v, "$numberLong")
    wrapped_ok = (t == "object") & (json_type(wrapped) == "string") & (
        F.size(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))) == 1)
    return (F.when(t == "number", F.try_variant_get(v, "$", "bigint"))
            .when(t == "string", text_to_long(F.try_variant_get(v, "$", "string")))
            .when(wrapped_ok, text_to_long(F.try_variant_get(wrapped, "$", "string"))))


def text_to_long(s: Column) -> Column:
    """Numeric text as a 64-bit integer, fractions and exponents truncated toward zero; NULL for
    any other text, also for such that only a programming language takes for a number."""
    s = F.trim(s)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)(\.[0-9]*)?$", 1)
    return (F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                   F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")))
            .when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"), F.coalesce(
                s.try_cast("decimal(38,18)").try_cast("bigint"), s.try_cast("double").try_cast("bigint"))))


def lenient_flag(v: Column, t: Column | None = None) -> Column:
    """Boolean reading: true for JSON true, a string equal to 'true' after trimming control
    characters and spaces (case-sensitive), or a non-zero integer; false otherwise."""
    t = json_type(v) if t is None else t
    trimmed = trim_controls(F.try_variant_get(v, "$", "string"))
    out = (F.when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
           .when(t == "string", trimmed == "true")
           .when(is_integral(v), F.try_variant_get(v, "$", "bigint") != 0))
    return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(out, F.lit(False)))


def trim_controls(text: Column) -> Column:
    """Text without leading and trailing spaces and control characters."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strict_flag(v: Column, t: Column | None = None) -> Column:
    """Boolean reading with no defaults: JSON booleans, the strings 'true'/'false' exactly,
    the integers 1/0; NULL otherwise."""
    t = json_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "bigint")
    return (F.when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when((t == "string") & (text == "true"), F.lit(True))
            .when((t == "string") & (text == "false"), F.lit(False))
            .when(is_integral(v) & (number == 1), F.lit(True))
            .when(is_integral(v) & (number == 0), F.lit(False)))


def small_int(n: Column, bits: int = 8) -> Column:
    """The integer if it fits a signed ``bits``-bit column, else NULL."""
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    target = {8: "tinyint", 16: "smallint", 32: "int"}[bits]
    return F.when(n.between(lo, hi), n.cast(target))


def epoch_millis_to_local(ms: Column, zone: int | str = 480) -> Column:
    """Epoch milliseconds as a zone-less local date-time, exact to the millisecond.

    ``zone`` is a number of minutes ahead of UTC or the name of a region, whose offset at that instant counts; past
    the last change that is listed for a region, its standing rule goes on. The session time zone has no
    influence. Values that a TIMESTAMP_NTZ cannot hold give NULL, in a region also those within a day of its ends.
    """
    if isinstance(zone, str):
        utc = F.when(ms.between(_MIN_MS + _DAY_MS, _MAX_MS - _DAY_MS), F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)))
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    shifted = F.try_add(ms, F.lit(zone * 60000).cast("bigint"))
    return F.when(shifted.between(_MIN_MS, _MAX_MS),
                  F.timestamp_add("MILLISECOND", shifted, F.expr(_EPOCH_NTZ)))


def epoch_millis_to_local_text(ms: Column, zone: int | str = 480) -> Column:
    """Epoch milliseconds rounded down to whole seconds, as ``yyyy-MM-dd HH:mm:ss`` local text."""
    seconds_ms = F.try_subtract(ms, F.pmod(ms, F.lit(1000).cast("bigint")))
    return local_seconds_text(epoch_millis_to_local(seconds_ms, zone))


def local_seconds_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a TIMESTAMP_NTZ.

    Read from the zone-free string form: ``date_format`` would pass through the session
    time zone and shift wall-clock times that fall into a daylight-saving gap there.
    """
    return F.regexp_replace(ts.cast("string"), r"\.[0-9]+$", "")


def local_millis_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` of a TIMESTAMP_NTZ, independent of the session zone."""
    millis = F.floor(F.date_part(F.lit("SECOND"), ts) * 1000) % 1000
    return F.concat(F.regexp_replace(local_seconds_text(ts), " ", "T"), F.lit("."),
                    F.lpad(millis.cast("string"), 3, "0"))


def member_text(v: Column, t: Column | None = None) -> Column:
    """Wide-view text of a member: a string unquoted; a number, boolean, array or object its
    compact JSON text; JSON null or missing gives NULL."""
    t = json_type(v) if t is None else t
    return (F.when(t == "string", F.try_variant_get(v, "$", "string"))
            .when(t.isin("number", "boolean", "array", "object"), F.to_json(v)))


def member_millis(v: Column, t: Column | None = None) -> Column:
    """Integer epoch milliseconds of a member: integers as is, fractional numbers truncated,
    numeric text parsed; anything else NULL."""
    t = json_type(v) if t is None else t
    return (F.when(t == "number", F.try_variant_get(v, "$", "bigint"))
            .when(t == "string", text_to_long(F.try_variant_get(v, "$", "string"))))
