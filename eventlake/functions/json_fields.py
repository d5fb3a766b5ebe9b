"""Column expressions over raw JSON event text.

Every message is parsed strictly into a VARIANT. Strict parsing rejects what
is not one JSON value: truncated text, single-quoted pseudo-JSON, and anything
after the value, such as a second object. Of a repeated key, the last value
counts. Fields are then read by path and kept only when
their JSON type fits the column, so a quoted "2" never becomes an integer
and a number never becomes a string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StringType

# Leading JSON whitespace (space, tab, CR, LF) then '{': the parsed value is an object.
_OBJECT_START = r"^[ \t\r\n]*\{"

_INTEGER_NAMES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Variant type names and the JSON type family each belongs to (DECIMAL(p,s) is handled apart).
_FAMILIES = (
    "STRING", "string",
    "TINYINT", "integer", "SMALLINT", "integer", "INT", "integer", "BIGINT", "integer",
    "DOUBLE", "decimal", "FLOAT", "decimal",
    "BOOLEAN", "boolean",
    "ARRAY", "array",
    "OBJECT", "object",
)


def parse(value: Column | str) -> Column:
    """Strictly parse JSON text to a VARIANT; NULL when it is not one JSON value.

    The parser stops at the end of the first value and ignores what follows. So
    the text is parsed as an object's member and as an array's element: whatever
    follows the value breaks one of the two.
    """
    text = _col(value)
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    member_of = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    element_of = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(element_of.isNotNull(), F.variant_get(member_of, "$.v", "variant"))


def is_object(value: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is one valid JSON object, NULL-safe (never NULL)."""
    v = _col(value)
    parsed = parse(v) if parsed is None else parsed
    return F.coalesce(parsed.isNotNull() & v.rlike(_OBJECT_START), F.lit(False))


def member(parsed: Column, key: str) -> Column:
    """A top-level member of a parsed object as VARIANT (NULL when absent)."""
    return F.variant_get(parsed, _path(key), "variant")


def type_name(v: Column) -> Column:
    """The variant's type name without parameters of nested types.

    'STRING', 'BIGINT', 'DECIMAL(4,2)', 'DOUBLE', 'BOOLEAN', 'ARRAY',
    'OBJECT', 'VOID' for a JSON null; NULL when absent. A plain cut at '<',
    cheap enough for every member of every event.
    """
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def family_of(name: Column) -> Column:
    """JSON type family of a variant type name (see `type_name`).

    'string', 'integer' (a number with no fraction or exponent), 'decimal'
    (any other number), 'boolean', 'array', 'object', or NULL for VOID.
    Parsing drops zero fraction digits (719.0 becomes DECIMAL(3,0)), while an
    integer literal is BIGINT unless it has 19 or more digits; so DECIMAL(p,0)
    is an integer only for p >= 19.
    """
    exact = F.create_map(*[F.lit(x) for x in _FAMILIES])
    long_integer = name.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    decimal = F.when(long_integer, F.lit("integer")).otherwise(F.lit("decimal"))
    return F.coalesce(F.try_element_at(exact, name), F.when(name.startswith("DECIMAL"), decimal))


def family(v: Column) -> Column:
    """JSON type family of a VARIANT value, NULL for a JSON null or an absent value."""
    return family_of(type_name(v))


def typed(v: Column, dt: DataType) -> Column:
    """Read a VARIANT as a column type when its JSON type fits, else NULL.

    string columns take JSON strings unchanged; integer columns take
    integer numbers; decimal columns take any number, rounded half up.
    Values out of the column's range are NULL. The checks compare the
    variant's type name directly, the cheapest test on the hot path.
    """
    t = F.schema_of_variant(v)
    if isinstance(dt, StringType):
        return F.when(t == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dt, (IntegerType, LongType)):
        # An integer too long for BIGINT is out of range for the column anyway.
        return F.when(t.isin(*_INTEGER_NAMES), F.try_variant_get(v, "$", dt.simpleString()))
    if isinstance(dt, DecimalType):
        number = t.isin(*_INTEGER_NAMES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(number, F.try_variant_get(v, "$", dt.simpleString()))
    raise ValueError(f"unsupported field type {dt}")


def field(parsed: Column, key: str, dt: DataType) -> Column:
    """Top-level field `key` of a parsed event, read by the typed rules."""
    return typed(member(parsed, key), dt)


def as_text(v: Column) -> Column:
    """A VARIANT as text: strings unescaped, other values as compact JSON, null as NULL."""
    fam = family(v)
    return F.when(fam == "string", F.variant_get(v, "$", "string")).when(fam.isNotNull(), F.to_json(v))


def declared_type_admits(fam: Column, declared: Column) -> Column:
    """Whether a JSON type family fits a declared field type.

    string needs a string, integer an integer number, decimal(p,s) any number.
    """
    return (
        F.when(declared == "string", fam == "string")
        .when(declared == "integer", fam == "integer")
        .when(declared.startswith("decimal"), fam.isin("integer", "decimal"))
        .otherwise(F.lit(False))
    )


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
