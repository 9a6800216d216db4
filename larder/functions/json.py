"""JSON decoding on Spark's VARIANT type.

Documents and feed items arrive as JSON text. They are parsed once with ``try_parse_json``
(malformed text becomes NULL instead of failing the job) and fields are read from the
variant. The variant keeps each value's JSON type, which lets the loaders tell a JSON number
from text that merely looks numeric (``"512,50"``) without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) that hold an integral JSON number.
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# Variant type names that hold any JSON number.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_c(text))


def field(v: Column | str, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); SQL NULL when absent, variant null for JSON null."""
    return F.variant_get(_c(v), path, "variant")


def type_of(v: Column | str) -> Column:
    """JSON type name of a variant (``BIGINT``, ``DECIMAL(6,2)``, ``STRING``, ``VOID`` for null)."""
    return F.schema_of_variant(_c(v))


def field_type(v: Column | str, path: str) -> Column:
    return type_of(field(v, path))


def text(v: Column | str, path: str = "$") -> Column:
    """Field as text: strings unquoted, numbers in JSON spelling, objects as compact JSON."""
    return F.try_variant_get(_c(v), path, "string")


def get(v: Column | str, path: str, spark_type: str) -> Column:
    """Field cast to a Spark type, NULL when absent or not castable."""
    return F.try_variant_get(_c(v), path, spark_type)


def is_present(v: Column | str, path: str) -> Column:
    """True when the field exists and is not JSON null."""
    t = field_type(v, path)
    return t.isNotNull() & (t != F.lit("VOID"))


def is_integer(v: Column | str, path: str) -> Column:
    return F.coalesce(field_type(v, path).rlike(_INTEGER_TYPE), F.lit(False))


def is_number(v: Column | str, path: str) -> Column:
    return F.coalesce(field_type(v, path).rlike(_NUMBER_TYPE), F.lit(False))


def elements(v: Column | str, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def nested_text(v: Column | str, path: str, key: str) -> Column:
    """``path.key`` as text, where the value at ``path`` is an object or a JSON string holding one.

    Some order documents carry ``"restaurant": "{\\"id\\": ...}"`` instead of an object; both
    spellings resolve to the same id.
    """
    inner = text(v, path)
    return F.coalesce(get(v, f"{path}.{key}", "string"), text(parse(inner), f"$.{key}"))


def canonical(text_col: Column | str) -> Column:
    """Canonical JSON text: keys sorted at every depth, compact, Unicode kept, arrays in order.

    The variant encoding stores object keys sorted and normalises number spelling, so equal
    JSON values print to byte-equal text and printing is idempotent. Text that does not parse
    is kept as it came.
    """
    t = _c(text_col)
    once = F.to_json(F.try_parse_json(t))
    # Numbers with an exponent print as doubles (1e2 as 100.0), which read back as decimals and print like these then.
    has_exponent = t.rlike(r"(^|[:\[,])\s*-?[0-9.]+[eE]")
    return F.coalesce(F.when(has_exponent, F.to_json(F.try_parse_json(once))).otherwise(once), t)


def compact_value(v: Column | str) -> Column:
    """A JSON value written as compact text, strings without quotes."""
    return F.when(type_of(v) == F.lit("STRING"), F.try_variant_get(_c(v), "$", "string")).otherwise(
        F.to_json(_c(v))
    )
