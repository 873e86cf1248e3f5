"""JSON record rules expressed on VARIANT values.

A field's JSON type comes from ``schema_of_variant`` of the extracted value:
SQL null means the key is absent, ``VOID`` means JSON null, and numbers are
``BIGINT``, ``DECIMAL(p,s)`` or ``DOUBLE``. Decimal text is normalised when
parsed, so ``3.0`` has scale 0 and counts as an integer while ``3.5`` does not.
Strings are never numbers (``"19.99"`` fails a number rule), and ``NaN`` arrives
as the string ``"NaN"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``; null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")


def is_integer(t: Column, as_double: Column) -> Column:
    """An integral JSON number (``3`` or ``3.0``, not ``3.5``), given its type and value as a double."""
    return (t == "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$") | ((t == "DOUBLE") & (F.floor(as_double) == as_double))


def is_string(t: Column) -> Column:
    return t == "STRING"


def is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def code_list(*checks: tuple[Column, str]) -> Column:
    """The ascending list of codes whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])))
