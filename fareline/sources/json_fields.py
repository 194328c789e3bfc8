"""Tolerant JSON field readers, all built from JVM-side JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false"}
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def is_object(value: Column) -> Column:
    """True when the text is one JSON object and nothing else (not an array,
    scalar, JSON null, empty or truncated text, and no text after the object).

    The text is read as the only element of an array, because the parser would
    otherwise stop after the first value.  A text may itself close that array early,
    so one with a closing bracket must also leave room for a second element."""

    def elements(after: str) -> Column:
        return F.from_json(F.concat(F.lit("["), value, F.lit(after)), "array<map<string,string>>", STRICT)

    one_object = F.transform(elements("]"), lambda element: element.isNotNull()) == F.array(F.lit(True))
    whole = F.when(value.contains("]"), F.size(elements(",{}]")) == 2).otherwise(F.lit(True))
    return value.rlike(r"\}\s*$") & one_object & whole


def text_fields(value: Column, names: list[str]) -> Column:
    """Parse the object reading every named field as text; numbers and nested
    values come back as their JSON text, absent fields as NULL."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(value, schema)


def integer_id(text: Column) -> Column:
    """A long from integer text or an integer JSON number; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long"))


def whole_number(text: Column, default: int | None = 0) -> Column:
    """An int from a JSON number or numeric text, fractions truncated toward
    zero; ``default`` when absent, NULL, not numeric or out of range."""
    n = text.try_cast("double").try_cast("int")
    return F.coalesce(n, F.lit(default).cast("int")) if default is not None else n


def text_value(value: Column) -> Column:
    """The text of a JSON value (a variant) that is a text, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
