"""Column expressions over JSON documents held as Spark variants.

Landed bodies are parsed once with ``try_parse_json``; every field is then
read with ``try_variant_get``, which never throws on a wrong JSON type.
A member that is absent reads as SQL NULL, a JSON ``null`` as a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Closes the array that a text is parsed in; whatever follows the text's first value displaces it.
_LAST = "end of landed text"


def parse(text: ColumnOrName) -> Column:
    """Parse JSON text to a variant; null when the text is not one complete JSON value.

    The parser stops after a first value, so the text is parsed as the first of two
    array elements: more text behind the value leaves no valid array of these two."""
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_LAST}"]')))
    whole = lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _LAST) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant"))
    return F.get(F.transform(F.array(pair), whole), F.lit(0))


def member(v: ColumnOrName, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); NULL when absent or the parent has another type."""
    return F.try_variant_get(_col(v), path, "variant")


def as_array(v: ColumnOrName) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def as_object(v: ColumnOrName) -> Column:
    """``map<string,variant>`` when the value is a JSON object, else NULL."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def kind(v: ColumnOrName) -> Column:
    """JSON type of a variant: absent, null, object, array, string, boolean or number."""
    v = _col(v)
    scalar = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(as_object(v).isNotNull(), F.lit("object"))
        .when(as_array(v).isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_object(v: ColumnOrName) -> Column:
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def is_string(v: ColumnOrName) -> Column:
    v = _col(v)
    return F.coalesce(
        ~F.is_variant_null(v) & (F.schema_of_variant(v) == "STRING"), F.lit(False)
    )


def present(v: ColumnOrName) -> Column:
    """True when the member exists and is not JSON null."""
    v = _col(v)
    return v.isNotNull() & ~F.is_variant_null(v)


# Compact JSON texts of the falsy values: null, false, numeric zeros, '', [] and {}.
FALSY_JSON = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def truthy(v: ColumnOrName) -> Column:
    """Truth of a JSON value: false for absent, null, false, any numeric zero,
    '', [] and {}; true otherwise (so the text '0' is true).

    One small expression over the compact JSON text, cheap for scalars; use
    ``truthy_container`` for values that are usually large arrays or objects."""
    return F.coalesce(~F.to_json(_col(v)).isin(*FALSY_JSON), F.lit(False))


def truthy_container(v: ColumnOrName) -> Column:
    """``truthy`` that sizes arrays and objects instead of serialising them."""
    v = _col(v)
    return (
        F.when(as_array(v).isNotNull(), F.size(as_array(v)) > 0)
        .when(as_object(v).isNotNull(), F.size(as_object(v)) > 0)
        .otherwise(truthy(v))
    )


def with_kinds(df, *names: str):
    """Add ``{name}_k``, the JSON kind of each variant column ``name``.

    Computing kinds as their own columns keeps later expressions small."""
    return df.select("*", *[kind(n).alias(f"{n}_k") for n in names])


def first_truthy(*values: ColumnOrName) -> Column:
    """The first truthy value; when none is, the last one unchanged (``a or b or c``)."""
    cols = [_col(c) for c in values]
    out = cols[-1]
    for c in reversed(cols[:-1]):
        out = F.when(truthy(c), c).otherwise(out)
    return out


def text(v: ColumnOrName) -> Column:
    """Text as given for a JSON string, JSON text for other values, NULL for null/absent."""
    v = _col(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def integer(v: ColumnOrName) -> Column:
    """Strict integer: JSON integers, numbers truncated toward zero, text holding an
    integer (blanks around allowed), true/false as 1/0; anything else NULL."""
    return F.try_variant_get(_col(v), "$", "bigint")


def compact(v: ColumnOrName) -> Column:
    """Compact JSON text of a variant, non-ASCII characters written as themselves."""
    return F.to_json(_col(v))
