"""Column helpers for open JSON records held as text.

Messages are parsed once into a VARIANT.  A message counts as one JSON object
only when the parser accepts it (no truncation, no repeated key, no single
quotes) and nothing but white space surrounds the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space: space, tab, carriage return, line feed.
JSON_WS = " \t\r\n"

_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL."""
    bare = F.btrim(text, F.lit(JSON_WS))
    shaped = bare.startswith("{") & bare.endswith("}")
    # The parser ignores what follows the first value.  In an array that ends with
    # the text's own hash, any text after the object breaks the array or moves the hash.
    mark = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda v: F.try_variant_get(v, "$[1]", "bigint") == mark
    inner = F.transform(F.array(framed), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant")))
    return F.when(shaped, F.get(inner, F.lit(0)))


def with_parsed(df: DataFrame, text_col: str = "value", name: str = "_v") -> DataFrame:
    """``df`` plus ``name``, the parsed object of ``text_col`` (see :func:`parse_object`).

    The parse is the costly step, so it is produced by a one-element
    ``explode``: the optimizer never inlines a generated column into filters
    or projections above it, so each message is parsed exactly once however
    many fields are read from it.
    """
    return df.select("*", F.explode(F.array(parse_object(F.col(text_col)))).alias(name))


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, computed once per row.

    Like :func:`with_parsed`, the values come out of a one-row ``inline``,
    so filters on them are never rewritten into the expressions that
    compute them (which would evaluate every extraction twice).
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``), NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object, false otherwise (never NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def text(v: Column, path: str = "$") -> Column:
    """Text of a JSON value: a string's characters, a number or boolean as
    written by Spark, an object or array as compact JSON; NULL for JSON null
    or an absent path."""
    return F.try_variant_get(v, path, "string")


def integer(v: Column, path: str = "$") -> Column:
    """A JSON integer as BIGINT; NULL when absent, null, fractional or not a number."""
    x = field(v, path)
    return F.when(F.schema_of_variant(x).isin(_INTEGRAL_TYPES), F.try_variant_get(x, "$", "bigint"))


def boolean(v: Column, path: str = "$") -> Column:
    """A JSON boolean as BOOLEAN; NULL for any other JSON type."""
    x = field(v, path)
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def as_map(v: Column, path: str = "$") -> Column:
    """A JSON object as MAP<STRING, VARIANT>; NULL when not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def string_variant(s: Column) -> Column:
    """A JSON string VARIANT holding the text ``s``; NULL stays NULL."""
    return F.when(
        s.isNotNull(), F.try_variant_get(F.parse_json(F.to_json(F.array(s))), "$[0]", "variant")
    )


def written_fractions(raw: Column) -> Column:
    """The ``data`` object's fractional and exponent numbers as written, with their keys.

    Worked out once per message (see :func:`materialize`), for :func:`cell_text`.
    """
    data = F.regexp_substr(raw, F.lit(r'(?s)"data"[ \t\r\n]*:[ \t\r\n]*\{.*'))
    pattern = F.lit(r'"([^"\\]*)"[ \t\r\n]*:[ \t\r\n]*(-?[0-9]+[.eE][0-9.eE+-]*)')
    keys, numbers = (F.regexp_extract_all(data, pattern, F.lit(i)) for i in (1, 2))
    return F.struct(keys.alias("keys"), numbers.alias("numbers"))


def cell_text(fractions: Column, key: Column, cell: Column) -> Column:
    """Text of one cell of a flat JSON object, keeping numbers as written.

    VARIANT normalises decimals (``12.50`` reads back as ``12.5``), so for a
    fractional or exponent number the spelling is taken from the message
    (``fractions``, see :func:`written_fractions`; previous values may stand after
    it), and kept only when it
    denotes the same value as the parsed cell.  Everything else is the VARIANT
    text: a string's characters, integers, ``true``/``false``, compact JSON for
    objects and arrays, NULL for JSON null.
    """
    t = F.try_variant_get(cell, "$", "string")
    at = F.array_position(fractions["keys"], key)
    written = F.when(at > 0, F.get(fractions["numbers"], (at - 1).cast("int")))
    same = written.try_cast("double") == F.try_variant_get(cell, "$", "double")
    number = F.schema_of_variant(cell) != "STRING"
    return F.when(number & F.coalesce(same, F.lit(False)), written).otherwise(t)


def cells_text(raw: Column, cells: Column) -> Column:
    """MAP<STRING,STRING> of cell texts for a MAP<STRING,VARIANT> of cells."""
    fractions = written_fractions(raw)
    return F.transform_values(cells, lambda k, v: cell_text(fractions, k, v))


def without_nulls(cells: Column) -> Column:
    """Drop JSON-null cells from a MAP<STRING,VARIANT>."""
    return F.map_filter(cells, lambda k, v: ~F.is_variant_null(v))


def put(cells: Column, key: str, value: Column) -> Column:
    """Set ``key`` in a MAP<STRING,VARIANT> to ``value`` (a VARIANT), replacing any old entry."""
    return F.map_concat(
        F.map_filter(cells, lambda k, v: k != F.lit(key)), F.create_map(F.lit(key), value)
    )
