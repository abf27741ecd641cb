"""Expressions that pull lists out of fetched JSON documents.

Documents are parsed once into a VARIANT with ``try_parse_json``; the
checks below classify each document without exploding it, so a whole
document is accepted or skipped by a per-row expression, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Document states, in the order the first applicable one is reported.
MALFORMED = "malformed"
BAD_ARRAY = "bad_array"
EMPTY = "empty"
BAD_ELEMENT = "bad_element"
OK = "ok"


# All up to the next number outside strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Documents parsed by frames made within this may repeat a key; its last value counts.

    Spark fixes the rule when a frame is made, and the session's own setting stays as it was.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def parsed(json_col: str | Column) -> Column:
    """The document as a VARIANT; null unless the whole text is one JSON value.

    The parser stops at the end of the first value. Text after it is caught by
    parsing the document inside an object and inside an array: no such text
    can be ignored in both. Select it under :func:`repeated_keys_allowed`.
    """
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    inside = lambda start, end: F.try_parse_json(F.concat(F.lit(start), c, F.lit(end)))
    return F.when(inside("[", "]").isNotNull(), F.try_variant_get(inside('{"doc":', "}"), "$.doc", "variant"))


def written_values(json_col: str | Column, field: str, required: tuple[str, ...]) -> Column:
    """For each object of the array ``field``, its nested value ``required`` as text, numbers just as written."""
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    kind = "STRING"
    for name in reversed(required):
        kind = f"STRUCT<{name}: {kind}>"
    values = F.from_json(F.regexp_replace(c, _NEXT_NUMBER, '$1"$2"'), f"{field} ARRAY<{kind}>")[field]
    for name in required:
        values = values[name]
    return values


def array_field(doc: Column, field: str) -> Column:
    """The array at ``$.field`` as ``array<variant>``; null when missing, null or not an array."""
    return F.try_variant_get(doc, f"$.{field}", "array<variant>")


def _present(elem: Column, path: str) -> Column:
    # variant_get without a type returns SQL NULL only when the path is absent;
    # a JSON null comes back as a variant null, which is not SQL NULL.
    return F.try_variant_get(elem, path, "variant").isNotNull()


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def element_ok(elem: Column, required: tuple[str, ...]) -> Column:
    """Element is an object holding the nested property ``required`` (e.g. ('channel', 'name')).

    Every level above the last must itself be an object.
    """
    cond = _is_object(elem)
    for depth in range(1, len(required)):
        inner = F.try_variant_get(elem, "$." + ".".join(required[:depth]), "variant")
        cond = cond & inner.isNotNull() & _is_object(inner)
    return cond & _present(elem, "$." + ".".join(required))


def document_status(doc: Column, field: str, required: tuple[str, ...]) -> Column:
    """First applicable state of a document: malformed, bad_array, empty, bad_element or ok."""
    arr = array_field(doc, field)
    return (
        F.when(doc.isNull(), F.lit(MALFORMED))
        .when(arr.isNull(), F.lit(BAD_ARRAY))
        .when(F.size(arr) == 0, F.lit(EMPTY))
        .when(~F.forall(arr, lambda e: element_ok(e, required)), F.lit(BAD_ELEMENT))
        .otherwise(F.lit(OK))
    )


def value_text(v: Column, written: Column) -> Column:
    """A JSON value as text: a string's own text, a number or boolean as ``written``,
    JSON null as 'null', an object or array as ''."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(written)
    )


def integer_value(v: Column) -> Column:
    """The value as BIGINT when it is a JSON integer, else null."""
    return F.when(
        v.isNotNull() & (F.schema_of_variant(v) == "BIGINT"),
        F.try_variant_get(v, "$", "bigint"),
    )
