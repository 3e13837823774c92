"""JSON payload helpers built on Spark's variant type (JVM-side, no Python).

A payload travels as JSON text. Parsing it into a variant sorts object keys
at every level, keeps explicit nulls and rejects text that repeats a key, so
``to_json`` of the variant is a canonical form: equal payloads give equal text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"

# Closes a wrapped text; made of private-use characters, so no payload holds it.
_END = "\ue000end\ue000"

# An escaped surrogate pair; a variant orders keys with characters beyond U+FFFF by their surrogates.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}(?=\\u[dD][c-fC-F])"

# A number beyond the range of a double, with what stands before it.
_HUGE = r"([:,\[]\s*)(-?[0-9]+(?:\.[0-9]+)?)[eE]\+?0*(309|3[1-9][0-9]|[4-9][0-9]{2}|[1-9][0-9]{3,})(?=\s*[,}\]])"
_LAST, _NUMBER = "\uffff", "\ue000"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object_text(text) -> Column:
    """True when the text starts like a JSON object (whitespace, then ``{``)."""
    return _col(text).rlike(_OBJECT_START)


def _with_end(text: Column) -> Column:
    """The variant of a list that holds the value of ``text`` and a closing marker.

    Spark's parser stops after the first value and ignores what follows. Here
    the marker is the second element exactly when the text is one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _whole(listed: Column) -> Column:
    """The value in the result of :func:`_with_end`, or NULL when something followed it."""
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _END, F.try_variant_get(listed, "$[0]", "variant"))


def _shared(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def exact_json(text) -> Column:
    """The variant of a text that is exactly one JSON value, else NULL. The text is parsed once."""
    return _shared(_with_end(_col(text)), _whole)


def quote_huge_numbers(text: Column) -> Column:
    """JSON text whose numbers beyond the range of a double are marked strings, so that parsing keeps them."""
    return F.regexp_replace(text, _HUGE, f'$1"{_NUMBER}$2E$3{_NUMBER}"')


def unquote_huge_numbers(text: Column) -> Column:
    """The inverse of :func:`quote_huge_numbers`."""
    return F.regexp_replace(text, f'"{_NUMBER}([^"{_NUMBER}]*){_NUMBER}"', "$1")


def has_huge_number(text: Column) -> Column:
    return text.rlike(_HUGE)


def _careful(text: Column) -> Column:
    """Canonical text of a payload that :func:`_needs_care`.

    U+FFFF before each character beyond it moves that character behind all others.
    """
    marked = F.regexp_replace(text, r"([\x{10000}-\x{10FFFF}])", f"{_LAST}$1")
    marked = F.regexp_replace(marked, rf"(?<!\\)((?:\\\\)*)({_PAIR})", r"$1\\uffff$2")
    # A string may hold what looks like a number; quoting it there breaks the text.
    once = F.to_json(F.coalesce(exact_json(quote_huge_numbers(marked)), exact_json(marked)))
    # 1e5 is written as 100000.0 first, and as 100000 from then on.
    settled = unquote_huge_numbers(F.to_json(F.try_parse_json(once)))
    return F.regexp_replace(settled, rf"{_LAST}(?=[\x{{10000}}-\x{{10FFFF}}])", "")


def _needs_care(text: Column, once: Column) -> Column:
    """Whether ``once``, the payload as a variant writes it, may have its keys or numbers in another form."""
    beyond = ((F.octet_length(text) > F.char_length(text)) | text.contains("\\u")) & text.rlike(rf"[\x{{10000}}-\x{{10FFFF}}]|{_PAIR}")
    number = once.contains(".0,") | once.contains(".0}") | once.contains(".0]") | once.contains('Infinity"')
    return beyond | number


def _settled(text: Column, once: Column) -> Column:
    return F.when(_needs_care(text, once), _careful(text)).otherwise(once)


def canonical_json(text) -> Column:
    """Compact JSON with keys sorted by code point at every level, or NULL.

    NULL when the text is NULL, not valid JSON, not an object, repeats a key in
    any object or is nested more than 1,000 levels deep. Strings keep their
    characters (non-ASCII as UTF-8; half of a surrogate pair has no such form
    and becomes ``?``), arrays keep their order and explicit nulls stay. Numbers
    are written in the shortest form that reads back as the same double; those
    beyond its range keep their digits. Applied to its own output it changes nothing.
    """
    t = _col(text)
    return _shared(F.when(is_json_object_text(t), F.to_json(exact_json(t))), lambda once: _settled(t, once))


def with_canonical_json(df: DataFrame, source: str, name: str) -> DataFrame:
    """``df`` with :func:`canonical_json` of ``source`` in the column ``name``.

    What is used twice passes through helper columns, which costs less than sharing
    it inside one expression.
    """
    text = F.col(source)
    listed = df.withColumn("_listed", F.when(is_json_object_text(text), _with_end(text)))
    once = listed.withColumn("_once", F.to_json(_whole(F.col("_listed"))))
    return once.withColumn(name, _settled(text, F.col("_once"))).drop("_listed", "_once")


def utf8_pairs(text: Column) -> Column:
    """JSON text with escaped surrogate pairs written as the characters they stand for.

    The text is read as the content of a JSON string in which every other escape is
    escaped once more.
    """
    slashes = F.replace(text, F.lit("\\\\"), F.lit(_END))
    inner = F.replace(F.regexp_replace(slashes, r"\\(?!u[dD][89a-fA-F])", r"\\\\"), F.lit('"'), F.lit('\\"'))
    read = F.from_json(F.concat(F.lit('{"t":"'), inner, F.lit('"}')), "t string")["t"]
    return F.when(text.rlike(r"\\u[dD][89a-fA-F]"), F.replace(read, F.lit(_END), F.lit("\\\\"))).otherwise(text)


def variant_type(v) -> Column:
    """Spark's type name of a variant value, e.g. ``STRING``, ``BIGINT``, ``OBJECT<...>``."""
    return F.schema_of_variant(_col(v))


def json_kind(v) -> Column:
    """JSON type of a variant value: string, number, boolean, object, array or null."""
    t = variant_type(v)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.isNotNull(), F.lit("number"))
    )


def member(v, key: str) -> Column:
    """The variant value at top-level ``key`` of an object variant (NULL if absent)."""
    return F.try_variant_get(_col(v), f"$.{key}", "variant")


def member_string(v, key: str) -> Column:
    """``key`` as text when it holds a JSON string, else NULL."""
    m = member(v, key)
    return F.when(variant_type(m) == "STRING", F.try_variant_get(m, "$", "string"))


def member_boolean(v, key: str) -> Column:
    """``key`` as boolean when it holds a JSON boolean, else NULL."""
    m = member(v, key)
    return F.when(variant_type(m) == "BOOLEAN", F.try_variant_get(m, "$", "boolean"))


def member_integer(v, key: str) -> Column:
    """``key`` as bigint when it holds a JSON integer that fits 64 bits, else NULL."""
    m = member(v, key)
    return F.when(variant_type(m).isin(*INTEGER_TYPES), F.try_variant_get(m, "$", "bigint"))


def member_number(v, key: str) -> Column:
    """``key`` as double when it holds any JSON number, else NULL."""
    m = member(v, key)
    return F.when(json_kind(m) == "number", F.try_variant_get(m, "$", "double"))


def member_object_text(v, key: str) -> Column:
    """``key`` as compact JSON text when it holds an object, else NULL."""
    m = member(v, key)
    return F.when(variant_type(m).startswith("OBJECT"), F.to_json(m))


def payload_variant(properties_json) -> Column:
    """Parse canonical payload text into a variant (NULL stays NULL)."""
    return F.try_parse_json(_col(properties_json))
