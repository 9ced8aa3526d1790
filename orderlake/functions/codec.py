"""Payload codecs as Spark column expressions.

Producers dump each row to JSON text and the client serializer dumps that text
again, so most payloads are a JSON *string* whose content is the JSON object.
Everything here is a built-in expression, so it runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

#: White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"

# Pattern of the legacy unwrap: one quote at the start, one at the end, and
# every backslash anywhere.
LEGACY_STRIP_PATTERN = r'^"|"$|\\'


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, the value being worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Field that closes a parsed array of objects; no payload has it.
_END = "_end"


def _only_value(text: Column, kind: StringType | StructType, options: dict[str, str]) -> Column:
    """The one JSON value that a text holds; NULL for several or none.

    A JSON parser stops after the first value, so trailing text would pass.
    The text is therefore read as the first of two values in an array, the
    second being its checksum, which no text can hold itself.
    """
    mark = F.xxhash64(text).cast("string")
    if isinstance(kind, StringType):
        end = F.concat(F.lit('"'), mark, F.lit('"'))
        read, value, last = kind, lambda v: v[0], lambda v: v[1]
    else:
        end = F.concat(F.lit(f'{{"{_END}":"'), mark, F.lit('"}'))
        read = StructType([*kind.fields, StructField(_END, StringType())])
        value, last = lambda v: v[0].dropFields(_END), lambda v: v[1][_END]
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), ArrayType(read), options)
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & (last(v) == mark))
    return F.get(F.transform(whole, value), F.lit(0))


def unwrap_json(text: Column) -> Column:
    """Remove one JSON string layer without loss.

    Text starting with a double quote must be exactly one JSON string; it is
    replaced by the string it encodes, or NULL when it is not one.  Any other
    text (a plain JSON object, junk) passes through unchanged.
    """
    closed = F.btrim(text, F.lit(JSON_SPACE)).endswith('"')
    inner = _only_value(text, StringType(), {})
    return F.when(text.startswith('"'), F.when(closed, inner)).otherwise(text)


def strip_quotes_legacy(text: Column) -> Column:
    """The legacy, lossy unwrap: drop the outer quotes and every backslash.

    Escapes are destroyed (``\\u00e9`` becomes ``u00e9``, an escaped newline
    becomes ``n``, an escaped quote breaks the JSON).  Kept only so a table
    written by the old job can be reproduced exactly.
    """
    return F.regexp_replace(text, LEGACY_STRIP_PATTERN, "")


#: A JSON number, and the start of a value that no text field can hold.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[\s,}])"
NOT_TEXT = r"(?=true|false|\{|\[)"


def _text_field(schema: StructType, single_quotes: bool = False) -> str:
    """Pattern of the name of a text field.

    Quotes inside a JSON string are escaped, so only a name can match.  The
    pattern begins with the quote, which rules out most places at once.
    """
    names = "|".join(re.escape(f.name) for f in schema.fields if f.dataType == StringType())
    quote = "[\"']" if single_quotes else '"'
    return rf"{quote}(?<!\\{quote})({names}){quote}\s*:\s*"


def holds_unfit_text(text: Column, schema: StructType) -> Column:
    """True when a text field's value is a boolean, an object or an array."""
    return text.rlike(_text_field(schema) + NOT_TEXT)


def _with_text_fields(text: Column, schema: StructType, single_quotes: bool) -> Column:
    """Prepare the text fields of an object for Spark's JSON reader.

    The reader would rewrite numbers (7.50 as 7.5) and give booleans and
    objects as text.  Numbers are quoted here, and fields that hold the others
    get a name that no schema has.
    """
    if not any(f.dataType == StringType() for f in schema.fields):
        return text
    field = _text_field(schema, single_quotes)
    quoted = F.regexp_replace(text, f"{field}({JSON_NUMBER})", '"$1":"$2"')
    return F.regexp_replace(quoted, field + NOT_TEXT, '"-$1":')


def parse_json_object(text: Column, schema: StructType,
                      corrupt_column: str | None = None, single_quotes: bool = False) -> Column:
    """Parse text as one JSON object with a fixed schema.

    Field names match exactly; unknown fields are ignored and missing ones are
    NULL.  A field whose value its type cannot hold is NULL while the other
    fields are kept.  A text field takes a string, or a number as written.  With ``corrupt_column`` the struct gains a text field that
    is set whenever the record did not parse cleanly.  Text after the object
    makes the whole row NULL; ``single_quotes`` accepts them around names and
    values.
    """
    options = {"allowSingleQuotes": str(single_quotes).lower(), "allowNonNumericNumbers": "false"}

    def parsed(text: Column) -> Column:
        if corrupt_column is None:
            return _only_value(text, schema, options)
        with_corrupt = StructType(schema.fields + [StructField(corrupt_column, StringType())])
        one = _only_value(text, StringType(), options).isNotNull()
        return F.when(one, F.from_json(text, with_corrupt, options | {"columnNameOfCorruptRecord": corrupt_column}))

    closed = lambda text: F.btrim(text, F.lit(JSON_SPACE)).endswith("}")
    return _once(text, lambda text: F.when(closed(text), _once(_with_text_fields(text, schema, single_quotes), parsed)))


def stated_fields(text: Column) -> Column:
    """Every name and value of a JSON object, as a map of texts.

    A value begins with ``$`` if it was a string and with ``#`` if it was a
    number, and goes on as written; names and repeats are kept as they are.
    """
    named = r'(?<!\\)"\s*:\s*'
    strings = F.regexp_replace(text, f'{named}"', '":"\\$')
    numbers = F.regexp_replace(strings, f"{named}({JSON_NUMBER})", '":"#$1"')
    return F.from_json(numbers, MapType(StringType(), StringType()))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (keys are readable)."""
    return F.json_object_keys(text).isNotNull()


def row_to_json(*columns: Column | str) -> Column:
    """One JSON object of the columns in the given order, NULLs as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def wrap_json_string(text: Column) -> Column:
    """Encode text once more as a JSON string literal (quotes and escapes)."""
    return F.to_json(text.cast("variant"))


def encode_twice(*columns: Column | str) -> Column:
    """Producer wire form: the row as JSON, encoded again as a JSON string,
    as UTF-8 bytes."""
    return wrap_json_string(row_to_json(*columns)).cast("binary")
