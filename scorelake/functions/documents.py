"""JSON body decoding with strict syntax checks, lenient schema matching and exact leaf values.

When reading values as strings, Spark cannot distinguish the array ``[]`` from the string ``"[]"``,
and it reformats numbers via a double. Two regexes therefore tag leaf types before parsing: numbers
and booleans become strings prefixed with ``#``, and ambiguous strings are escaped with a ``~``
prefix. Neither affects whether the text is valid JSON. ``leaf_as_string`` strips the prefixes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from scorelake.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# A quote followed by one of these characters, or its escaped form, must be an opening quote.
_AMBIGUOUS_STRING = r'"(?=[\[{#~]|\\u00(?i:5b|7b|23|7e))(?<!\\")'
# Captures everything up to the next number or boolean outside a string, then the value itself.
_NEXT_SCALAR = (
    r'\G((?:[^"\dtf-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Matches documents with no ambiguous strings and no numbers that Spark would reformat.
_ROUND_TRIP_SAFE = r'^(?:[^\d\[{#~\\]+|\d{1,18}+(?<!-0)(?![.eE\d])|(?<!")[\[{#~\\])*+\z'
_OBJECT, _ARRAY, _SCALAR, _ESCAPED = map(ord, "{[#~")

# Spark's parser stops after the first value and would accept "{} junk", so wrap the text in an
# array whose second element must be a sentinel. Tagged text has no "#" key, so it cannot forge one.
_FRAME_START, _FRAME_END = '{"#":[', ',{"#":"end"}]}'


def decode_object(text: Column, fields: str = "", text_only: bool = False) -> Column:
    """Decode ``fields`` from a JSON object, or return null if the text is not exactly one object.

    ``fields`` is DDL such as ``"id string, tags array<string>"``, with every leaf typed as a string.
    Any value that does not match its declared type becomes null without affecting the rest of the
    document. For duplicate keys, the last value is used.

    Validity does not depend on ``fields``. A document that matches the schema is decoded in a
    single parse. Any other is validated without the schema and then decoded level by level.

    Set ``text_only`` if leaves are only read through ``leaf_as_string``. Documents are then tagged
    only when it affects their string values, which saves two regex rewrites for most of them.
    """
    escaped = F.regexp_replace(text, _AMBIGUOUS_STRING, '"~')
    if not fields:
        return F.when(
            _is_single_object(escaped), F.struct(F.lit(True).alias("is_object"))
        )
    schema = StructType.fromDDL(fields)

    def decode(tagged: Column) -> Column:
        fallback = decode_fragment(F.ltrim(tagged, F.lit(" \t\r\n")), schema)
        return F.coalesce(
            _parse_single_object(tagged, schema),
            F.when(_is_single_object(tagged), fallback),
        )

    tagged = F.regexp_replace(escaped, _NEXT_SCALAR, '$1"#$2"')
    if text_only:
        tagged = F.when(text.rlike(_ROUND_TRIP_SAFE), text).otherwise(tagged)
    return let(tagged, decode)


def decode_fragment(fragment: Column, data_type: DataType) -> Column:
    """Decode a JSON fragment that was read as a string, or return null on a type mismatch."""
    if isinstance(data_type, ArrayType):
        elements = F.from_json(fragment, "array<string>", _STRICT_JSON_OPTIONS)
        decoded = F.transform(
            elements, lambda element: decode_fragment(element, data_type.elementType)
        )
        return F.when(F.ascii(fragment) == _ARRAY, decoded)
    if isinstance(data_type, StructType):

        def decode_fields(parsed: Column) -> Column:
            return F.struct(
                *[
                    decode_fragment(parsed[f.name], f.dataType).alias(f.name)
                    for f in data_type
                ]
            )

        string_schema = StructType(
            [StructField(name, StringType()) for name in data_type.names]
        )
        return F.when(
            is_object_fragment(fragment),
            let(
                F.from_json(fragment, string_schema, _STRICT_JSON_OPTIONS),
                decode_fields,
            ),
        )
    return fragment


def leaf_as_string(leaf: Column) -> Column:
    """Return a string's content or the original text of a number or boolean; otherwise null."""
    first_char = F.ascii(leaf)
    untagged = F.when(first_char.isin(_SCALAR, _ESCAPED), F.substr(leaf, F.lit(2)))
    return untagged.when(~first_char.isin(_OBJECT, _ARRAY), leaf)


def leaf_as_boolean(leaf: Column) -> Column:
    """Return the leaf as a boolean if it is JSON ``true`` or ``false``; otherwise null."""
    return F.when(leaf == "#true", True).when(leaf == "#false", False)


def is_string_fragment(fragment: Column) -> Column:
    """Check whether the fragment is a JSON string."""
    return ~F.ascii(fragment).isin(_OBJECT, _ARRAY, _SCALAR)


def is_object_fragment(fragment: Column) -> Column:
    """Check whether the fragment is a JSON object."""
    return F.ascii(fragment) == _OBJECT


def is_empty_object(text: Column) -> Column:
    """Check whether the JSON text is an object with no fields."""
    return text.rlike(r"^\s*+\{\s*+\}")


def _is_single_object(tagged: Column) -> Column:
    return _parse_single_object(tagged, StructType()).isNotNull()


def _parse_single_object(tagged: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object; return null on trailing content or any schema mismatch."""
    values_type = ArrayType(StructType([*schema, StructField("#", StringType())]))
    frame_schema = StructType(
        [StructField("#", values_type), StructField("misfit", StringType())]
    )

    def extract_object(parsed: Column) -> Column:
        first, has_sentinel = parsed["#"][0], F.get(parsed["#"], 1)["#"].isNotNull()
        fields = F.struct(*[first[name].alias(name) for name in schema.names])
        return F.when(
            parsed["misfit"].isNull() & has_sentinel & first.isNotNull(), fields
        )

    framed = F.concat(F.lit(_FRAME_START), tagged, F.lit(_FRAME_END))
    return let(F.from_json(framed, frame_schema, _STRICT_JSON_OPTIONS), extract_object)
