"""Strict JSON parsing that distinguishes `7` from `"7"` and rejects trailing content."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.evaluation import let
from threatsift.functions.text import keep_if_matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Return `keys` as a struct of variants, or null unless the text is exactly one JSON object."""
    return _parse_single_value(
        text,
        _build_struct_schema(keys),
        f'{{"{_SENTINEL_KEY}":%s}}',
        lambda sentinel: sentinel[_SENTINEL_KEY],
    )


def parse_json_objects(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object or array into an array of `parse_json_object` structs, else return null.

    Non-object elements become nulls in place. Each element is parsed like a standalone object, so
    both forms accept the same payloads, including those with duplicate keys.
    """
    elements = _parse_single_value(
        text, "array<string>", "[%s]", lambda sentinel: F.get(sentinel, 0)
    )
    # Elements are returned as text, with strings unquoted. To identify the strings, parse the array
    # again with its objects rewritten as arrays, which cannot have duplicate keys.
    variants = F.from_json(F.translate(text, "{:}", "[,]"), "array<variant>")

    def parse_element(element: Column, variant: Column) -> Column:
        return F.when(json_string(variant).isNull(), parse_json_object(element, keys))

    from_array = F.zip_with(elements, variants, parse_element)
    from_object = let(
        parse_json_object(text, keys), lambda obj: F.when(obj.isNotNull(), F.array(obj))
    )
    return F.when(text.rlike(r"\A\s*\["), from_array).otherwise(from_object)


def json_path(value: Column, path: str) -> Column:
    """Return a nested field such as `file.path`, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value as a bigint if it is one to nine digits, quoted or not, else null."""
    text = F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string")
    )
    return keep_if_matches(text, r"\d{1,9}").cast("bigint")


def _build_struct_schema(keys: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{key}`: variant" for key in (*keys, _SENTINEL_KEY))
        + ">"
    )


def _parse_single_value(
    text: Column,
    schema: str,
    sentinel_format: str,
    get_digest: Callable[[Column], Column],
) -> Column:
    """Parse text that must contain exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is parsed as the first element of a two-element array. The second is a sentinel containing a
    hash of the text, which the text cannot forge. An intact sentinel in that position proves that
    the entire text was a single value.
    """
    digest, (prefix, suffix) = F.xxhash64(text), sentinel_format.split("%s")
    sentinel = F.concat(F.lit(prefix), digest.cast("string"), F.lit(suffix))
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            get_digest(F.get(items, 1)).try_cast("bigint") == digest
        )
        return F.when(is_valid, F.get(items, 0))

    return let(
        F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS), unwrap_if_valid
    )
