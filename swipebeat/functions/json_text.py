"""Strict JSON object parsing that rejects input Spark's lenient parser would accept."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def parse_json_items(text: Column) -> Column:
    """Parse ``text`` into the array of maps expected by ``extract_single_object``.

    Spark stops parsing after the first value and would accept trailing garbage. To detect this,
    the text is wrapped in an array that ends with a sentinel object containing the text's hash.
    """
    wrapped = concat(lit("["), text, lit(',{"end":'), _end_sentinel(text), lit("}]"))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def extract_single_object(items: Column, text: Column) -> Column:
    """Return ``text`` as a map of strings, or null unless it is exactly one JSON object."""
    is_single_object = (size(items) == 2) & (
        get(items, 1)["end"] == _end_sentinel(text)
    )
    return when(is_single_object, get(items, 0))


def extract_last_values(json_map: Column, keys: list[str]) -> Column:
    """Return a struct of the values for ``keys``, using the last value of any duplicate key."""
    reversed_keys = reverse(map_keys(json_map))
    reversed_values = reverse(map_values(json_map))
    indices = {key: array_position(reversed_keys, key).cast("int") - 1 for key in keys}
    return struct(
        *(get(reversed_values, index).alias(key) for key, index in indices.items())
    )


def has_nested_values(text: Column, values: dict[str, Column]) -> Column:
    """Check whether any of ``values``, extracted by key from ``text``, is a JSON array or object.

    When parsed as strings, ``[1]`` and ``"[1]"`` are identical. To distinguish them, the rare
    objects with such a value are parsed again with a tag character prefixed to every string.
    """
    tagged_text = regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_TAG}$1"')
    tagged_keys = [f"{_STRING_TAG}{key}" for key in values]
    tagged_struct = from_json(
        tagged_text,
        ", ".join(f"`{name}` string" for name in tagged_keys),
        _STRICT_JSON_OPTIONS,
    )
    return _any_starts_with_bracket(list(values.values())) & _any_starts_with_bracket(
        [tagged_struct[name] for name in tagged_keys]
    )


def _any_starts_with_bracket(values: list[Column]) -> Column:
    first_chars = concat_ws("", *(value.substr(1, 1) for value in values))
    return first_chars.rlike(r"[\[{]")


def _end_sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")
