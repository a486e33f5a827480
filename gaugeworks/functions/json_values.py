"""Strict JSON parsing and typed accessors for parsed documents.

``from_json`` can't distinguish a missing key from a null, or ``5`` from ``"5"``. Documents are
therefore stored as VARIANT, and the accessors never coerce between JSON types.

Spark's parser also ignores trailing content after the first value. To detect it, the input is
wrapped in an array with its own hash appended as a *sentinel*. If the sentinel is the second
element of the parsed array, the input was exactly one JSON value.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps the three-letter prefix of a variant's SQL type to its JSON type.
_JSON_TYPE_MAP_SQL = (
    "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null', "
    "'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
)


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse the input as a ``[value, sentinel]`` array, returning null if that is invalid JSON."""
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def is_single_json_value(document: Column, text: Column) -> Column:
    """Check whether the input to :func:`parse_json_with_sentinel` was exactly one JSON value."""
    return try_variant_get(document, "$[1]", "long") == xxhash64(text)


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT column, extended by key: ``Json("document")["host"]["name"]``."""

    column: str
    path: str = "$[0]"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.column, f"{self.path}.{key}")

    def exists(self) -> Column:
        """Check whether the path exists, even if its value is a JSON null."""
        return self._as("variant").isNotNull()

    def is_null(self) -> Column:
        """Check whether the value is a JSON null."""
        return schema_of_variant(self._as("variant")).eqNullSafe("VOID")

    def is_text_or_nothing(self) -> Column:
        """Check whether the value is a string, a JSON null or missing."""
        sql_type = coalesce(schema_of_variant(self._as("variant")), lit("VOID"))
        return sql_type.isin("STRING", "VOID")

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return self._as("struct<>").isNotNull()

    def members(self) -> Column:
        """Return an object as a map from key to variant, or null for any other type."""
        return self._as("map<string, variant>")

    def text(self) -> Column:
        """Return a string value, or null for any other type (only strings cast to binary)."""
        return self._as("binary").cast("string")

    def number(self) -> Column:
        """Return a numeric value as the nearest double, or null for any other type."""
        return when(get_json_type(self._as("variant")) == "number", self._as("double"))

    def integer(self) -> Column:
        """Return the value if it is an integer that fits in 64 bits, otherwise null."""
        return when(
            schema_of_variant(self._as("variant")) == "BIGINT", self._as("long")
        )

    def _as(self, sql_type: str) -> Column:
        return try_variant_get(self.column, self.path, sql_type)


def get_json_type(variant: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return expr(_JSON_TYPE_MAP_SQL)[substring(schema_of_variant(variant), 1, 3)]
