"""Strict parsing of JSON text and typed access to loosely typed values."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import full_match

_UNLIMITED_LENGTH_OPTIONS = {
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_LENGTH_OPTIONS,
}
_DUPLICATE_KEYS_OPTION = "spark.sql.variant.allowDuplicateKeys"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Spark's string representations of falsy non-string JSON values.
_FALSY_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")

# Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first element
# of an array and is valid only if this sentinel is the second. The sentinel is random, so no input can forge it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add ``text`` parsed as a struct of ``fields_ddl``, or null unless the entire text is one such JSON object.

    Duplicate keys resolve to the last value. The result passes through a single-row generator, because the
    optimizer would otherwise inline the parse into every downstream filter that depends on it.
    """
    parsed = _parse_with_sentinel(
        text,
        f'{{"{_END_SENTINEL}":true}}',
        f"struct<{fields_ddl}, {_END_SENTINEL}: boolean>",
    )
    is_valid = (F.size(output_column) == 2) & F.get(output_column, 1)[_END_SENTINEL]
    return _with_column_evaluated_once(df, output_column, parsed).withColumn(
        output_column, F.when(is_valid, F.get(output_column, 0))
    )


def with_json_members(df: DataFrame, output_column: str, text: Column) -> DataFrame:
    """Add ``text`` parsed as a map of keys to variants. Like :func:`with_parsed_json`, but for unknown keys."""
    is_valid = (F.size(output_column) == 2) & (
        F.get(output_column, 1).try_cast("string") == _END_SENTINEL
    )
    members = F.when(is_valid, F.get(output_column, 0).try_cast("map<string, variant>"))
    return _with_column_evaluated_once(
        df, output_column, _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "variant")
    ).withColumn(output_column, members)


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single JSON value of any type."""
    return F.slice(
        _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string"), 2, 2
    ).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def _parse_with_sentinel(text: Column, sentinel: str, value_type: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _with_column_evaluated_once(
    df: DataFrame, output_column: str, parsed: Column
) -> DataFrame:
    # Variant parsing rejects duplicate keys unless the session config allows them; there is no per-call option.
    df.sparkSession.conf.set(_DUPLICATE_KEYS_OPTION, "true")
    return df.withColumn(output_column, F.explode_outer(F.array(parsed)))


def coerce_text(raw_value: Column, json_text: Column, key: str) -> Column:
    """Return the value of ``key`` as a string, or null for ``""``, zero, ``false``, ``[]`` and ``{}``.

    ``raw_value`` is that value read as a string, which makes ``0`` and ``"0"`` indistinguishable.
    ``json_text`` is reparsed to determine the type only for such ambiguous values.
    """
    is_string = (
        F.schema_of_variant(
            F.from_json(json_text, f"`{key}` variant", _STRICT_JSON_OPTIONS)[key]
        )
        == "STRING"
    )
    return F.when(
        (raw_value != "") & (~raw_value.isin(*_FALSY_VALUES) | is_string), raw_value
    )


def coerce_number(raw_value: Column) -> Column:
    """Cast a stringified JSON number or a numeric string to double; return null for anything else."""
    return F.when(full_match(raw_value, _DECIMAL_PATTERN), raw_value.try_cast("double"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    types_by_prefix = {
        "VOID": "null",
        "BOOL": "boolean",
        "BIGI": "number",
        "DECI": "number",
        "DOUB": "number",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = F.create_map(
        *[F.lit(item) for pair in types_by_prefix.items() for item in pair]
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 4)]


def strict_text(value: Column) -> Column:
    """Return a variant's value as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def strict_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
