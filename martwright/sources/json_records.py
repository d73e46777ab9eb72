"""Strict JSON parsing against a declared schema, retaining malformed and mismatched records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from martwright.functions.columns import any_of
from martwright.sources.outsized_json import extract_scalar_fields

_ITEMS, _END, _ERROR = "_items", "_end", "_error"
_RECORD = "_record"
_PLAIN = "_plain"
_RETRIED = "_retried"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_json_records(
    df: DataFrame, json_column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_column``, adding one typed column per declared field and a ``parse_state`` column.

    ``fields`` maps names to ``string``, ``bigint`` or ``boolean``. Values are never coerced. The
    state is ``missing`` for null input, ``malformed`` unless the input is exactly one JSON object,
    ``rescued`` if a field has a type mismatch (that field is null, the others are
    kept), and ``ok`` otherwise. Fields absent from older records are null.

    Spark's parser limits number length, nesting depth and field name length, and rejects duplicate keys
    in nested objects. Rejected records are retried with a fallback parser that has no such limits.
    """
    first_pass = _with_parsed_record(df, col(json_column), fields, _RECORD)
    simplified_json = extract_scalar_fields(
        when(isnull(_RECORD), col(json_column)), list(fields)
    )
    second_pass = _with_parsed_record(
        first_pass.withColumn(_PLAIN, simplified_json), col(_PLAIN), fields, _RETRIED
    )

    record = coalesce(_RECORD, _RETRIED)
    actual_types = {name: schema_of_variant(record[name]) for name in fields}
    has_type_mismatch = any_of(
        ~actual_types[name].isin(expected_type.upper(), "VOID")
        for name, expected_type in fields.items()
    )
    values = {
        name: when(
            actual_types[name] == expected_type.upper(),
            try_variant_get(record[name], "$", expected_type),
        )
        for name, expected_type in fields.items()
    }
    state = (
        when(isnull(json_column), "missing")
        .when(record.isNull(), "malformed")
        .when(has_type_mismatch, "rescued")
    )
    return second_pass.withColumns(
        {"parse_state": state.otherwise("ok"), **values}
    ).drop(_RECORD, _PLAIN, _RETRIED)


def _with_parsed_record(
    df: DataFrame, json_text: Column, fields: Mapping[str, str], output_column: str
) -> DataFrame:
    """Add the declared fields as a struct of variants, which is null unless ``json_text`` is exactly one object."""
    # Spark stops after the first JSON value and ignores trailing content. To detect it, wrap the text in an
    # array ending in a sentinel that holds its hash. The text is valid only if the sentinel is the second element.
    sentinel = xxhash64(json_text)
    wrapped_json = concat(
        lit(f'{{"{_ITEMS}":['),
        json_text,
        lit(f',{{"{_END}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    variant_fields = ", ".join(f"`{field}` variant" for field in [*fields, _END])
    parsed = from_json(
        wrapped_json,
        f"{_ITEMS} array<struct<{variant_fields}>>, {_ERROR} string",
        _STRICT_JSON_OPTIONS,
    )

    items = col(output_column)[_ITEMS]
    is_valid = col(output_column)[_ERROR].isNull() & (
        try_variant_get(get(items, 1)[_END], "$", "bigint") == sentinel
    )
    return df.withColumn(output_column, parsed).withColumn(
        output_column, when(is_valid, get(items, 0))
    )
