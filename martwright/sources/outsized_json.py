"""Fallback parser for valid JSON objects that exceed Spark's depth or length limits."""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)
_MAX_INTEGER_LENGTH = len(str(-(2**63)))
_FLOAT_PLACEHOLDER = 0.5


def extract_scalar_fields(json_text: Column, field_names: Sequence[str]) -> Column:
    """Return a JSON object with only ``field_names``, or null if ``json_text`` is not exactly one object.

    Strings, booleans and 64-bit integers are preserved. Other values may become placeholders, never of those types.
    """

    @arrow_udf("string")
    def project_fields_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _project_fields(text, field_names) for text in texts.to_pylist()],
            pa.string(),
        )

    return project_fields_udf(json_text)


def _project_fields(text: str, field_names: Sequence[str]) -> str | None:
    try:
        record = _parse(_empty_nested_values(text))
    except ValueError:
        return None
    return (
        json.dumps({name: record.get(name) for name in field_names})
        if isinstance(record, dict)
        else None
    )


def _empty_nested_values(text: str) -> str:
    """Validate each nested array or object and replace it with ``[]``, innermost first to avoid recursion."""
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a nested value is not closed")
    return "".join(token for level in stack for token in level)


def _parse(text: str) -> object:
    def parse_integer(digits: str) -> float:
        return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else _FLOAT_PLACEHOLDER

    # NaN and Infinity are not valid JSON; passing them to ``int`` raises ValueError.
    return json.loads(
        text,
        parse_int=parse_integer,
        parse_float=lambda _: _FLOAT_PLACEHOLDER,
        parse_constant=int,
    )
