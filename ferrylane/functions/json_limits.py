"""Fallback validation for input that Spark's JSON parser rejects.

Besides malformed JSON, Spark rejects duplicate keys, deep nesting and very long keys. Valid
documents with these features are rewritten to an equivalent form: duplicate keys keep their last
value, and deep values and long keys are hex-encoded between markers for `json_values` to decode.
"""

import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVELS, _KEY_CHARACTERS = 100, 1000
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*"?|([\[{])|([\]}])', re.DOTALL)


def rewrite_for_parser_limits(text: Column, marker: str) -> Column:
    """Rewrite JSON to fit parser limits, wrapping numbers under ``marker``; null if invalid."""

    @arrow_udf("string")
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        documents = [
            _rewrite(doc, marker) if doc else None for doc in texts.to_pylist()
        ]
        return pa.array(documents, pa.string())

    return rewrite_batch(text)


def _rewrite(text: str, marker: str) -> str | None:
    """Validate and rewrite JSON 100 levels at a time, innermost first, to support any depth."""
    stack, starts, depth, cursor = [[]], [], 0, 0
    try:
        for match in _STRING_OR_BRACKET.finditer(text):
            if match[1] and (depth := depth + 1) % _LEVELS == 0:
                stack[-1].append(text[cursor : match.start()])
                stack.append([])
                starts.append(cursor := match.start())
            elif match[2] and (depth := depth - 1) % _LEVELS == _LEVELS - 1 and starts:
                _load("".join([*stack.pop(), text[cursor : match.end()]]), marker)
                start, cursor = starts.pop(), match.end()
                stack[-1].append(
                    "[]"
                    if starts
                    else json.dumps([_encode_raw_text(text[start:cursor], marker)])
                )
        return (
            None
            if starts
            else json.dumps(_load("".join([*stack[0], text[cursor:]]), marker))
        )
    except ValueError:
        return None


def _load(text: str, marker: str) -> object:
    def wrap_number(literal: str) -> dict:
        return {marker: literal}

    def encode_member(key: str, value: object) -> tuple[str, object]:
        if len(key) <= _KEY_CHARACTERS:
            return key, value
        key_bytes = key.encode(errors="replace")
        wrapped = [
            _encode_raw_text(f"{json.dumps(key)}:", marker),
            value,
            f"{marker}e{key_bytes.hex()}",
        ]
        return f"{marker}k{hashlib.sha256(key_bytes).hexdigest()}", wrapped

    def build_object(pairs: list[tuple[str, object]]) -> dict:
        return dict(encode_member(*pair) for pair in pairs)

    hooks = {
        "parse_int": wrap_number,
        "parse_float": wrap_number,
        "object_pairs_hook": build_object,
    }
    return json.loads(text, parse_constant=int, **hooks)


def _encode_raw_text(text: str, marker: str) -> str:
    return f"{marker}x{text.encode().hex()}{marker}x"
