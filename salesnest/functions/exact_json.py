"""Strict JSON parsing in Python, with no depth or length limits and no loss of precision."""

import decimal
import json
import re
import sys
from decimal import Decimal

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_INTEGER_BITS = {"integer": 32, "long": 64}


class Integer(Decimal):
    """A JSON number written without a fraction or an exponent."""


class ObjectParser:
    """Parses JSON text into dicts, lists, strings, booleans, None and decimals."""

    def __init__(self):
        context = decimal.Context(decimal.MAX_PREC, traps=[])
        self._decoder = json.JSONDecoder(
            parse_int=Integer,
            parse_float=context.create_decimal,
            parse_constant=_raise_invalid_json,
        )

    def parse(self, text: str | None) -> dict | None:
        """Return the parsed dict if ``text`` is exactly one JSON object, otherwise None."""
        try:
            try:
                value = self._decoder.decode(text or "")
            except RecursionError:
                value = self.decode_without_recursion(text)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    def decode_without_recursion(self, text: str) -> object:
        """Decode like ``json.loads``, tracking open objects and arrays on an explicit stack."""
        root = []
        stack, pos = [root], _skip_whitespace(text, 0)
        while True:
            key = None
            if isinstance(stack[-1], dict):
                _expect_token(text, pos, '"')
                key, pos = self._decoder.raw_decode(text, pos)
                pos = _expect_token(text, _skip_whitespace(text, pos), ":")
            opens_container = text.startswith(("{", "["), pos)
            if opens_container:
                value = {} if text[pos] == "{" else []
                pos = pos + 1
            else:
                value, pos = self._decoder.raw_decode(text, pos)
            if key is None:
                stack[-1].append(value)
            else:
                stack[-1][key] = value
            stack += [value] if opens_container else []
            pos = _skip_whitespace(text, pos)
            while len(stack) > 1 and text.startswith(
                "]}"[isinstance(stack[-1], dict)], pos
            ):
                stack.pop()
                opens_container = False
                pos = _skip_whitespace(text, pos + 1)
            if len(stack) == 1:
                return (
                    root[0]
                    if pos == len(text)
                    else _raise_invalid_json("text after the value")
                )
            if not opens_container:
                pos = _expect_token(text, pos, ",")


def coerce_to_type(value: object, data_type: DataType) -> object:
    """Coerce a parsed value to ``data_type`` for Arrow, raising ValueError if it is incompatible.

    Decimals are rounded half up, and fields not in the schema are ignored.
    """
    match value, data_type:
        case None, _:
            return None
        case dict(), StructType():
            return {
                f.name: coerce_to_type(value.get(f.name), f.dataType) for f in data_type
            }
        case list(), ArrayType():
            return [coerce_to_type(element, data_type.elementType) for element in value]
        case Integer(), IntegerType() | LongType():
            limit = 1 << _INTEGER_BITS[data_type.typeName()] - 1
            if -limit <= value < limit:
                return int(value)
        case Decimal(), DecimalType():
            context = decimal.Context(
                data_type.precision, decimal.ROUND_HALF_UP, traps=[]
            )
            if (
                rounded := context.quantize(value, Decimal(f"1e-{data_type.scale}"))
            ).is_finite():
                return rounded
        case str(), StringType():
            return replace_surrogates(value)
        case str(), DateType() if _ISO_DATE.fullmatch(value):
            return int(np.datetime64(value, "D").astype(np.int64))
    raise ValueError(f"A value is not of the type {data_type.simpleString()}.")


def replace_surrogates(text: str) -> str:
    """Replace surrogate code points, which UTF-8 cannot encode, with ``?``."""
    return text.encode(errors="replace").decode()


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _expect_token(text: str, pos: int, token: str) -> int:
    return (
        _skip_whitespace(text, pos + 1)
        if text.startswith(token, pos)
        else _raise_invalid_json(f"a missing {token}")
    )


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"JSON does not allow {what}.")
