"""A JSON parser with no limit on nesting depth or value length.

Used as a fallback for the rare documents that Spark's parser would reject or reformat.
"""

import re
from collections.abc import Iterator
from json.decoder import scanstring
from typing import Any

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def parse_document(text: str, schema: StructType) -> dict | None:
    """Parse ``text``, returning None unless it is exactly one JSON object matching ``schema``.

    All leaf values are returned as strings. Unquoted values keep their source text verbatim.
    """
    parser = _JsonParser(text)
    try:
        document = parser.value(schema)
    except ValueError:
        return None
    return None if parser.peek() else document


class _JsonParser:
    def __init__(self, text: str) -> None:
        self._text = text
        self._at = 0

    def peek(self) -> str:
        self._at = _WHITESPACE.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def value(self, data_type: DataType | None) -> Any:
        if self._take("null"):
            return None
        if isinstance(data_type, StructType):
            field_types = {field.name: field.dataType for field in data_type}
            return {
                name: self.value(field_types.get(name)) for name in self._members("{")
            }
        if isinstance(data_type, MapType):
            return {
                name: self.value(data_type.valueType) for name in self._members("{")
            }
        if isinstance(data_type, ArrayType):
            return [self.value(data_type.elementType) for _ in self._members("[")]
        return self._string() if self.peek() == '"' else self._verbatim()

    def _verbatim(self) -> str:
        """Validate and consume one value as raw text. An explicit stack avoids recursion."""
        start, stack = self._at, []
        while True:
            if (char := self.peek()) in _CLOSING_BRACKETS:
                stack.append(self._members(char))
            elif scalar := _SCALAR.match(self._text, self._at):
                self._at = scalar.end()
            else:
                self._string()
            while stack and next(stack[-1], None) is None:
                stack.pop()
            if not stack:
                return self._text[start : self._at]

    def _members(self, open_bracket: str) -> Iterator[str]:
        """Advance to each value of an object or array and yield its key (empty for arrays)."""
        self._expect(open_bracket)
        has_next = self.peek() != _CLOSING_BRACKETS[open_bracket]
        while has_next:
            name = ""
            if open_bracket == "{":
                name = self._string()
                self._expect(":")
            yield name
            has_next = self._take(",")
        self._expect(_CLOSING_BRACKETS[open_bracket])

    def _string(self) -> str:
        self._expect('"')
        text, self._at = scanstring(self._text, self._at)
        # Unpaired surrogates cannot be encoded as UTF-8. Replace them with "?", as Spark does.
        return text.encode(errors="replace").decode()

    def _take(self, token: str) -> bool:
        matched = bool(self.peek()) and self._text.startswith(token, self._at)
        self._at += len(token) * matched
        return matched

    def _expect(self, token: str) -> None:
        if not self._take(token):
            raise ValueError(f"expected {token} at {self._at}")
