"""Strict JSON parsing that keeps number tokens, member order and repeats.

Documents nested deeper than the interpreter's recursion allows are read with
an explicit stack, so depth never decides whether a document parses.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator


class Number(str):
    """A JSON number, kept as the exact text of its token."""


class Object(list):
    """A JSON object as its (name, value) members in document order."""


FAILED = object()

_TOKEN = re.compile(
    r'[ \t\n\r]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r'|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN)|(true|false|null))')
_WORDS = {"true": True, "false": False, "null": None}
_SURROGATE = re.compile("[\ud800-\udfff]")


def _constant(token: str) -> Number:
    """A bare NaN counts as a number; infinities don't."""
    if token != "NaN":
        raise ValueError(token)
    return Number(token)


_DECODER = dict(object_pairs_hook=Object, parse_float=Number, parse_int=Number, parse_constant=_constant)


def _parse_deep(text: str):
    """Parse with a stack of open containers; ``FAILED`` unless the text is one value."""
    stack, names, at, expected = [[]], [None], 0, "value"
    end = len(text.rstrip(" \t\n\r"))
    while at < end:
        match = _TOKEN.match(text, at)
        if match is None:
            return FAILED
        at = match.end()
        mark, string, number, word = match.groups()
        top = stack[-1]
        if mark in ("}", "]"):
            opened = Object if mark == "}" else list
            if len(stack) == 1 or type(top) is not opened or not (expected == "next" or not top and expected in ("name", "value")):
                return FAILED
            stack.pop()
            names.pop()
            expected = "next"
        elif mark == ",":
            if expected != "next" or len(stack) == 1:
                return FAILED
            expected = "name" if type(top) is Object else "value"
            if at < end and text[at:].lstrip(" \t\n\r")[:1] in ("}", "]"):
                return FAILED
        elif mark == ":":
            if expected != "colon":
                return FAILED
            expected = "member"
        elif expected == "name" and string:
            names[-1], expected = json.loads(string), "colon"
        elif expected in ("value", "member"):
            value = (Object() if mark == "{" else [] if mark == "[" else json.loads(string) if string
                     else Number(number) if number else _WORDS[word])
            top.append((names[-1], value) if expected == "member" else value)
            expected = "next"
            if mark:
                stack.append(value)
                names.append(None)
                expected = "name" if mark == "{" else "value"
        else:
            return FAILED
    return stack[0][0] if len(stack) == 1 and expected == "next" else FAILED


def parse(text: str | None):
    """The value of a JSON text, or ``FAILED`` for null, broken and trailing text."""
    if text is None:
        return FAILED
    try:
        return json.JSONDecoder(**_DECODER).decode(text)
    except RecursionError:
        return _parse_deep(text)
    except ValueError:
        return FAILED


def clean(text: str) -> str:
    """Text with unpaired surrogates, which UTF-8 can't hold, replaced by U+FFFD."""
    return _SURROGATE.sub("�", text)


def _quoted(text: str) -> str:
    """JSON text of a string; unpaired surrogates stay escaped."""
    return _SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", json.dumps(text, ensure_ascii=False))


def scalar(value) -> str:
    """JSON text of a value that isn't a filled object or array."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, str):
        return _quoted(value)
    if isinstance(value, Object):
        return "{}"
    return "[]" if isinstance(value, list) else {True: "true", False: "false", None: "null"}[value]


def _number(token: str) -> str:
    """One text for all tokens of the same number: ``1e2``, ``100.0`` and ``100`` give ``100``."""
    if token.lstrip("-").isdigit():
        return "0" if token == "-0" else token
    number = float(token)
    return str(int(number)) if number.is_integer() else repr(number)


def dump(value, canonical: bool = False) -> str:
    """JSON text of a parsed value, number tokens written as they came.

    The ``canonical`` text is the same for all documents of equal value:
    members are sorted, the last of repeated ones counts, and so does a
    number's value; NaN equals NaN.
    """
    out, todo = [], [value]
    while todo:
        item = todo.pop()
        if isinstance(item, tuple):
            out.append(item[0])
        elif isinstance(item, Object) and item:
            members = sorted(dict(item).items()) if canonical else item
            parts = [part for name, member in members for part in ((f"{_quoted(name)}:",), member, (",",))]
            todo += reversed([("{",), *parts[:-1], ("}",)])
        elif isinstance(item, list) and item:
            parts = [part for member in item for part in (member, (",",))]
            todo += reversed([("[",), *parts[:-1], ("]",)])
        else:
            out.append(_number(item) if canonical and isinstance(item, Number) else scalar(item))
    return "".join(out)


def flat_members(value: Object) -> Iterator[tuple[str, object]]:
    """Name and value of every member that isn't an object itself, names joined by dots across levels.

    Arrays stay whole, and of repeated members in one object the last counts.
    """
    todo = list(reversed(dict(value).items()))
    while todo:
        name, member = todo.pop()
        if isinstance(member, Object):
            todo += [(f"{name}.{inner}", item) for inner, item in reversed(dict(member).items())]
        else:
            yield name, member


def leaves(value) -> Iterator[tuple[str, int, object]]:
    """Path, depth and value of every scalar and empty container; the last of repeated members counts."""
    todo = [("$", 0, value)]
    while todo:
        path, depth, item = todo.pop()
        if isinstance(item, Object) and item:
            todo += [(f"{path}.{name}", depth + 1, member) for name, member in reversed(dict(item).items())]
        elif isinstance(item, list) and item:
            todo += [(f"{path}[{place}]", depth + 1, member) for place, member in reversed(list(enumerate(item)))]
        else:
            yield path, depth, item
