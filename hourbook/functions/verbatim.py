"""Losslessly round-trip JSON that Spark's parser would alter or reject.

The parser rounds numbers beyond 38 digits, overflows on large exponents, replaces unpaired
surrogates, and rejects deep nesting and very long member names. In the rare documents affected,
each such value is replaced with a placeholder: a string containing the hex-encoded source text
between two markers. Accessors decode placeholders transparently, and `restore_placeholders`
restores the source text after the JSON is serialized again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Unicode noncharacter, reserved for internal use by applications.
PLACEHOLDER_MARKER = "\ufdd0"

MAX_DEPTH = 100
MAX_NAME_LENGTH = 10_000

# Finds a match in any text with a value the parser would alter. Works in both Java and Python.
LOSSY_JSON_PATTERN = (
    rf"{PLACEHOLDER_MARKER}|[0-9](?:[0-9.]{{37}}|[eE][+-]?[0-9]{{3}})|\\(?i:ufdd0|\\ud"
    r"|ud[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\)ud[c-f])"
)

_TOKEN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|[][{}:,]'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
)


def protect(text: str | None) -> str | None:
    """Replace values Spark can't round-trip with placeholders; return None for invalid JSON."""
    parts = []
    closing_stack = []
    expected = "value"
    pos = 0
    deep_value_start = pending_name = None
    while text and (match := _TOKEN.match(text, pos)):
        token, pos = match[1], match.end()
        if expected.endswith("end") and closing_stack and token == closing_stack[-1][0]:
            token, expected = closing_stack.pop(), ", or end"
        elif token == "," and expected == ", or end" and closing_stack:
            expected = "name" if closing_stack[-1][0] == "}" else "value"
        elif token == expected == ":":
            expected = "value"
        elif expected.startswith("name") and token[0] == '"':
            expected = ":"
            if deep_value_start is None and (
                len(token) > MAX_NAME_LENGTH or re.search(LOSSY_JSON_PATTERN, token)
            ):
                token, pending_name = f'"{PLACEHOLDER_MARKER}{pos}"', token
        elif expected.startswith("value") and token not in "]}:,":
            # A member name can't hold a long placeholder, so wrap it in an array with its value.
            if pending_name:
                parts.append(f"[{_make_placeholder(pending_name + ':')},")
            wrapper_suffix = f",{_make_placeholder('')}]" if pending_name else ""
            pending_name = None
            if token in "[{":
                closing_stack.append({"[": "]", "{": "}"}[token] + wrapper_suffix)
                expected = "value or end" if token == "[" else "name or end"
                if deep_value_start is None and len(closing_stack) > MAX_DEPTH:
                    deep_value_start = match.start(1)
            else:
                expected = ", or end"
                token = (
                    _make_placeholder(token)
                    if re.search(LOSSY_JSON_PATTERN, token)
                    else token
                ) + wrapper_suffix
        else:
            return None
        if deep_value_start is None:
            parts.append(token)
        elif len(closing_stack) <= MAX_DEPTH:
            parts.append(_make_placeholder(text[deep_value_start:pos]) + token[1:])
            deep_value_start = None
    is_complete = (
        expected == ", or end" and not closing_stack and not text[pos:].strip(" \t\r\n")
    )
    return "".join(parts) if is_complete else None


def restore_placeholders(json_text: Column) -> Column:
    """Replace every placeholder in Spark-serialized JSON with its original text."""
    unwrapped = F.regexp_replace(
        json_text,
        rf'"{PLACEHOLDER_MARKER}\d+":\[("{PLACEHOLDER_MARKER}\w+{PLACEHOLDER_MARKER}"),|,"{PLACEHOLDER_MARKER}{PLACEHOLDER_MARKER}"\]',
        "$1",
    )
    parts = F.transform(
        F.split(unwrapped, f'"{PLACEHOLDER_MARKER}|{PLACEHOLDER_MARKER}"'),
        lambda part, index: F.when(index % 2 == 0, part).otherwise(
            F.unhex(part).cast("string")
        ),
    )
    return F.when(
        json_text.contains(PLACEHOLDER_MARKER), F.array_join(parts, "")
    ).otherwise(json_text)


def original(placeholder: Column) -> Column:
    """Decode a parsed placeholder to its original JSON text; return null for other strings."""
    return F.when(
        placeholder.startswith(PLACEHOLDER_MARKER),
        F.unhex(F.btrim(placeholder, F.lit(PLACEHOLDER_MARKER))).cast("string"),
    )


def _make_placeholder(text: str) -> str:
    return f'"{PLACEHOLDER_MARKER}{text.encode().hex()}{PLACEHOLDER_MARKER}"'
