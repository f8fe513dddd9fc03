"""Strict JSON parsing that rejects malformed input accepted by ``from_json``."""

import re

from placeflow.functions.sql import let

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"


def parse_whole(text: str, data_type: str) -> str:
    """Parse ``text`` as exactly one complete JSON value, returning null otherwise.

    ``data_type`` must be ``array<string>`` or a struct with one such field. ``from_json`` ignores trailing
    text and returns partial results for truncated documents. To detect both, the text is wrapped in an array
    between two sentinels containing its own hash, which it cannot forge: only a single complete value leaves
    both in position. ``from_json`` also skips corrupt fields; only in that case is the text parsed again,
    to distinguish a syntax error from a type mismatch.
    """
    field_match = re.match(r"struct<(\w+)", data_type)
    prefix, suffix = (
        (f'{{"{field_match[1]}":["', '"]}') if field_match else ('["', '"]')
    )
    envelope = f"""concat('{{"content":[{prefix}', seal, '{suffix},', {text}, ',{prefix}', seal, '{suffix}]}}')"""
    has_sentinels = " AND ".join(
        f"contains(string(get(parsed.content, {index})), seal)" for index in (0, 2)
    )
    is_valid = (
        f"(parsed.flaw IS NULL OR json_array_length(concat('[', {text}, ',0]')) = 2)"
    )
    return let(
        f"IF({has_sentinels} AND {is_valid}, parsed.content[1], NULL)",
        seal=f"md5({text})",
        parsed=f"from_json({envelope}, 'content array<{data_type}>, flaw string', {_OPTIONS})",
    )
