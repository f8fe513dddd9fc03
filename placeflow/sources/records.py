"""Parse CSV and JSON records as strings. Types are not inferred, so ``007`` stays ``007``.

Small files are validated and parsed in a single pass. Large files are first validated in full, which
collects their headers and finds split points at record boundaries. The resulting chunks can then be
parsed independently and in any order.
"""

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple, TextIO

CHARACTERS_PER_PIECE = 1 << 18
# Null markers that spreadsheet and DataFrame exports write to CSV.
NULL_VALUES = frozenset(
    [
        "",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
        "#N/A",
        "#NA",
        "#N/A N/A",
    ]
    + ["1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)

Cells = list[str | None]

_JSON_SPACE = " \t\r\n"
_SPACES = re.compile(r"[ \t\r\n]*")
_AFTER_ENTRY = re.compile(r"[ \t\r\n]*([,\]])")
_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^ \t\r\n"]+')
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


class Layout(NamedTuple):
    """A file's headers, plus each chunk's first record index and length in characters."""

    headers: list[str]
    pieces: list[tuple[int, int]]


def validate_file(kind: str, text: TextIO) -> Layout:
    """Validate a ``csv`` or ``json`` file in a streaming pass and return its layout. Raises ValueError if invalid."""
    headers: list[str] = []
    chunks, first_pos, start, end = [], 0, 0, 0
    for count, (_, end) in enumerate(_iter_validated_records(kind, text, headers), 1):
        if end - start >= CHARACTERS_PER_PIECE:
            chunks.append((first_pos, end - start))
            first_pos, start = count, end
    if end > start or not chunks:
        chunks.append((first_pos, end - start))
    return Layout(headers, chunks)


def whole_file(kind: str, text: str) -> tuple[list[str], list[Cells]]:
    """Parse an entire file into headers and records. Raises ValueError if any part is invalid."""
    headers: list[str] = []
    records = list(_iter_validated_records(kind, io.StringIO(text, ""), headers))
    return headers, (
        _csv_cells(row for row, _ in records)
        if kind == "csv"
        else _json_cells(headers, text, records)
    )


def parse_chunk(
    kind: str, headers: list[str], first_pos: int, text: str
) -> list[Cells]:
    """Parse the records in one chunk of a validated file. CSV records may have fewer fields than the header."""
    if kind == "csv":
        return _csv_cells(_csv_rows(io.StringIO(text, "")))[0 if first_pos else 1 :]
    decode, objects, end = _json_decoder(), [], 0
    while (start := text.find("{", end)) >= 0:
        fields, end = decode(text, start)
        objects.append((fields, end))
    return _json_cells(headers, text, objects)


def _iter_validated_records(
    kind: str, text: TextIO, headers: list[str]
) -> Iterator[tuple[list | dict, int]]:
    try:
        yield from (_iter_csv_records if kind == "csv" else _iter_json_records)(
            text, headers
        )
    except (csv.Error, RecursionError) as error:
        raise ValueError(str(error)) from error


def _csv_cells(rows: Iterable[list[str]]) -> list[Cells]:
    return [
        [None if cell in NULL_VALUES else cell for cell in row] for row in rows if row
    ]


def _json_cells(
    headers: list[str], text: str, objects: list[tuple[dict, int]]
) -> list[Cells]:
    """Convert ``objects``, pairs of a decoded record and its end offset in ``text``, to rows in header order."""
    decode, records, start = _json_decoder(), [], 0
    for fields, end in objects:
        if not {bool, list, dict}.isdisjoint(map(type, fields.values())):
            fields = _decode_preserving_source(
                text[text.index("{", start) : end], decode
            )
        if _SURROGATE_ESCAPE.search(text, start, end):
            fields = {
                _replace_lone_surrogates(key): value and _replace_lone_surrogates(value)
                for key, value in fields.items()
            }
        records.append(list(map(fields.get, headers)))
        start = end
    return records


def _csv_rows(lines: Iterator[str]) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return csv.reader(lines)


def _iter_csv_records(text: TextIO, headers: list[str]) -> Iterator[tuple[list, int]]:
    """Yield each data record with its end offset, and populate ``headers`` from the first row."""
    end = 0

    def iter_lines() -> Iterator[str]:
        nonlocal end
        for line in text:
            end += len(line)
            yield line
        # Sentinel line: parses as an empty row unless it falls inside an unclosed quote.
        yield "\n"

    for row in _csv_rows(iter_lines()):
        if not headers:
            headers.extend(row)
        elif len(row) > len(headers):
            raise ValueError(
                f"a record has {len(row)} fields under {len(headers)} headers"
            )
        elif row:
            yield row, end
    if row:
        raise ValueError("a quote is never closed")
    if not headers:
        raise ValueError("there is no header")


def _iter_json_records(text: TextIO, headers: list[str]) -> Iterator[tuple[dict, int]]:
    """Yield each record with its end offset, and populate ``headers`` with the union of all keys.

    The format (JSON array or JSON Lines) is detected from the first non-whitespace character.
    """
    prefix, keys = "", {}
    while not prefix.strip() and (block := text.read(CHARACTERS_PER_PIECE)):
        prefix += block
    for fields, end in (
        _iter_array_entries if prefix.lstrip().startswith("[") else _iter_jsonl_entries
    )(prefix, text):
        if not isinstance(fields, dict):
            raise ValueError("a record is not an object")
        keys |= fields
        yield fields, end
    headers.extend(map(_replace_lone_surrogates, keys))


def _iter_jsonl_entries(start: str, rest: TextIO) -> Iterator[tuple[object, int]]:
    decode, end = _json_decoder(), 0
    for line in chain(io.StringIO(start + rest.readline(), ""), rest):
        end += len(line)
        if not line.isspace():
            value, length = decode(source := line.strip(_JSON_SPACE))
            if length < len(source):
                raise ValueError("a line goes on after its record")
            yield value, end


def _iter_array_entries(window: str, rest: TextIO) -> Iterator[tuple[object, int]]:
    """Decode a JSON array incrementally, yielding each entry with its end offset.

    A decode error may only mean that the window truncates the entry, so more input is read before retrying.
    """
    decode = _json_decoder()
    window_offset = 0
    pos = window.index("[") + 1
    separator = "["
    while separator != "]":
        pos = _SPACES.match(window, pos).end()
        try:
            value, end = (
                (None, pos)
                if separator == "[" and window.startswith("]", pos)
                else decode(window, pos)
            )
            if not (separator_match := _AFTER_ENTRY.match(window, end)):
                raise ValueError(
                    "an entry is followed by neither a comma nor the end of the array"
                )
        except ValueError:
            if not (block := rest.read(max(CHARACTERS_PER_PIECE, len(window) - pos))):
                raise
            window_offset, window, pos = window_offset + pos, window[pos:] + block, 0
            continue
        if end > pos:
            yield value, window_offset + end
        pos = separator_match.end()
        separator = separator_match[1]
    if (window[pos:] + rest.read()).strip(_JSON_SPACE):
        raise ValueError("the file goes on after its array")


def _json_decoder():
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not valid JSON")

    return json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    ).raw_decode


def _decode_preserving_source(source: str, decode) -> dict[str, str | None]:
    """Re-parse a valid JSON object, keeping booleans and nested values as compact source text."""
    compact = "".join(_JSON_TOKEN.findall(source))
    fields = {}
    pos = 1
    while pos < len(compact):
        key, colon_pos = decode(compact, pos)
        value, end = decode(compact, colon_pos + 1)
        fields[key] = (
            value
            if value is None or isinstance(value, str)
            else compact[colon_pos + 1 : end]
        )
        pos = end + 1
    return fields


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
