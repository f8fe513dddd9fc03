"""Text normalization and tokenization."""

import unicodedata

from placeflow.functions.sql import comma_separated, quote

# All Unicode whitespace characters. Spark's built-in trim and \s match only a few of them.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def collapse_whitespace(text: str) -> str:
    """Replace each run of Unicode whitespace with a single space."""
    return f"regexp_replace({text}, r'[{WHITE_SPACE_CLASS}]+', ' ')"


def clean_field(text: str) -> str:
    """Trim a listing field. Null and ``nan``, which exporters write for missing values, become empty strings."""
    return f"coalesce(nullif({strip(text)}, 'nan'), '')"


def join_non_empty(separator: str, *values: str) -> str:
    """Concatenate the values with ``separator``, skipping nulls and empty strings."""
    parts = comma_separated(f"nullif({text}, '')" for text in values)
    return f"concat_ws({quote(separator)}, {parts})"


def words(text: str) -> str:
    """Lowercase the text and tokenize it into runs of Unicode letters, preserving order."""
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}+', 0)"


def strip_accents_and_apostrophes(text: str) -> str:
    """Remove apostrophes and strip accents from Latin letters, whether precomposed or decomposed."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0xC0, 0x1F00))
    }
    ascii_map = {char: base for char, base in base_chars.items() if base.isascii()}
    translated = f"translate({text}, {quote(''.join(ascii_map))}, {quote(''.join(ascii_map.values()))})"
    marks_pattern = r"[\p{InCombiningDiacriticalMarks}'\x{2019}]"
    return f"regexp_replace({translated}, {quote(marks_pattern)}, '')"
