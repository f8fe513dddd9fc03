"""Parse HTML bodies into arrays of text nodes, anchors and start tags.

This is the only page-processing step that runs outside the JVM, because resolving nesting needs a
stack. It contains no menu or link classification logic. Arrow tokenizes a whole batch of pages, and
Python handles only the distinct tags and the misnested ones. ``html.parser`` would be many times
slower, and its handling of malformed pages varies between Python releases.

Nesting follows the tags as written: void and self-closing elements close immediately, an end tag
closes the nearest open element of the same name along with its descendants, and an unmatched end
tag is ignored. No element is implied or closed early.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from html import unescape
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from placeflow.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS

# Elements that cannot have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_BYTES_PER_SLICE = 1 << 20
_DOCUMENT = 1
_RAW_TEXT = ("script", "style")
_TO_TAG_END = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))*>"""
# The trailing slash in <a href=/menu/> is part of the URL and does not make the tag self-closing.
_TO_SELF_CLOSE = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*\s))*/>"""
# Matches comments, scripts and styles, each with a capture group for its raw content.
_COMMENT_OR_RAW_TEXT = "(?is)" + "|".join(
    [
        r"<!--(.*?)(?:-->|\z)",
        rf"<(?:script|style)(?:/>|[\s/]{_TO_SELF_CLOSE})",
        *(
            rf"<{name}(?:>|[\s/]{_TO_TAG_END})(.*?)(?:</{name}\s*>|\z)"
            for name in _RAW_TEXT
        ),
    ]
)
_MARKUP = rf"{_COMMENT_OR_RAW_TEXT}|</?[a-z][^\s/>]*{_TO_TAG_END}|<[!?][^>]*>"
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python's int() rejects strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)


def with_outline(
    pages: DataFrame, fields: Sequence[str], ancestors: int = 3, keyword: str = ""
) -> DataFrame:
    """Replace ``body`` with the requested outline fields, each an array in document order.

    Fields with one entry per non-empty text node:

    - ``texts``: the stripped text.
    - ``phrases``: the stripped text with whitespace collapsed.
    - ``kinds``: ``text``, ``comment``, ``script`` or ``style``.
    - ``spans``: the first and last text node index within each of the node's nearest
      ``ancestors``, with the document as the root.

    Fields with one entry per ``a`` element:

    - ``hrefs``: the link URL.
    - ``mentions``: whether the visible text contains ``keyword``, ignoring case. The keyword must
      be lower-case ASCII.

    Every field is linear in the size of the page.
    """

    def parse(
        passthrough: pa.RecordBatch, bodies: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        outline = Outline(bodies, ancestors, keyword)
        yield _append_columns(
            passthrough, {field: getattr(outline, field)() for field in fields}
        )

    return _replace_body(pages, parse)


def with_start_tags(pages: DataFrame, tag: str, attributes: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``start_tags``: the given attributes of each ``tag`` element, null if absent."""

    def parse(
        passthrough: pa.RecordBatch, bodies: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        yield _append_columns(
            passthrough, {"start_tags": Outline.start_tags(bodies, tag, attributes)}
        )

    return _replace_body(pages, parse)


def anchor_rows(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per anchor, with ``anchor_pos``, ``href``, ``anchor_text`` and ``classes``."""

    def parse(
        passthrough: pa.RecordBatch, bodies: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for page_indices, anchors in Outline(bodies).anchors():
            yield _append_columns(passthrough.take(page_indices), anchors)

    return _replace_body(pages, parse)


def _replace_body(
    pages: DataFrame,
    parse: Callable[[pa.RecordBatch, pa.Array], Iterator[pa.RecordBatch]],
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = batch.num_rows * _BYTES_PER_SLICE // (batch.nbytes + 1) + 1
            for batch_slice in (
                batch.slice(start, rows_per_slice)
                for start in range(0, batch.num_rows, rows_per_slice)
            ):
                yield from parse(batch_slice.drop_columns("body"), batch_slice["body"])

    added_fields = from_arrow_schema(
        next(parse(pa.record_batch({}), pa.array(["<a>"]))).schema
    )
    schema = StructType(
        [*(field for field in pages.schema if field.name != "body"), *added_fields]
    )
    return pages.selectExpr(
        "* EXCEPT (body)", "make_valid_utf8(body) AS body"
    ).mapInArrow(parse_batches, schema)


def _append_columns(
    batch: pa.RecordBatch, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


class _Nesting(NamedTuple):
    """Per-token nesting: the innermost element open after each token, and the token's exclusive end index."""

    innermost: np.ndarray
    ends: np.ndarray


class Outline:
    """A batch of pages as one token sequence, where each token is a markup fragment plus its trailing text.

    Every page starts with an empty fragment that represents the document root. A comment, script or
    style is a single fragment, including its content. Elements are identified by their token index.
    """

    def __init__(
        self,
        bodies: pa.Array,
        ancestors: int = 3,
        keyword: str = "",
        pattern: str = _MARKUP,
    ):
        # This byte never occurs in UTF-8, so it is a safe delimiter.
        delimiter = b"\xff"
        delimited = pc.replace_substring_regex(
            bodies.fill_null("").cast(pa.binary()),
            pattern,
            delimiter + rb"\0" + delimiter,
        )
        fragments = pc.split_pattern(
            pc.binary_join_element_wise(b"", delimited, delimiter), delimiter
        )
        flat = fragments.flatten().view(pa.string())
        markup = flat.take(np.arange(0, len(flat), 2)).dictionary_encode()
        names = pc.extract_regex(
            markup.dictionary, r"^<?(?P<name>!--|[!?]|/?[^\s/>]*)"
        ).field("name")
        self._ancestors = ancestors
        self._keyword = keyword.encode()
        self._page_starts = fragments.offsets.to_numpy() // 2
        self._raw_texts = flat.take(np.arange(1, len(flat), 2))
        self._distinct = markup.dictionary
        self._names = pc.ascii_lower(names)
        self._tokens = markup.indices.to_numpy()

    def texts(self) -> pa.Array:
        return self._by_page(self._node_slots // 2, self._slots.take(self._node_slots))

    def phrases(self) -> pa.Array:
        return self._by_page(
            self._node_slots // 2,
            _collapse_whitespace(self._slots.take(self._node_slots)),
        )

    def kinds(self) -> pa.Array:
        tokens, is_text = np.divmod(self._node_slots, 2)
        markup_kinds = pc.replace_substring(self._names, "!--", "comment").take(
            self._tokens[tokens]
        )
        return self._by_page(tokens, pc.if_else(is_text == 1, "text", markup_kinds))

    def spans(self) -> pa.Array:
        tokens = self._node_slots // 2
        ancestor_ids = self._lineages()
        counts = (ancestor_ids >= 0).sum(axis=1)
        elements = ancestor_ids[ancestor_ids >= 0]
        node_offsets = _offsets(np.bincount(tokens, minlength=len(self._tokens)))
        first = node_offsets[elements]
        # A script or style token also includes its trailing text, which is outside the element.
        last = np.where(
            self._named(*_RAW_TEXT)[elements],
            first,
            node_offsets[self._nesting.ends[elements]] - 1,
        )
        page_offsets = np.repeat(
            node_offsets[self._page_starts[:-1]], np.diff(self._page_starts)
        )[elements]
        bounds = np.stack([first - page_offsets, last - page_offsets], axis=1)
        pairs = pa.ListArray.from_arrays(
            np.arange(0, bounds.size + 1, 2), bounds.ravel()
        )
        return self._by_page(tokens, pa.ListArray.from_arrays(_offsets(counts), pairs))

    def hrefs(self) -> pa.Array:
        tokens, (hrefs,) = self._attributes("a", ["href"])
        return self._by_page(tokens, hrefs)

    def mentions(self) -> pa.Array:
        tokens = np.flatnonzero(self._named("a"))
        text, starts, ends = self._text_ranges(tokens)
        match_offsets = np.array(
            [
                *(match.start() for match in re.finditer(self._keyword, text.lower())),
                len(text),
            ]
        )
        return self._by_page(
            tokens,
            pa.array(
                match_offsets[np.searchsorted(match_offsets, starts)]
                + len(self._keyword)
                <= ends
            ),
        )

    def anchors(self) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
        """Yield page indices and anchor columns in chunks.

        Every unclosed anchor contains the rest of its page, so the total text can be large.
        """
        tokens, (hrefs, classes) = self._attributes("a", ["href", "class"])
        text, starts, ends = self._text_ranges(tokens)
        page_indices = np.searchsorted(self._page_starts, tokens, "right") - 1
        positions = (
            np.arange(len(tokens)) - np.searchsorted(page_indices, page_indices)
        ).astype(np.int32)
        _, chunk_starts = np.unique(
            np.cumsum(ends - starts) // _BYTES_PER_SLICE, return_index=True
        )
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            anchor_texts = pa.array(
                [text[start:end] for start, end in zip(starts[chunk], ends[chunk])],
                pa.string(),
            )
            class_names = [
                (value or "").split() for value in classes[chunk].to_pylist()
            ]
            yield page_indices[chunk], {
                "anchor_pos": pa.array(positions[chunk]),
                "href": hrefs[chunk],
                "anchor_text": _collapse_whitespace(
                    pc.utf8_trim(anchor_texts, WHITE_SPACE)
                ),
                "classes": pa.array(class_names, pa.list_(pa.string())),
            }

    @classmethod
    def start_tags(
        cls, bodies: pa.Array, tag: str, attributes: Sequence[str]
    ) -> pa.Array:
        """Extract the given attributes of each ``tag`` element, grouped by page.

        Nesting is not needed, so consecutive tags that cannot be ``tag`` or raw text are merged into one token.
        """
        skipped_initials = "".join(
            letter for letter in ascii_lowercase if letter not in (tag[0], "s")
        )
        outline = cls(
            bodies,
            pattern=rf"(?:<(?:/[a-z]|[{skipped_initials}])[^\s/>]*{_TO_TAG_END}[^<]*)+|{_MARKUP}",
        )
        tokens, values = outline._attributes(tag, attributes)
        return outline._by_page(
            tokens, pa.StructArray.from_arrays(values, list(attributes))
        )

    def _by_page(self, tokens: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(tokens, self._page_starts), values
        )

    def _named(self, *names: str) -> np.ndarray:
        return pc.is_in(self._names, pa.array(names)).to_numpy(zero_copy_only=False)[
            self._tokens
        ]

    def _text_ranges(
        self, elements: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the concatenated visible text and each element's start and end byte offsets within it."""
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self._decoded)], self._decoded), ""
        )
        offsets = _offsets(pc.binary_length(self._decoded).to_numpy())
        ends = np.where(
            self._nesting.innermost[elements] == elements,
            self._nesting.ends[elements],
            elements,
        )
        return text.cast(pa.binary())[0].as_py(), offsets[elements], offsets[ends]

    def _lineages(self) -> np.ndarray:
        """Return each node's ancestors, nearest first, padded with -1 past the document root."""
        parents = np.roll(self._nesting.innermost, 1)
        parents[self._page_starts[:-1]] = -1
        tokens, is_text = np.divmod(self._node_slots, 2)
        is_raw_text = (is_text == 0) & self._named(*_RAW_TEXT)[tokens]
        levels = [np.where(is_raw_text, tokens, self._nesting.innermost[tokens])]
        while len(levels) < self._ancestors:
            levels.append(np.where(levels[-1] < 0, -1, parents[levels[-1]]))
        return np.stack(levels, axis=1)

    def _attributes(
        self, tag: str, attributes: Sequence[str]
    ) -> tuple[np.ndarray, list[pa.Array]]:
        tokens = np.flatnonzero(self._named(tag))
        distinct, inverse = np.unique(self._tokens[tokens], return_inverse=True)
        parsed_attrs = [
            {
                name.lower(): _unescape("".join(value))
                for name, *value in _ATTRIBUTE.findall(markup[len(tag) + 1 : -1])
            }
            for markup in self._distinct.take(distinct).to_pylist()
        ]
        return tokens, [
            pa.array([attrs.get(name) for attrs in parsed_attrs], pa.string()).take(
                inverse
            )
            for name in attributes
        ]

    @cached_property
    def _decoded(self) -> pa.Array:
        needs_unescape = pc.match_substring(self._raw_texts, "&")
        texts = self._raw_texts.filter(needs_unescape).dictionary_encode()
        decoded = pa.array(map(_unescape, texts.dictionary.to_pylist()), pa.string())
        return pc.replace_with_mask(
            self._raw_texts, needs_unescape, decoded.take(texts.indices)
        )

    @cached_property
    def _slots(self) -> pa.Array:
        """Two stripped strings per token: the content of its markup, if any, and its trailing text."""
        content_markup = pc.if_else(
            pc.is_in(self._names, pa.array(["!--", *_RAW_TEXT])), self._distinct, ""
        )
        texts = pa.concat_arrays(
            [
                pc.replace_substring_regex(
                    content_markup, _COMMENT_OR_RAW_TEXT, r"\1\2\3"
                ),
                self._decoded,
            ]
        )
        order = np.stack(
            [self._tokens, np.arange(len(content_markup), len(texts))], axis=1
        ).ravel()
        return pc.utf8_trim(texts, WHITE_SPACE).take(order)

    @cached_property
    def _node_slots(self) -> np.ndarray:
        return np.flatnonzero(pc.binary_length(self._slots).to_numpy())

    @cached_property
    def _nesting(self) -> _Nesting:
        tag_ids = {"": _DOCUMENT}
        self_closing = pc.match_substring_regex(
            self._distinct, rf"^<{_TO_SELF_CLOSE}\z"
        ).to_pylist()

        def encode_tag(name: str, is_self_closing: bool) -> int:
            if name.startswith("/"):
                return -tag_ids.setdefault(name[1:], len(tag_ids) + 1)
            is_opening = not (
                is_self_closing
                or name in VOID_ELEMENTS
                or name in (*_RAW_TEXT, "!--", "!", "?")
            )
            return tag_ids.setdefault(name, len(tag_ids) + 1) if is_opening else 0

        codes = np.array(list(map(encode_tag, self._names.to_pylist(), self_closing)))[
            self._tokens
        ]
        is_opening = codes > 0
        ends = _match_end_tags(codes)
        depths = np.cumsum(is_opening - np.bincount(ends[is_opening])[:-1])
        # The innermost element is the last one opened at the same depth.
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        innermost = np.empty_like(ends)
        innermost[by_depth] = by_depth[
            np.maximum.accumulate(np.arange(len(codes)) * is_opening[by_depth])
        ]
        return _Nesting(innermost, ends)


def _match_end_tags(codes: np.ndarray) -> np.ndarray:
    """Return each element's end index. A positive code is a start tag and its negation is the matching end tag.

    A start tag immediately followed by its end tag matches it regardless of context. These pairs are
    removed in vectorized passes, leaving mostly misnested tags for the stack-based pass.
    """
    ends = np.arange(1, len(codes) + 1)
    tags = np.flatnonzero(codes)
    while 50 * len(
        pairs := np.flatnonzero(np.maximum(codes[tags[:-1]], 0) == -codes[tags[1:]])
    ) > len(tags):
        ends[tags[pairs]] = tags[pairs + 1]
        tags = np.delete(tags, [pairs, pairs + 1])
    stack, open_counts = [], Counter()
    for token, code in [
        *zip(tags.tolist(), codes[tags].tolist()),
        (len(codes), _DOCUMENT),
    ]:
        closing_code = -code if code == _DOCUMENT else code
        initial_count = open_counts[closing_code]
        while initial_count and open_counts[closing_code] == initial_count:
            element, end_code = stack.pop()
            ends[element] = token
            open_counts[end_code] -= 1
        if code > 0:
            stack.append((token, -code))
            open_counts[-code] += 1
    return ends


def _unescape(text: str) -> str:
    """Decode HTML character references, with a regex-free fast path for the common case of only ``&amp;``."""
    if text.count("&") == text.count("&amp;"):
        return text.replace("&amp;", "&")
    return unescape(_LONG_NUMBER.sub(r"&#\1", text))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    other_whitespace = WHITE_SPACE.replace(" ", "")
    return pc.replace_substring_regex(
        texts, f"[{WHITE_SPACE_CLASS}]{{2,}}|[{other_whitespace}]", " "
    )
