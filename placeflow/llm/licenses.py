"""License detection using conditional compression.

A candidate block is a window of text around license keywords (cues), sized to fit the longest template.
Each block is compressed once on its own and once with each template as a raw Zstandard dictionary: the
more of a template it contains, the more bytes are saved. The best-scoring templates are then aligned
with the block word by word. A match is accepted or rejected based on the exact differences and its
context: a preceding negation, or the SPDX expression after a label. No shuffle is required.
"""

import math
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.llm.alignment import find_fuzzy_matches
from placeflow.llm.batches import Batches, merge_spans, split_batches, select_doc_texts
from placeflow.llm.license_templates import (
    DECISIVE_WORDS,
    FIELD_LABEL,
    NEGATIONS,
    SPDX_LABEL,
    LicenseTemplate,
    build_standard_templates,
)

CUE_PATTERN = r"licen[cs]|rights|permission|redistribut|public\W+domain|creative\W*commons|gpl|\bcc\W*(?:by|0)\b"
# Longer blocks are split into overlapping chunks to keep the runtime linear on texts with many cues.
BLOCK_WORDS = 1000
# A template is a candidate if it saves this fraction of its own length. A full match saves about half.
MIN_WINNING_RATIO = 0.1
# Shorter templates skip the savings threshold, since a back-reference costs about as much as the literal.
MIN_RANKED_BYTES = 16
# Number of following words in the same clause that a negation applies to.
NEGATION_WINDOW_WORDS = 12
# Use optimal parsing with long matches only, so that coincidental matches rarely save any bytes.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 6,
    "target_length": 32,
    "search_log": 4,
}

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=v\d)|[^\W\d_]+", re.IGNORECASE)
# Words that are optional across variants of the same license text.
_STOP_WORDS = frozenset("a an the of terms v version".split())
# A clause ends at punctuation, a conjunction, a blank line, or a line break before a capital letter.
_CLAUSE_END = re.compile(
    r"[.!?;:,(]|\n\W*(?:\n|[A-Z])|(?i:\b(?:and|but|except|than|unless)\b)"
)
_LABEL = re.compile(
    r"""(?:SPDX\W+)?Licen[cs]e(?:\W+Identifier)?["']?\s*[:=]""", re.IGNORECASE
)
_LINE_BREAK = r"\r?\n[ \t*#/]*"
# Matches one id in an SPDX expression, possibly line-wrapped after a hyphen, and the operator after it.
_TERM = re.compile(
    rf"""(?P<gap>[ \t("']*+(?:{_LINE_BREAK}\(*)?)(?P<id>\w(?:(?:[\w.+-]|(?<=-){_LINE_BREAK})*[\w+])?)"""
    r"(?:[ \t)]+(?P<operator>AND|OR|WITH)\b)?",
    re.IGNORECASE,
)
_FINDING_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: str = CUE_PATTERN,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and the supporting ``findings`` for each input row.

    Each finding has a ``license_id``, ``start`` and ``end`` character offsets, ``saved_bytes``, and the
    word-level ``differences`` from the template. ``tolerance`` is the maximum fraction of words that may
    differ; version numbers and decisive words such as "not" must match. When matches overlap, the template
    with the most matching words is kept, with ties broken by template order. Matches negated within their
    clause are dropped. Each id in the SPDX expression after a label is a finding, even if it is unknown.

    Every template must match the ``cues`` regex. Null and empty texts produce no findings, and long
    texts are never truncated. Null and duplicate ids are passed through.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    templates = build_standard_templates() if templates is None else list(templates)
    if unmatched := [
        template
        for template in templates
        if not re.search(cues, template.text, re.IGNORECASE)
    ]:
        raise ValueError(f"No cue would ever lead to these templates: {unmatched}")
    findings_df = select_doc_texts(docs_df).mapInArrow(
        partial(_scan, templates, cues, tolerance), from_arrow_schema(_RESULT_SCHEMA)
    )
    return findings_df.selectExpr(
        "doc_id",
        "array_sort(array_distinct(findings.license_id)) AS licenses",
        "findings",
    )


def _scan(
    templates: list[LicenseTemplate], cues: str, tolerance: float, batches: Batches
) -> Batches:
    scanner = LicenseScanner(templates, cues, tolerance)
    for batch in split_batches(batches):
        findings = [[]] * batch.num_rows
        has_cue = pc.match_substring_regex(
            batch["text"], cues, ignore_case=True
        ).fill_null(False)
        for row_idx in pc.indices_nonzero(has_cue).to_pylist():
            findings[row_idx] = scanner.findings(
                batch["text"][row_idx].as_buffer().to_pybytes().decode(errors="replace")
            )
        yield pa.record_batch([batch["doc_id"], findings], schema=_RESULT_SCHEMA)


class LicenseScanner:
    """Matches text against license templates, using each template as a compression dictionary."""

    def __init__(
        self, templates: list[LicenseTemplate], cues: str, tolerance: float
    ) -> None:
        self._known = {
            template.license_id.lower(): template.license_id for template in templates
        }
        # Any id can follow the SPDX label, so collapse its templates into a single label-only template.
        collapsed = (
            (
                LicenseTemplate("", SPDX_LABEL)
                if tmpl.text.startswith(SPDX_LABEL)
                else tmpl
            )
            for tmpl in templates
        )
        self._templates = list(dict.fromkeys(collapsed))
        self._tolerance = tolerance
        self._cues = re.compile(cues, re.IGNORECASE)
        self._wordings = [
            [word for word, _, _ in _tokenize(template.text)]
            for template in self._templates
        ]
        self._reach = math.ceil(
            (1 + tolerance) * max(map(len, self._wordings), default=0)
        )
        self._step = max(BLOCK_WORDS, self._reach)
        self._plain, *self._primed = (
            _build_compressor(words, 3 * self._step) for words in ([], *self._wordings)
        )
        sizes = (
            len(_encode_words(template_words)) for template_words in self._wordings
        )
        self._winning = [
            MIN_WINNING_RATIO * size if size >= MIN_RANKED_BYTES else -math.inf
            for size in sizes
        ]

    def savings(self, words: list[str]) -> np.ndarray:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        block = _encode_words(words)
        return len(self._plain.compress(block)) - np.array(
            [len(compressor.compress(block)) for compressor in self._primed]
        )

    def findings(self, text: str) -> list[dict]:
        matches = [
            match for block in self._blocks(text) for match in self._claims(text, block)
        ]
        covered, accepted = bytearray(len(text)), []
        for _, finding in sorted(matches, key=lambda match: match[0]):
            start, end = finding["start"], finding["end"]
            if 1 not in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                accepted.append(finding)
        return sorted(accepted, key=lambda finding: finding["start"])

    def _blocks(self, text: str) -> Iterator[list[tuple[str, int, int]]]:
        """Yield token blocks around cues. Every template has a cue, so all matches lie within ``_reach`` words of one."""
        tokens = _tokenize(text)
        cue_indices = np.searchsorted(
            [end for _, _, end in tokens],
            [cue.start() for cue in self._cues.finditer(text)],
        )
        for span_start, span_end in zip(
            *merge_spans(
                np.maximum(cue_indices - self._reach, 0), cue_indices + self._reach + 1
            )
        ):
            for block_start in range(
                span_start, min(span_end, len(tokens)), self._step
            ):
                yield tokens[
                    block_start : min(block_start + self._step + self._reach, span_end)
                ]

    def _claims(
        self, text: str, block: list[tuple[str, int, int]]
    ) -> Iterator[tuple[tuple, dict]]:
        """Yield a sort key and finding for each confirmed match of a candidate template. Better matches sort first."""
        words = [word for word, _, _ in block]
        savings = self.savings(words)
        vocabulary = set(words)
        for idx in np.argsort(-savings, kind="stable").tolist():
            template_words = self._wordings[idx]
            max_edits = int(self._tolerance * len(template_words))
            if (
                savings[idx] < self._winning[idx]
                or sum(word not in vocabulary for word in template_words) > max_edits
            ):
                continue
            for first, last, differences in _find_alignments(
                template_words, words, max_edits
            ):
                num_edits = sum(
                    max(len(expected), len(found)) for expected, found in differences
                )
                if num_edits > max_edits or any(
                    _is_decisive(*difference) for difference in differences
                ):
                    continue
                for license_span in self._stated(
                    self._templates[idx], text, block[first][1], block[last][2]
                ):
                    evidence = int(savings[idx]), [
                        tuple(map(" ".join, difference)) for difference in differences
                    ]
                    yield (num_edits - len(template_words), idx), dict(
                        zip(_FINDING_TYPE.names, (*license_span, *evidence))
                    )

    def _stated(
        self, template: LicenseTemplate, text: str, start: int, end: int
    ) -> list[tuple[str, int, int]]:
        """Return the id and character span of each license declared by the statement around a template match."""
        if not template.text.startswith((SPDX_LABEL, FIELD_LABEL)):
            return (
                [] if _is_negated(text, start) else [(template.license_id, start, end)]
            )
        if not (label := _LABEL.match(text, start)):
            return []
        terms = list(self._expression(text, label.end()))
        if terms and terms[0][2] >= end:
            return [(terms[0][0], start, terms[0][2]), *terms[1:]]
        return [(template.license_id, start, end)] if template.license_id else []

    def _expression(self, text: str, pos: int) -> Iterator[tuple[str, int, int]]:
        """Parse the ids in an SPDX expression, skipping WITH exceptions. Stop at an unknown id that could be prose."""
        operator = "AND"
        while operator and (term := _TERM.match(text, pos)):
            license_id = re.sub(_LINE_BREAK, "", term["id"])
            if license_id.lower() not in self._known and (
                "\n" in term["gap"] or not operator.isupper()
            ):
                return
            if operator.upper() != "WITH":
                yield self._known.get(license_id.lower(), license_id), *term.span("id")
            operator, pos = term["operator"], term.end()


def _is_negated(text: str, start: int) -> bool:
    """Return whether a negation appears shortly before ``start`` in the same clause."""
    lookback_chars, words = 64, []
    while len(words) <= NEGATION_WINDOW_WORDS:
        lookback_chars *= 4
        *previous_clauses, clause = _CLAUSE_END.split(
            text[max(start - lookback_chars, 0) : start + 1]
        )
        words = _WORD.findall(re.sub("n['’]t", " not", clause[:-1].lower()))
        if previous_clauses or lookback_chars >= start:
            break
    return not NEGATIONS.isdisjoint(words[-NEGATION_WINDOW_WORDS:])


def _find_alignments(
    template_words: list[str], words: list[str], max_edits: int
) -> Iterator[tuple[int, int, list]]:
    """Yield the first and last word index and the differences for each match within ``max_edits`` of the template."""
    for start, end, _ in find_fuzzy_matches(template_words, words, max_edits):
        found = words[start:end]
        opcodes = SequenceMatcher(
            None, template_words, found, autojunk=False
        ).get_opcodes()
        yield start, end - 1, [
            (template_words[i1:i2], found[j1:j2])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]


def _is_decisive(expected: list[str], found: list[str]) -> bool:
    """Return whether a difference invalidates the match. Inserted numbers are ignored as clause numbering."""
    return any(word[0].isdigit() for word in expected) or not DECISIVE_WORDS.isdisjoint(
        {*expected} ^ {*found}
    )


def _tokenize(text: str) -> list[tuple[str, int, int]]:
    """Split text into normalized words with their character spans, dropping stop words."""
    tokens = ((match[0].lower(), *match.span()) for match in _WORD.finditer(text))
    return [
        (word.replace("licence", "license").removesuffix(".0"), start, end)
        for word, start, end in tokens
        if word not in _STOP_WORDS
    ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(
    template_words: list[str], window_words: int
) -> zstandard.ZstdCompressor:
    bits = (4 * window_words).bit_length()
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(template_words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        **COMPRESSION_PARAMS, hash_log=bits, chain_log=bits, window_log=bits + 3
    )
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
