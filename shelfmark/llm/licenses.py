"""Detect license texts and notices in documents using patience alignment against templates.

Words are rarely unique across a whole document, and never within a repeated notice. Each occurrence of a template
bigram therefore seeds a candidate region, and alignment runs within that region. Insertions can push part of the
template outside the region, so the alignment is also extended in both directions from the seed for as long as
template words continue to match.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.errors import ConfigError
from shelfmark.llm.alignment import Pair, patience_align
from shelfmark.llm.license_templates import DEFAULT_TEMPLATES, Template
from shelfmark.llm.rows import to_utf8_bytes

# A word is an alphanumeric run; a version such as 2.0 counts as one. Case, punctuation and whitespace are ignored.
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")

# Extend an alignment across this many consecutive unmatched words, or a third of the template length if larger.
GAP_WORDS = 8

_MATCH = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES = pa.list_(_MATCH)


class _TokenizedTemplate(NamedTuple):
    """A template's words and the index ranges of its required phrases."""

    license: str
    words: list[str]
    required: list[range]


class _Match(NamedTuple):
    aligned: int
    coverage: float
    license: str
    first: int
    last: int
    places: frozenset[int]
    required_places: frozenset[int]


# (template index, expected start position in the text) -> offset of a seed within the template.
_Regions = dict[tuple[int, int], int]


class LicenseMatcher:
    """Match text against license templates, using a bigram index to find candidate regions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._wordings = [_tokenize_template(template) for template in templates]
        seeds = defaultdict(list)
        for template_idx, template in enumerate(self._wordings):
            # A match must contain every required phrase, so indexing one bigram from one of them is sufficient.
            phrases = [phrase for phrase in template.required if len(phrase) > 1]
            for pos in phrases[0][:1] if phrases else range(len(template.words) - 1):
                seeds[template.words[pos], template.words[pos + 1]].append(
                    (template_idx, pos)
                )
        self._seeds = dict(seeds)

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return each match's license, coverage and code point span, keeping the longest where matches overlap."""
        words = _words(text)
        regions = self._regions(words)
        if not regions:
            return []
        local_matches = _select_longest_matches(
            self._close_matches(words, regions), len(words)
        )
        match_by_pos = {
            pos: match
            for match in local_matches
            for pos in range(match.first, match.last + 1)
        }
        extended_matches = (
            m
            for m in self._stretched_matches(words, regions)
            if _supersedes_overlaps(m, match_by_pos)
        )
        selected = _select_longest_matches(
            [*local_matches, *extended_matches], len(words)
        )
        spans = [word.span() for word in _WORD.finditer(text)] if selected else []
        selected.sort(key=lambda match: match.first)
        return [
            (match.license, match.coverage, spans[match.first][0], spans[match.last][1])
            for match in selected
        ]

    def _regions(self, words: list[str]) -> _Regions:
        """Find candidate regions from seed bigrams, skipping templates that the text's vocabulary cannot match."""
        hits = compress(count(), map(self._seeds.__contains__, zip(words, words[1:])))
        regions = {
            (idx, pos - offset): offset
            for pos in hits
            for idx, offset in self._seeds[words[pos], words[pos + 1]]
        }
        vocabulary = set(words) if regions else set()
        candidate_templates = {
            idx
            for idx in {idx for idx, _ in regions}
            if self._may_match(idx, vocabulary)
        }
        return {
            region: offset
            for region, offset in regions.items()
            if region[0] in candidate_templates
        }

    def _may_match(self, template_idx: int, vocabulary: set[str]) -> bool:
        _, words, required = self._wordings[template_idx]
        if not all(words[pos] in vocabulary for phrase in required for pos in phrase):
            return False
        return (
            sum(map(vocabulary.__contains__, words)) / len(words) >= self._min_coverage
        )

    def _close_matches(self, words: list[str], regions: _Regions) -> Iterator[_Match]:
        for template_idx, origin in regions:
            template = self._wordings[template_idx]
            size = len(template.words)
            # The padded region allows for insertions; the exact region avoids interference from adjacent notices.
            for margin in {0, size // 3}:
                start = max(0, origin - margin)
                region = words[start : origin + size + margin]
                if self._may_match(template_idx, set(region)):
                    pairs = patience_align(region, template.words)
                    yield from self._accepted(
                        template, [(start + pos, offset) for pos, offset in pairs]
                    )

    def _stretched_matches(
        self, words: list[str], regions: _Regions
    ) -> Iterator[_Match]:
        for (template_idx, origin), offset in regions.items():
            template, seed = self._wordings[template_idx], (origin + offset, offset)
            backward, forward = (
                _extend_alignment(words, template.words, seed, direction)
                for direction in (-1, 1)
            )
            yield from self._accepted(template, sorted({*backward, *forward}))

    def _accepted(
        self, template: _TokenizedTemplate, pairs: list[Pair]
    ) -> Iterator[_Match]:
        coverage = len(pairs) / len(template.words)
        if coverage >= self._min_coverage and _contains_required_phrases(
            pairs, template.required
        ):
            positions = frozenset(pos for pos, _ in pairs)
            required = frozenset(
                pos
                for pos, offset in pairs
                if any(offset in phrase for phrase in template.required)
            )
            yield _Match(
                len(pairs),
                coverage,
                template.license,
                pairs[0][0],
                pairs[-1][0],
                positions,
                required,
            )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses`, the highest `coverage` and all `matches` for each row of `docs`.

    Each match has a `license`, a `coverage` (the fraction of template words aligned) and `start` and `end` offsets
    in code points. Texts are scanned in full, in a single pass with no shuffle.

    Null, empty and unmatched texts produce empty lists and coverage 0. If templates match the same words equally
    well, the license whose name sorts last is reported. Duplicate rows and rows with a null id are scanned
    independently. Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < min_coverage <= 1:
        raise ConfigError(
            f"the coverage must be above 0 and at most 1, not {min_coverage}"
        )
    matcher = LicenseMatcher(templates, min_coverage)

    @arrow_udf(from_arrow_type(_MATCHES))
    def match_licenses_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.matches(text.as_py().decode(errors="replace")) for text in texts],
            _MATCHES,
        )

    return docs.select(
        "doc_id", match_licenses_udf(to_utf8_bytes("text")).alias("matches")
    ).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        "matches",
    )


def _extend_alignment(
    words: list[str], template: list[str], seed: Pair, direction: int
) -> list[Pair]:
    """Extend an alignment forward (`direction` 1) or backward (-1) from a seed, growing the region as words match."""
    (pos, offset), max_gap = seed, max(len(template) // 3, GAP_WORDS)
    # The empty string is a sentinel for the seed. It is unique, so it always anchors the alignment.
    target = ["", *template[offset::direction][1:]]
    max_len = pos + 1 if direction < 0 else len(words) - pos
    best, length = [(0, 0)], 0
    while len(best) < len(target) and length < (
        limit := min(max_len, best[-1][0] - best[-1][1] + len(target) + max_gap)
    ):
        # Grow in small steps so a word is matched before an adjacent notice introduces a duplicate of it.
        length = min(limit, max(len(target), length + max_gap - GAP_WORDS + 1))
        region = ["", *(words[pos + direction * step] for step in range(1, length))]
        best = max(best, patience_align(region, target), key=len)
    return [
        (pos + direction * text_pos, offset + direction * template_pos)
        for text_pos, template_pos in best
    ]


def _supersedes_overlaps(match: _Match, match_by_pos: dict[int, _Match]) -> bool:
    """Return whether every overlapping match is a weaker match of the same notice rather than an adjacent notice."""
    overlapping = {
        match_by_pos[pos]
        for pos in range(match.first, match.last + 1)
        if pos in match_by_pos
    }
    return all(
        other.aligned < match.aligned
        and other.coverage <= match.coverage
        and other.required_places <= match.places
        for other in overlapping
    )


def _select_longest_matches(
    candidates: Iterable[_Match], word_count: int
) -> list[_Match]:
    """Greedily select non-overlapping matches, longest first."""
    selected, covered = [], bytearray(word_count)
    for match in sorted(candidates, reverse=True):
        if not any(covered[match.first : match.last + 1]):
            covered[match.first : match.last + 1] = b"\1" * (
                match.last + 1 - match.first
            )
            selected.append(match)
    return selected


def _words(text: str) -> list[str]:
    # Dotted capital I is the only letter that gets longer when lowercased, which would shift later word positions.
    return _WORD.findall(text.replace("İ", "i").lower())


def _tokenize_template(template: Template) -> _TokenizedTemplate:
    words, required = _words(template.text), []
    if len(words) < 2:
        raise ValueError(f"the template of {template.license} needs at least two words")
    for phrase in map(_words, template.required):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"the template of {template.license} does not hold its required phrase {phrase}"
            )
        required.append(range(starts[0], starts[0] + len(phrase)))
    return _TokenizedTemplate(template.license, words, required)


def _contains_required_phrases(pairs: list[Pair], phrases: list[range]) -> bool:
    shifts = {template_pos: text_pos - template_pos for text_pos, template_pos in pairs}
    return all(
        pos in shifts and shifts[pos] == shifts[phrase[0]]
        for phrase in phrases
        for pos in phrase
    )
