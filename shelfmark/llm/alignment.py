"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def patience_align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, ascending in both indices.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept. The
    gaps between anchors are aligned in the same way, since a word that is repeated overall may be unique within a gap.
    Equal words adjacent to an anchor match even if they are not unique.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        while (
            template_lo
            and text_lo < text_hi
            and template_lo < template_hi
            and text[text_lo] == template[template_lo]
        ):
            pairs.append((text_lo, template_lo))
            text_lo = text_lo + 1
            template_lo = template_lo + 1
        while (
            template_hi < len(template)
            and text_lo < text_hi
            and template_lo < template_hi
            and text[text_hi - 1] == template[template_hi - 1]
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))
        if text_lo == text_hi or template_lo == template_hi:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, template_lo, template_hi)
        anchors = longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    positions: dict[str, int] = {}
    for i in range(start, end):
        positions[words[i]] = -1 if words[i] in positions else i
    return {word: i for word, i in positions.items() if i >= 0}
