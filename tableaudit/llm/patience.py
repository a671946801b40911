"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, strictly increasing on both sides.

    The longest increasing subsequence of items that are unique on both sides is matched first. The gaps between these
    anchors are then aligned in the same way. A gap without anchors falls back to its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        if not left_range or not right_range:
            continue
        anchors = _longest_increasing_subsequence(
            _find_unique_matches(left, right, left_range, right_range)
        ) or _match_prefix_and_suffix(left, right, left_range, right_range)
        if anchors:
            matches += anchors
            starts = [(left_range.start - 1, right_range.start - 1), *anchors]
            stops = [*anchors, (left_range.stop, right_range.stop)]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(starts, stops, strict=True)
            ]
    return sorted(matches)


def common_blocks(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[range]:
    """Return the index ranges in ``left`` that ``align_in_passes`` matches to consecutive indices in ``right``."""
    blocks, expected = [], None
    for left_idx, right_idx in align_in_passes(left, right):
        start = blocks.pop().start if (left_idx, right_idx) == expected else left_idx
        blocks.append(range(start, left_idx + 1))
        expected = left_idx + 1, right_idx + 1
    return blocks


def align_in_passes(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Run ``align``, realign the unmatched items of ``left``, and return all matches sorted by left index.

    Matches within one alignment cannot cross, so a single pass misses moved or repeated blocks. Each further pass
    aligns half of the previous pass's unmatched items with their candidates in ``right``. The inputs keep shrinking,
    so even a reversed sequence takes only a logarithmic number of rounds.
    """
    matches = dict(align(left, right))
    right_indices_by_item = defaultdict(list)
    for idx, item in enumerate(right):
        right_indices_by_item[item].append(idx)
    pending = [
        [
            idx
            for idx, item in enumerate(left)
            if idx not in matches and item in right_indices_by_item
        ]
    ]
    while pending:
        left_indices = pending.pop()
        items = [left[idx] for idx in left_indices]
        right_indices = sorted(
            idx
            for item, count in Counter(items).items()
            for idx in right_indices_by_item[item][:count]
        )
        matches.update(
            (left_indices[i], right_indices[j])
            for i, j in align(items, [right[idx] for idx in right_indices])
        )
        if len(left_indices) > 1 and (
            unmatched := [idx for idx in left_indices if idx not in matches]
        ):
            pending += [
                unmatched[: len(unmatched) // 2],
                unmatched[len(unmatched) // 2 :],
            ]
    return sorted(matches.items())


def _find_unique_matches(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_range: range,
    right_range: range,
) -> list[Match]:
    left_counts = Counter(left[i] for i in left_range)
    right_counts = Counter(right[j] for j in right_range)
    right_index_by_item = {
        right[j]: j for j in right_range if right_counts[right[j]] == 1
    }
    return [
        (i, right_index_by_item[left[i]])
        for i in left_range
        if left_counts[left[i]] == 1 and left[i] in right_index_by_item
    ]


def _match_prefix_and_suffix(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_range: range,
    right_range: range,
) -> list[Match]:
    max_matches = min(len(left_range), len(right_range))
    prefix_len = next(
        (n for n in range(max_matches) if left[left_range[n]] != right[right_range[n]]),
        max_matches,
    )
    suffix_len = next(
        (
            n
            for n in range(max_matches)
            if left[left_range[-1 - n]] != right[right_range[-1 - n]]
        ),
        max_matches,
    )
    # If the prefix and suffix overlap, prefer the one adjacent to an anchor, so that it extends an existing block.
    prefix_len, suffix_len = (
        (prefix_len, min(suffix_len, max_matches - prefix_len))
        if left_range.start
        else (min(prefix_len, max_matches - suffix_len), suffix_len)
    )
    return [
        (left_range[n], right_range[n])
        for n in (*range(prefix_len), *range(-suffix_len, 0))
    ]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``matches`` with increasing right indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
