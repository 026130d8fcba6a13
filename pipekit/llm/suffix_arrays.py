"""Maximal repeat detection using an enhanced suffix array: sorted suffixes, an LCP array and preceding bytes.

Adjacent suffixes with a common prefix form nested longest-common-prefix (LCP) intervals, which are
traversed bottom-up with a stack (Abouelhoda et al., *Replacing Suffix Trees with Enhanced Suffix Arrays*,
2004). An interval's prefix cannot be extended to the right. It is a maximal repeat if it is also
left-diverse, meaning that its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

# Sentinel for a left-diverse context: mixed preceding bytes, or the start of a text, which matches nothing.
DIVERSE = -1


def find_repeat_groups(
    suffixes: Sequence[bytes], preceding_bytes: Sequence[int], min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the length of each maximal repeat and the indices of all suffixes that start with it.

    A repeat is yielded before any repeat that is a prefix of it.

    :param preceding_bytes: the byte that precedes each suffix, or ``DIVERSE``.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        *starmap(
            _common_prefix_length, pairwise(map(suffixes.__getitem__, suffix_array))
        ),
        0,
    ]
    interval_stack = [(0, 0, DIVERSE)]
    for rank, (suffix_index, lcp) in enumerate(zip(suffix_array, lcp_array)):
        lcp = lcp if lcp >= min_length else 0
        start = rank
        left_byte = preceding_bytes[suffix_index]
        while lcp < interval_stack[-1][0]:
            length, start, interval_left_byte = interval_stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if left_byte == DIVERSE:
                yield length, suffix_array[start : rank + 1]
        if lcp > interval_stack[-1][0]:
            interval_stack.append((lcp, start, left_byte))
        elif lcp and left_byte != interval_stack[-1][2]:
            interval_stack[-1] = (lcp, interval_stack[-1][1], DIVERSE)


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8
