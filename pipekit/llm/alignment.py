"""Branch-and-bound search for similar passages between a *query* and a *reference* shingle sequence.

For a Jaccard similarity threshold ``t``, weight each distinct shingle of a reference passage 1 if it is shared
with the query passage and ``-t`` otherwise. The passages are similar if and only if the weights sum to at least
``t`` times the query passage's distinct shingle count, so prefix sums find all similar reference passages at once.
A *box* is a search node: a range of start positions and a range of end positions. Weighting every uncertain
shingle optimistically gives an upper bound that prunes a whole box or narrows its reference search range.

Most comparisons need no branching. If no shingle repeats and the shared ones appear in the same order, the best
passages begin and end with whole *matches* (runs common to both sides), whose lengths determine the similarity.
"""

import math
from collections.abc import Iterator

import numpy as np

from pipekit.llm import arrays

_ROUNDING_TOLERANCE = 1e-6
_LARGE_SUM_TOLERANCE = 0.01
# Shingles that occur more often than this in a document pair fall back to branch and bound.
_MAX_OCCURRENCES = 4


def find_aligned_spans(
    prev_indices: np.ndarray,
    bounds: np.ndarray,
    is_query: np.ndarray,
    width: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bound the result of ``find_similar_spans`` for all query rows and their preceding reference rows at once.

    Return a lower bound (the starts and ends of spans that are definitely covered) and an upper bound (a mask
    of the shingles that may be covered). They differ only because of *irregular* shingles, which are repeated
    or out of order: the lower bound treats these as unshared and the upper bound as shared.

    :param prev_indices: the ``previous_occurrence_indices`` of the shingles.
    """
    rows = arrays.row_indices(bounds)
    (query_starts, ref_starts, lengths), is_irregular = _find_ordered_matches(
        prev_indices, rows, is_query
    )
    pair_ids = arrays.row_indices(
        arrays.run_bounds(rows[query_starts], rows[ref_starts])
    )
    n_matched = arrays.lengths_to_bounds(lengths)
    query_ends = query_starts + lengths
    ref_ends = ref_starts + lengths

    # Two passages are similar if their overlap is at least this fraction of their combined length.
    cost = max(min_similarity / (1 + min_similarity), _ROUNDING_TOLERANCE)
    # Offset each row pair's scores far enough below the previous pair's that no span crosses pairs.
    pair_offsets = pair_ids * 4.0 * (len(rows) + n_matched[-1])
    start_scores = n_matched[:-1] - cost * (query_starts + ref_starts) - pair_offsets
    end_scores = (
        n_matched[1:]
        - cost * (query_ends + ref_ends)
        - pair_offsets
        + _LARGE_SUM_TOLERANCE
    )

    def find_spans(
        start_bonus: np.ndarray, end_bonus: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        last_matches = arrays.last_index_at_least(
            end_scores + end_bonus, start_scores + start_bonus
        )
        pending = np.arange(len(query_starts))
        # A side shorter than width is padded with unshared shingles, which can invalidate a candidate end.
        while len(pending := pending[last_matches[pending] >= pending]):
            last = last_matches[pending]
            sizes = np.maximum(
                [
                    query_ends[last] - query_starts[pending],
                    ref_ends[last] - ref_starts[pending],
                ],
                width,
            ).sum(axis=0)
            n_shared = (
                n_matched[last + 1]
                + end_bonus[last]
                - n_matched[pending]
                - start_bonus[pending]
            )
            pending = pending[n_shared < cost * sizes - _ROUNDING_TOLERANCE]
            last_matches[pending] -= 1
        is_similar = last_matches >= np.arange(len(query_starts))
        return query_starts[is_similar], query_ends[last_matches[is_similar]]

    irregular_indices = np.flatnonzero(is_irregular)
    row_bonuses = np.diff(irregular_indices.searchsorted(bounds)) / 2

    def compute_bonuses(starts: np.ndarray) -> np.ndarray:
        # An irregular shingle is at best half of a shared pair. Beyond the radius, its cost exceeds its bonus.
        row = rows[starts]
        radius = width + row_bonuses[row] / cost
        return (
            irregular_indices.searchsorted(
                np.clip(
                    [starts - radius, starts + lengths + radius],
                    *bounds[[row, row + 1]],
                )
            )
            / 2
        )

    is_candidate = arrays.span_mask(
        *find_spans(*(compute_bonuses(query_starts) + compute_bonuses(ref_starts))),
        len(rows),
    )
    # A span with slack above the threshold can extend past its matches to an irregular shingle.
    slack = np.array(
        [
            np.maximum.accumulate(end_scores[::-1])[::-1] - start_scores,
            end_scores - np.minimum.accumulate(start_scores),
        ]
    )
    left_margin, right_margin = (
        slack + row_bonuses[rows[query_starts]] + row_bonuses[rows[ref_starts]]
    ) / cost
    endpoints = np.concatenate([[-1], irregular_indices, [len(rows)]])
    lows = endpoints[
        endpoints.searchsorted(
            np.clip(
                query_starts - left_margin, bounds[rows[query_starts]], query_starts
            )
        )
    ]
    highs = (
        endpoints[
            endpoints.searchsorted(
                np.clip(
                    query_ends + right_margin,
                    query_ends,
                    bounds[rows[query_starts] + 1],
                )
            )
            - 1
        ]
        + 1
    )
    extended_spans = np.array(
        [np.minimum(lows, query_starts), np.maximum(highs, query_ends)]
    )[:, is_candidate[query_starts]]
    has_enough_irregular = (
        2 * row_bonuses >= min_similarity * width - _ROUNDING_TOLERANCE
    )
    return (
        *find_spans(*np.zeros((2, len(query_starts)))),
        is_candidate
        | arrays.span_mask(*extended_spans, len(rows))
        | has_enough_irregular[rows],
    )


def find_similar_spans(
    query: np.ndarray,
    ref: np.ndarray,
    is_resolved: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[slice]:
    """Yield the ``query`` passages similar to a passage in ``ref``, trimmed to their first and last shared shingle.

    Both passages have at least ``width`` shingles, and the reference passage is at least ``min_similarity`` times
    as long as the query passage. Spans fully covered by earlier spans and the ``is_resolved`` mask are skipped.
    """
    is_covered = is_resolved.copy()
    vocabulary, codes = np.unique(np.concatenate([query, ref]), return_inverse=True)
    query, ref = codes[: len(query)], codes[len(query) :]

    def build_member_mask(shingles: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(vocabulary), bool)
        is_member[shingles] = True
        return is_member

    def trim_to_shared(start: int, end: int, ref_shingles: np.ndarray) -> slice:
        shared = start + build_member_mask(ref_shingles)[query[start:end]].nonzero()[0]
        return (
            slice(int(shared[0]), int(shared[-1]) + 1) if len(shared) else slice(0, 0)
        )

    full_span = trim_to_shared(0, len(query), ref)
    if is_covered[full_span].all():
        return
    prev_indices = arrays.previous_occurrence_indices(ref)
    distinct_counts = arrays.sliding_distinct_sums(
        np.ones(len(query)), arrays.previous_occurrence_indices(query), width
    )
    # Try the passage spanning all shared shingles first, since it usually covers every other result.
    start = min(full_span.start, len(query) - width)
    end = max(full_span.stop, start + width)
    boxes = [
        (0, len(query), 0, len(query), 0, len(ref)),
        (start, start, end, end, 0, len(ref)),
    ]
    while boxes:
        min_start, max_start, min_end, max_end, low, high = boxes.pop()
        max_start = min(max_start, max_end - width)
        min_end = max(min_end, min_start + width)
        ref_window = ref[low:high]
        if (
            min_start > max_start
            or is_covered[trim_to_shared(min_start, max_end, ref_window)].all()
        ):
            continue

        in_any = build_member_mask(query[min_start:max_end])
        in_all = build_member_mask(query[max_start:min_end])
        if min_end - max_start >= width:
            min_distinct = np.count_nonzero(in_all)
            uncertain_weight = 1 - min_similarity
        else:
            min_distinct = distinct_counts[min_start : max_start + 1].min()
            uncertain_weight = 1
        weights = np.where(
            in_all[ref_window],
            1.0,
            np.where(in_any[ref_window], uncertain_weight, -min_similarity),
        )
        min_length = max(
            width,
            math.ceil(min_similarity * (min_end - max_start) - _ROUNDING_TOLERANCE),
        )
        positions = _find_candidate_positions(
            weights,
            prev_indices[low:high] - low,
            min_length,
            min_similarity * min_distinct - _ROUNDING_TOLERANCE,
        )
        if (
            not len(positions)
            or is_covered[
                span := trim_to_shared(min_start, max_end, ref_window[positions])
            ].all()
        ):
            continue

        # Longer passages in the box may need leading unshared reference shingles to meet the minimum length.
        padding = max(0, math.ceil(min_similarity * (max_end - min_start)) - min_length)
        ref_range = (
            max(low, low + int(positions[0]) - padding),
            low + int(positions[-1]) + 1,
        )
        if min_start == max_start and min_end == max_end:
            is_covered[span] = True
            yield span
        elif max_start - min_start >= max_end - min_end:
            middle = (min_start + max_start) // 2
            boxes.append((middle + 1, max_start, min_end, max_end, *ref_range))
            boxes.append((min_start, middle, min_end, max_end, *ref_range))
        else:
            middle = (min_end + max_end) // 2
            boxes.append((min_start, max_start, min_end, middle, *ref_range))
            boxes.append((min_start, max_start, middle + 1, max_end, *ref_range))


def _find_ordered_matches(
    prev_indices: np.ndarray, rows: np.ndarray, is_query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches (query starts, reference starts, lengths), ordered per row pair, and the irregular mask."""
    repeats = np.flatnonzero(prev_indices >= 0)
    first_indices = arrays.first_occurrence_indices(prev_indices)
    is_irregular = np.bincount(first_indices, minlength=len(rows)) > _MAX_OCCURRENCES
    is_irregular[
        first_indices[repeats[rows[prev_indices[repeats]] == rows[repeats]]]
    ] = True
    is_irregular = is_irregular[first_indices]

    query_pos = ref_pos = repeats[is_query[repeats] & ~is_irregular[repeats]]
    matches = [np.empty((3, 0), np.int64)]
    while len(query_pos):
        ref_pos = prev_indices[ref_pos]
        runs = arrays.run_bounds(
            query_pos - np.arange(len(query_pos)),
            query_pos - ref_pos,
            rows[query_pos],
            rows[ref_pos],
        )
        matches.append(
            np.stack([query_pos[runs[:-1]], ref_pos[runs[:-1]], np.diff(runs)])
        )
        has_previous = prev_indices[ref_pos] >= 0
        query_pos = query_pos[has_previous]
        ref_pos = ref_pos[has_previous]
    matches = np.hstack(matches)
    matches = matches[:, ~is_query[matches[1]]]
    matches = matches[:, np.lexsort((matches[0], rows[matches[1]]))]

    while True:
        inversions = np.flatnonzero(
            (np.diff(rows[matches[:2]]) == 0).all(axis=0) & (np.diff(matches[1]) < 0)
        )
        if not len(inversions):
            return matches, is_irregular
        shorter = inversions + (matches[2, inversions + 1] < matches[2, inversions])
        for starts in matches[:2, shorter]:
            is_irregular[arrays.concat_ranges(starts, matches[2, shorter])] = True
        matches = np.delete(matches, shorter, axis=1)


def _find_candidate_positions(
    weights: np.ndarray, prev_indices: np.ndarray, min_length: int, min_sum: float
) -> np.ndarray:
    """Return the positions in spans of at least ``min_length`` whose distinct shingle weights reach ``min_sum``.

    For longer spans, starting at the beginning of a run of non-negative weights is never worse, so only those
    starts are checked.
    """
    if len(weights) < min_length:
        return np.empty(0, np.int64)
    ends = np.zeros(len(weights), np.int64)
    window_starts = (
        arrays.sliding_distinct_sums(weights, prev_indices, min_length) >= min_sum
    ).nonzero()[0]
    ends[window_starts] = window_starts + min_length

    is_start = weights[: len(weights) - min_length + 1] >= 0
    is_start[1:] &= ~is_start[:-1]
    starts = is_start.nonzero()[0]
    # Start positions can share prefix sums unless a shingle between them occurs again later.
    n_repeated = np.sort(prev_indices[prev_indices >= 0]).searchsorted(starts)
    for count in set(n_repeated.tolist()):
        group = starts[n_repeated == count]
        first = group[0]
        prefix_sums = np.concatenate(
            [[0], (weights[first:] * (prev_indices[first:] < first)).cumsum()]
        )
        max_ends = first + arrays.last_index_at_least(
            prefix_sums, prefix_sums[group - first] + min_sum
        )
        ends[group] = np.where(max_ends - group >= min_length, max_ends, 0)
    return (np.maximum.accumulate(ends) > np.arange(len(ends))).nonzero()[0]
