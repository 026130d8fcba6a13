"""Naive reference implementations of the operators, over a dictionary of texts keyed by document ID."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from pipekit.llm.queries import END_ID, VOCABULARY_FILE
from pipekit.llm.tokens import tokenizer_file

Texts = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def sliding_windows(values, width: int) -> list:
    values = values if isinstance(values, bytes) else tuple(values)
    return [values[start : start + width] for start in range(len(values) - width + 1)]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open intervals."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def tokenize(text: str | None, vocabulary_file: str = VOCABULARY_FILE) -> list[int]:
    return [
        *_tokenizer(vocabulary_file).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def simhash(text: str | None, width: int = 4) -> int:
    tokens = split_lowercase_words(text)
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bit_strings)))
            for bits in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        is_near_duplicate = (
            (fingerprints[left_id] ^ fingerprints[right_id]) % 2**64
        ).bit_count() <= max_distance
        if is_near_duplicate and components[left_id] is not components[right_id]:
            components[left_id] |= components[right_id]
            components.update(dict.fromkeys(components[right_id], components[left_id]))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_repeated_byte_offsets(texts: Texts, width: int) -> dict[int, set[int]]:
    """Return each document's byte offsets covered by a ``width``-byte substring that also occurs earlier."""
    seen, duplicate_offsets = set(), {}
    for doc_id in sorted(texts):
        duplicate_offsets[doc_id], covered_end = set(), 0
        for start, window in enumerate(
            sliding_windows((texts[doc_id] or "").encode(), width)
        ):
            if window in seen:
                duplicate_offsets[doc_id].update(
                    range(max(start, covered_end), start + width)
                )
                covered_end = start + width
            seen.add(window)
    return duplicate_offsets


def remove_bytes_at(text: str | None, offsets: set[int]) -> bytes:
    return bytes(
        byte
        for offset, byte in enumerate((text or "").encode())
        if offset not in offsets
    )


def maximal_repeats(texts: Texts, min_bytes: int) -> list[tuple]:
    """Find repeated substrings that are both left-maximal and right-maximal.

    Returns ``(first_doc_id, first_offset, length, doc_id, offset)`` for every occurrence.
    """
    occurrences_by_substring = defaultdict(list)
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        for start in range(len(data)):
            for end in range(start + min_bytes, len(data) + 1):
                adjacent_bytes = data[start - 1] if start else object(), (
                    data[end] if end < len(data) else object()
                )
                occurrences_by_substring[data[start:end]].append(
                    ((doc_id, start), *adjacent_bytes)
                )
    groups = [
        (len(substring), *zip(*occurrences))
        for substring, occurrences in occurrences_by_substring.items()
    ]
    return [
        (*locations[0], length, *location)
        for length, locations, left_bytes, right_bytes in groups
        if len(set(left_bytes)) > 1 and len(set(right_bytes)) > 1
        for location in locations
    ]


def find_verbatim_word_positions(texts: Texts, width: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``width``-word passage found in an earlier document."""
    first_doc_ids, duplicate_positions = {}, {}
    for doc_id in sorted(texts):
        passages = enumerate(
            sliding_windows(split_lowercase_words(texts[doc_id]), width)
        )
        starts = {
            start
            for start, passage in passages
            if first_doc_ids.setdefault(hash(passage), doc_id) < doc_id
        }
        duplicate_positions[doc_id] = {
            pos for start, end in runs(starts) for pos in range(start, end + width - 1)
        }
    return duplicate_positions


def find_similar_word_positions(
    texts: Texts, width: int, shingle_size: int, min_similarity: float
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a passage Jaccard-similar to one in an earlier document."""
    seen_passages, duplicate_positions = [], {}
    for doc_id in sorted(texts):
        shingles = sliding_windows(split_lowercase_words(texts[doc_id]), shingle_size)
        passages = list(
            map(set, sliding_windows(map(hash, shingles), width - shingle_size + 1))
        )
        duplicate_positions[doc_id] = {
            pos
            for start, passage in enumerate(passages)
            if any(
                len(passage & other) >= min_similarity * len(passage | other)
                for other in seen_passages
            )
            for pos in range(start, start + width)
        }
        seen_passages += passages
    return duplicate_positions


def find_similar_shingle_positions(
    doc_shingles: list, other_shingles: list, width: int, min_similarity: float
) -> set[int]:
    """Return the positions in ``doc_shingles`` from the first to the last shared shingle of each similar passage.

    Only passages of at least ``width`` shingles are compared.
    """

    def list_passages(shingles: list) -> list[tuple[range, set]]:
        spans = combinations(range(len(shingles) + 1), 2)
        return [
            (range(start, end), set(shingles[start:end]))
            for start, end in spans
            if end - start >= width
        ]

    matched_positions = set()
    candidates = list_passages(other_shingles)
    for span, passage in list_passages(doc_shingles):
        for candidate_span, candidate in candidates:
            if (
                min(
                    len(candidate_span) / len(span),
                    len(passage & candidate) / len(passage | candidate),
                )
                >= min_similarity
            ):
                shared_positions = [
                    pos for pos in span if doc_shingles[pos] in candidate
                ]
                matched_positions.update(
                    range(shared_positions[0], shared_positions[-1] + 1)
                )
    return matched_positions


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def find_repeated_lines(
    texts: Texts, max_edits: int, min_chars: int
) -> set[tuple[int, int]]:
    seen_by_length = defaultdict(set)
    duplicates = set()
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            lengths = range(
                max(min_chars, len(line) - max_edits), len(line) + max_edits + 1
            )
            fuzzy_matches = (
                is_within_edit_distance(line, other, max_edits)
                for length in lengths
                for other in seen_by_length[length]
            )
            if split_words(line) and (
                line in seen_by_length[len(line)]
                or len(line) >= min_chars
                and any(fuzzy_matches)
            ):
                duplicates.add((doc_id, line_no))
            seen_by_length[len(line)].add(line)
    return duplicates


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag whether the base rules fail."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )
