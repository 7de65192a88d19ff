"""Suffix sorting by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016), for one bounded block of text.

A suffix's *Lyndon prefix* extends to the start of the next lexicographically smaller suffix. Suffixes are first
grouped by Lyndon prefix; the order within each group is then induced in a single pass. The algorithm needs
neither lexicographic renaming nor recursion.
"""

from __future__ import annotations

from collections import defaultdict


def compute_lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and a pointer to its previous smaller suffix (-1 if there is none).

    A group's ID is its start index in the suffix array. Suffixes are initially grouped by first byte, and
    groups are processed in descending order. The current group is final, and its prefix extends the prefix
    of every suffix its members point to. Those suffixes are split into new groups at the end of their
    existing groups, with more incoming pointers ranking higher.
    """
    length = len(text)
    # The extra entry is a sentinel read at index -1. It is smaller than every group ID, so it ends pointer traversal.
    group_ids = [-1] * (length + 1)
    prev_smaller = [-1] * length
    group_sizes: list[int] = [0] * length
    group_members: list[list[int] | None] = [None] * length

    by_first_byte = defaultdict(list)
    for position, byte in enumerate(text):
        by_first_byte[byte].append(position)
    start = 0
    for _, positions in sorted(by_first_byte.items()):
        group_members[start], group_sizes[start] = positions, len(positions)
        for position in positions:
            group_ids[position] = start
        start += len(positions)

    for current_group in range(length - 1, -1, -1):
        if not group_sizes[current_group]:
            continue
        pointer_counts: dict[int, int] = {}
        for position in group_members[current_group]:
            # Skip stale entries for suffixes that have since moved to a higher group.
            if group_ids[position] == current_group:
                candidate = position - 1
                while group_ids[candidate] >= current_group:
                    candidate = prev_smaller[candidate]
                prev_smaller[position] = candidate
                pointer_counts[candidate] = pointer_counts.get(candidate, 0) + 1
        pointer_counts.pop(-1, None)

        subgroups: dict[int, list[int]] = {}
        for position, count in pointer_counts.items():
            subgroups.setdefault(count * length + group_ids[position], []).append(
                position
            )
        for key in sorted(subgroups, reverse=True) if len(subgroups) > 1 else subgroups:
            positions = subgroups[key]
            old_group = key % length
            group_sizes[old_group] -= len(positions)
            new_group = old_group + group_sizes[old_group]
            group_members[new_group], group_sizes[new_group] = positions, len(positions)
            for position in positions:
                group_ids[position] = new_group
    return group_ids[:length], prev_smaller


def build_suffix_array(text: bytes) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order.

    Suffixes in a group share a Lyndon prefix, so they are ordered by the suffix that follows it. That suffix
    is smaller, so the scan reaches it first. Starting from the position just before it, the previous-smaller
    pointers visit exactly the suffixes whose Lyndon prefix ends there.
    """
    group_ids, prev_smaller = compute_lyndon_groups(text)
    # Index 0 holds the empty suffix, so every group is offset by one.
    suffix_array = [len(text)] * (len(text) + 1)
    next_free_slot = list(range(1, len(text) + 1))
    group_ids.append(-1)
    for suffix_start in suffix_array:
        position = suffix_start - 1
        while (group_id := group_ids[position]) >= 0:
            suffix_array[next_free_slot[group_id]] = position
            next_free_slot[group_id] += 1
            group_ids[position] = -1
            position = prev_smaller[position]
    return suffix_array[1:]
