"""Local steps of the repeated-substring search, run on one text or on the few segments that share an anchor.

A window is a substring of the minimum repeat length. Its anchor is the short substring with the lowest
hash in the window (a minimizer; Roberts et al., 2004), so identical windows have the same anchor at
the same offset. A segment is the text covered by consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    anchors: np.ndarray  # anchor hashes
    starts: np.ndarray
    leads: np.ndarray  # byte offset of the anchor within its segment
    stops: np.ndarray


class LcpInterval(NamedTuple):
    """A range ``[first, stop)`` of sorted strings with a common prefix of ``depth`` bytes.

    ``outer`` is the depth of the parent interval: the longest prefix shared with a neighbouring string.
    """

    first: int
    stop: int
    depth: int
    outer: int


class Repeat(NamedTuple):
    """A substring shared by ``members``, from ``left`` bytes before their anchor to ``right`` bytes after it."""

    members: list[int]
    left: int
    right: int


def split_into_segments(text: bytes, window_size: int) -> Iterator[Segments]:
    """Split a text into segments, block by block, so that each ``window_size``-byte window is in exactly one."""
    anchor_size = 1 << max(window_size // 3, 1).bit_length() - 1
    for offset in range(0, len(text) - window_size + 1, _WINDOWS_PER_BLOCK):
        hashes = _BYTE_HASHES.take(
            np.frombuffer(
                text[offset : offset + _WINDOWS_PER_BLOCK + window_size - 1], np.uint8
            )
        )
        for step in _doubling_steps(anchor_size):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
                + hashes[step:]
            )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window_size - anchor_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        anchor_positions = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        yield Segments(
            hashes[anchor_positions].view(np.int64),
            offset + bounds[:-1],
            anchor_positions - bounds[:-1],
            offset + bounds[1:] + window_size - 1,
        )


def iter_lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[LcpInterval]:
    """Traverse the longest-common-prefix (LCP) interval tree of sorted strings bottom-up, including leaves.

    Uses a single stack-based scan (Abouelhoda, Kurtz and Ohlebusch, 2004). The root's ``outer`` is -1.
    """
    stack = [(-1, 0)]
    for stop, string in enumerate(sorted_strings, 1):
        lcp = (
            _common_prefix_length(string, sorted_strings[stop])
            if stop < len(sorted_strings)
            else -1
        )
        if len(string) > stack[-1][0]:
            stack.append((len(string), stop - 1))
        while lcp < stack[-1][0]:
            depth, first = stack.pop()
            yield LcpInterval(first, stop, depth, max(lcp, stack[-1][0]))
            if lcp > stack[-1][0]:
                stack.append((lcp, first))


def find_maximal_repeats(
    suffixes: Sequence[bytes],
    prefixes: Sequence[bytes],
    is_duplicate: Sequence[bool],
    window_size: int,
) -> Iterator[Repeat]:
    """For each repeated window, yield all segments that contain it and their longest common extension around it.

    ``suffixes`` holds each segment from its anchor onward, in sorted order, and ``prefixes`` holds the
    reversed bytes before the anchor. An LCP interval of suffixes is already right-maximal. It is extended
    to the left until the next bytes differ, then split into subgroups that can be extended further.
    ``is_duplicate`` flags segments that themselves occur more than once.
    """
    seen = set()
    for right in iter_lcp_intervals(suffixes):
        members = [
            index
            for index in range(right.first, right.stop)
            if len(prefixes[index]) + right.depth >= window_size
        ]
        if len(members) < 2 and not any(is_duplicate[index] for index in members):
            continue
        members.sort(key=prefixes.__getitem__)
        for left in iter_lcp_intervals([prefixes[index] for index in members]):
            # Some window must extend past both parent intervals; otherwise it also occurs outside this group.
            if left.outer + right.outer + 2 <= window_size <= left.depth + right.depth:
                group = sorted(members[left.first : left.stop])
                if (len(group) > 1 or is_duplicate[group[0]]) and tuple(
                    group
                ) not in seen:
                    seen.add(tuple(group))
                    yield Repeat(
                        group,
                        left.depth,
                        _common_prefix_length(suffixes[group[0]], suffixes[group[-1]]),
                    )


def _doubling_steps(target_size: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``target_size``, at most doubling it each time."""
    span = 1
    while span < target_size:
        yield min(span, target_size - span)
        span *= 2


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )
