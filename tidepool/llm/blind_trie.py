"""Deep-shallow sorting of strings of equal length."""

from __future__ import annotations

import numpy as np

SHALLOW = 64  # bytes sorted column by column before tries take over


class BlindTrie:
    """A trie that stores only the depths at which its strings part.

    Finding the place of a string reads one byte per branch and then compares it with
    a single stored string, so long common prefixes are compared once.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root = self._leaf(0)
        for i in range(1, len(strings)):
            self._insert(i)

    @staticmethod
    def _leaf(i: int) -> list:
        return [None, [i]]  # depth None marks a leaf, which holds equal strings

    def _insert(self, i: int) -> None:
        text, node = self.strings[i], self.root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = self.strings[node[1][0]]
        if other == text:
            node[1].append(i)
            return
        part = _first_difference(text, other)
        above, node = None, self.root
        while node[0] is not None and node[0] < part:
            above, node = node, node[1][text[node[0]]]
        if node[0] == part:
            node[1][text[part]] = self._leaf(i)
            return
        branch = [part, {other[part]: node, text[part]: self._leaf(i)}]
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch

    def in_order(self) -> list[int]:
        out, waiting = [], [self.root]
        while waiting:
            depth, below = waiting.pop()
            if depth is None:
                out += below
            else:
                waiting += [below[byte] for byte in sorted(below, reverse=True)]
        return out


def _first_difference(a: bytes, b: bytes) -> int:
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differ.bit_length() + 7) // 8


def sorted_rows(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of bytes by (group, row); also how many bytes each shares with the one before.

    The first ``SHALLOW`` bytes are sorted as 8-byte keys. Rows that still tie have long
    common prefixes and are ordered by a blind trie over their remaining bytes. The
    shared length is -1 where the group changes.
    """
    shallow = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort((*shallow.T[::-1], group))
    ties = np.all(shallow[order[1:]] == shallow[order[:-1]], axis=1) & (group[order[1:]] == group[order[:-1]])
    starts = np.flatnonzero(np.r_[True, ~ties]) if len(order) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(order)]
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        own = order[start:end]
        order[start:end] = own[BlindTrie([row.tobytes() for row in rows[own, SHALLOW:]]).in_order()]
    shared = np.full(len(order), -1)
    for at in range(1, len(order), 1 << 16):
        now, before = order[at : at + (1 << 16)], order[at - 1 : at - 1 + (1 << 16)]
        before = before[: len(now)]
        differ = rows[now] != rows[before]
        length = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
        shared[at : at + len(now)] = np.where(group[now] == group[before], length, -1)
    return order, shared
