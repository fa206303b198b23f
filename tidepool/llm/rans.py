"""Range asymmetric numeral coding of integer ids under one static frequency table.

Ids are cut into blocks that are coded on their own. In a block, id ``i`` belongs to
lane ``i % LANES``; every lane has its own state, and all lanes share one run of 32-bit
words. The states are noted every ``STEPS`` ids of a lane. A reader can start at any of
these checkpoints, so the numpy code below decodes all of them side by side.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 64
STEPS = 256  # ids of a lane between two checkpoints
SPAN = LANES * STEPS  # ids between two checkpoints
BLOCK = 4 * SPAN  # ids in a block; the last one of a run may hold fewer

# Frequencies add up to 2^SCALE_BITS. States stay between 2^31 and 2^63.
SCALE_BITS = 20
LEAST_STATE = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


class Block(NamedTuple):
    """One coded block; numbers are little-endian."""

    n_ids: int
    states: bytes  # unsigned 64-bit, LANES for each checkpoint
    starts: bytes  # unsigned 32-bit, the first word that each checkpoint reads
    words: bytes  # unsigned 32-bit
    checksum: int  # CRC-32 of states, starts and words


class CorruptBlock(ValueError):
    """The checksum of a block doesn't match its bytes."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2^SCALE_BITS; what occurs at all keeps at least 1."""
    present = counts > 0
    spare = (1 << SCALE_BITS) - int(present.sum())
    if spare < 0:
        raise ValueError(f"over {1 << SCALE_BITS} different ids")
    total = max(1, int(counts.sum()))
    # Python's integers, as counts of a large corpus times the scale exceed 64 bits.
    share = (counts.astype(object) * spare // total).astype(np.int64)
    if present.any():
        commonest = np.argsort(-counts, kind="stable")
        share[commonest[: spare - int(share.sum())]] += 1
    return (share + present).astype(np.uint64)


class Coder:
    """Encodes and decodes ids; ``frequencies`` has an entry for each id and comes from
    :func:`scaled_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.before = np.cumsum(self.frequency) - self.frequency
        # An id owns as many of the 2^SCALE_BITS slots as its frequency.
        self.owner = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> list[Block]:
        """The blocks of a run of ids, each of which has a frequency."""
        whole = len(ids) // BLOCK * BLOCK
        blocks = self._encode_equal(ids[:whole].reshape(-1, BLOCK), BLOCK) if whole else []
        rest = ids[whole:]
        if len(rest):
            filled = np.full(-(-len(rest) // LANES) * LANES, rest[0])
            filled[: len(rest)] = rest
            blocks += self._encode_equal(filled[None], len(rest))
        return blocks

    def _encode_equal(self, ids: np.ndarray, n_ids: int) -> list[Block]:
        """Encode blocks of one size, given as rows, together."""
        n, steps = len(ids), ids.shape[1] // LANES
        in_order = np.ascontiguousarray(ids.reshape(n, steps, LANES).swapaxes(0, 1))
        frequency, before = self.frequency[in_order], self.before[in_order]
        full = frequency << np.uint64(63 - SCALE_BITS)
        words = np.empty(in_order.shape, np.uint32)
        sent = np.empty(in_order.shape, bool)
        states = np.empty((-(-steps // STEPS), n, LANES), np.uint64)
        state = np.full((n, LANES), LEAST_STATE)
        # A decoder runs forwards and undoes the last step first.
        for step in range(steps - 1, -1, -1):
            f = frequency[step]
            sent[step] = over = state >= full[step]
            words[step] = state & np.uint64(0xFFFFFFFF)
            state = np.where(over, state >> WORD_BITS, state)
            quotient = state // f
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * f) + before[step]
            if step % STEPS == 0:
                states[step // STEPS] = state
        used = np.cumsum(sent.sum(axis=2), axis=0)  # words up to each step, per block
        starts = np.concatenate((np.zeros((1, n), np.int64), used[STEPS - 1 : steps - 1 : STEPS]))
        blocks = []
        for i in range(n):
            parts = (
                states[:, i].astype("<u8").tobytes(),
                starts[:, i].astype("<u4").tobytes(),
                words[:, i][sent[:, i]].astype("<u4").tobytes(),
            )
            blocks.append(Block(n_ids, *parts, _checksum(*parts)))
        return blocks

    def decode(self, blocks: list[Block], first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of a run's blocks, or those from ``first`` up to ``last`` only.

        Only checkpoints that hold wanted ids are read. Raises :class:`CorruptBlock`.
        """
        total = sum(block.n_ids for block in blocks)
        last = total if last is None else min(last, total)
        if first >= last:
            return np.empty(0, np.uint32)
        chosen = blocks[first // BLOCK : -(-last // BLOCK)]
        skipped = first // BLOCK * BLOCK
        states, at, words, n_words = [], [], [], 0
        for block in chosen:
            if _checksum(block.states, block.starts, block.words) != block.checksum:
                raise CorruptBlock("a block of token ids doesn't match its checksum")
            states.append(np.frombuffer(block.states, "<u8").reshape(-1, LANES))
            at.append(np.frombuffer(block.starts, "<u4").astype(np.int64) + n_words)
            words.append(np.frombuffer(block.words, "<u4"))
            n_words += len(words[-1])
        low, high = (first - skipped) // SPAN, -(-(last - skipped) // SPAN)
        state = np.concatenate(states)[low:high].astype(np.uint64)
        place = np.concatenate(at)[low:high]
        # A checkpoint that ends early decodes rubbish up to its last step, cut off below.
        stream = np.concatenate((*words, np.zeros(1, np.uint32))).astype(np.uint64)
        ids = np.empty((STEPS, *state.shape), np.uint32)
        slots = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(STEPS):
            slot = state & slots
            ids[step] = found = self.owner[slot]
            state = self.frequency[found] * (state >> np.uint64(SCALE_BITS)) + slot - self.before[found]
            short = state < LEAST_STATE
            read = np.cumsum(short, axis=1)
            word = stream.take(place[:, None] + read - 1, mode="clip")
            state = np.where(short, (state << WORD_BITS) | word, state)
            place = place + read[:, -1]
        start = skipped + low * SPAN
        return ids.swapaxes(0, 1).reshape(-1)[first - start : last - start]


def _checksum(*parts: bytes) -> int:
    found = 0
    for part in parts:
        found = zlib.crc32(part, found)
    return found
