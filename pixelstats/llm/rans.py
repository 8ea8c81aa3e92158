"""Static range asymmetric numeral system over token ids, many lanes at a time.

A block is coded by ``lanes`` interleaved coders that share one table of frequencies: lane j takes
every lanes-th id from the j-th on. The coders' words of 32 bits lie in the order in which the
decoder needs them, so decoding can start at any checkpoint, which holds all states at one step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PRECISION = 18
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


class Frequencies:
    """Shares of 2**PRECISION slots for each id that occurs, in proportion to its count."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.astype(np.uint64)
        self.starts = np.cumsum(self.slots) - self.slots
        self.of_slot = np.repeat(np.arange(len(slots), dtype=np.uint32), slots.astype(np.int64))

    @staticmethod
    def fit(counts: np.ndarray) -> np.ndarray:
        """Slots per id; every id with a count gets at least one."""
        whole, total = 1 << PRECISION, int(counts.sum())
        if not total:
            return np.zeros(len(counts), np.int64)
        if np.count_nonzero(counts) > whole:
            raise ValueError("more different ids than slots")
        slots = np.where(counts > 0, np.maximum(1, counts.astype(float) / total * whole), 0)
        slots = slots.astype(np.int64)
        order = np.argsort(-slots, kind="stable")
        spare = whole - int(slots.sum())
        if spare > 0:
            slots[order[0]] += spare
        for i in order:  # rare ids were rounded up; frequent ones pay for it
            if spare >= 0:
                break
            less = min(int(slots[i]) // 2, -spare)
            slots[i] -= less
            spare += less
        return slots


@dataclass
class Block:
    """A coded run of ids. Checkpoint i holds the states before step ``i * every``."""

    n_ids: int
    lanes: int
    every: int
    words: np.ndarray
    states: np.ndarray
    positions: np.ndarray


def encode(ids: np.ndarray, table: Frequencies, lanes: int = 2048, every: int = 128) -> Block:
    lanes = max(1, min(lanes, len(ids)))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOWEST)
    words, states, sizes = [], [], np.zeros(steps, np.int64)
    for step in range(steps - 1, -1, -1):
        own = ids[step * lanes:(step + 1) * lanes]
        slots, x = table.slots[own], state[:len(own)]
        full = x >= slots << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        sizes[step] = len(words[-1])
        x = np.where(full, x >> WORD, x)
        quotient = x // slots
        state[:len(own)] = (quotient << np.uint64(PRECISION)) + (x - quotient * slots
                                                                 ) + table.starts[own]
        if step % every == 0:
            states.append(state.copy())
    return Block(len(ids), lanes, every,
                 np.concatenate(words[::-1]) if words else np.empty(0, np.uint32),
                 np.concatenate(states[::-1]) if states else np.empty(0, np.uint64),
                 (np.cumsum(sizes) - sizes)[::every])


def decode(block: Block, table: Frequencies, checkpoint: int = 0,
           checkpoints: int | None = None) -> np.ndarray:
    """The ids from a checkpoint on, up to the end or over so many checkpoints."""
    lanes, at = block.lanes, 0
    steps = -(-block.n_ids // lanes)
    first = checkpoint * block.every
    last = steps if checkpoints is None else min(steps, first + checkpoints * block.every)
    out = np.empty(max(0, min(block.n_ids, last * lanes) - first * lanes), np.uint32)
    if not len(out):
        return out
    state = block.states[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    at, mask = int(block.positions[checkpoint]), np.uint64((1 << PRECISION) - 1)
    for step in range(first, last):
        n = min(lanes, block.n_ids - step * lanes)
        x = state[:n]
        slot = x & mask
        own = table.of_slot[slot]
        x = table.slots[own] * (x >> np.uint64(PRECISION)) + slot - table.starts[own]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD) | block.words[at:at + len(low)]
        at += len(low)
        state[:n] = x
        out[(step - first) * lanes:(step - first) * lanes + n] = own
    return out
