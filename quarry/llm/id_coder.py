"""Adaptive context-mixing range coder for token ids, in blocks that are decoded independently.

For every id an order-2 and an order-1 model name one candidate each: the id that last followed the same two ids,
or the same one id, in this block. How far each is trusted is learned per block from how often they were right
lately. An id that neither names is coded by its frequency (order 0), which all blocks of a call share.

Blocks do not depend on each other, so all of them are coded in step: numpy handles the n-th id of every block at
once. Coding uses 32-bit digits; carries are added to the digits before them at the end.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SLOTS = 2048  # remembered contexts per block and order
ID_BITS, EVENT_BITS = 18, 16
LOW = np.uint64(2**31 - 1)
U = np.uint64


@dataclass
class Coded:
    """``ids`` and ``counts``: scaled order-0 frequencies. ``digits``: payload digits and ``crc32``: checksum of
    the ids, both per block. All blocks but the last hold ``block`` ids, ``n`` in all."""

    n: int
    block: int
    ids: np.ndarray
    counts: np.ndarray
    digits: np.ndarray
    crc32: np.ndarray
    payload: bytes


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and frequencies of at least 1 that add up to 2 ** ID_BITS."""
    distinct, counts = np.unique(ids, return_counts=True)
    if not len(distinct):
        return distinct, counts
    room = 2**ID_BITS - len(distinct)
    if room < 0:
        raise ValueError(f"more than {2**ID_BITS} different ids")
    scaled = 1 + counts * room // max(1, counts.sum())
    scaled[np.argmax(scaled)] += 2**ID_BITS - scaled.sum()
    return distinct, scaled


class _Models:
    """What all blocks have learned so far."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        self.after_one = np.full((blocks * SLOTS,), -1, np.int32)
        self.after_two = np.full((blocks * SLOTS,), -1, np.int32)
        self.base = self.row * SLOTS
        self.before = np.zeros(blocks, np.int64)
        self.last = np.zeros(blocks, np.int64)
        # the parts of [0, 2 ** 16) that stand for: order 2 is right, order 1 is right, neither; by the last two outcomes
        self.first_end = np.full(blocks * 9, 2**14, np.int64)
        self.second_end = np.full(blocks * 9, 2**15, np.int64)
        self.recent = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        self.one = self.base + (self.last & (SLOTS - 1))
        self.two = self.base + ((self.last * 40503 + self.before * 2749) >> 4 & (SLOTS - 1))
        self.guess_two, self.guess_one = self.after_two[self.two], self.after_one[self.one]
        self.state = self.row * 9 + self.recent
        self.a, self.b = self.first_end[self.state], self.second_end[self.state]

    def part(self, event: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.where(event == 0, 0, np.where(event == 1, self.a, self.b))
        end = np.where(event == 0, self.a, np.where(event == 1, self.b, 2**EVENT_BITS))
        return start.astype(U), (end - start).astype(U)

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        # each boundary moves a 32nd of the way, and stays off the others
        self.first_end[self.state] = self.a + ((np.where(event == 0, 2**EVENT_BITS - 128, 64) - self.a) >> 5)
        self.second_end[self.state] = self.b + ((np.where(event == 2, 128, 2**EVENT_BITS - 64) - self.b) >> 5)
        self.recent = self.recent * 3 % 9 + event
        self.after_one[self.one] = ids
        self.after_two[self.two] = ids
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray, most_block: int = 2048) -> Coded:
    """Code a sequence of ids below 2 ** 31. Short sequences get shorter blocks, so that there are many to run in step."""
    n = len(ids)
    if not n:
        return Coded(0, most_block, *[np.zeros(0, np.int32)] * 3, np.zeros(0, np.int64), b"")
    block = int(min(most_block, max(256, n // 1024)))
    blocks = -(-n // block)
    distinct, counts = frequencies(ids)
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    table = np.zeros((blocks, block), np.int64)
    table.ravel()[:n] = np.searchsorted(distinct, ids)
    table = np.ascontiguousarray(table.T)
    digits = np.zeros((2 * block + 4, blocks), U)
    used = np.zeros(blocks, np.int64)
    low, width = np.zeros(blocks, U), np.full(blocks, 2**63, U)
    row = np.arange(blocks)

    def narrow(start, size, bits):
        nonlocal low, width
        unit = width >> U(bits)
        low = low + unit * start
        width = unit * size
        small = np.flatnonzero(width <= LOW)
        if len(small):
            digits[used[small], small] = low[small] >> U(31)
            used[small] += 1
            low[small] = (low[small] & LOW) << U(32)
            width[small] <<= U(32)

    models = _Models(blocks)
    for step in range(min(block, n)):
        now = table[step]
        live = blocks if step < n - (blocks - 1) * block else blocks - 1
        models.predict()
        event = np.where(now == models.guess_two, 0, np.where(now == models.guess_one, 1, 2))
        start, size = models.part(event)
        plain = event == 2
        start0, size0 = np.where(plain, starts[now], 0).astype(U), np.where(plain, counts[now], 2**ID_BITS).astype(U)
        if live < blocks:  # the last block has ended: it is coded on with intervals that change nothing
            start[-1] = start0[-1] = 0
            size[-1], size0[-1] = 2**EVENT_BITS, 2**ID_BITS
        narrow(start, size, EVENT_BITS)
        narrow(start0, size0, ID_BITS)
        models.learn(now, event)
    for _ in range(2):
        digits[used, row] = low >> U(31)
        used += 1
        low = (low & LOW) << U(32)
    for at in range(len(digits) - 1, 0, -1):  # carries
        digits[at - 1] += digits[at] >> U(32)
    held = np.arange(len(digits)) < used[:, None]
    payload = digits.T.astype(np.uint32)[held].astype("<u4").tobytes()
    crc = [zlib.crc32(ids[i : i + block].astype("<u4").tobytes()) for i in range(0, n, block)]
    return Coded(n, block, distinct.astype(np.int32), counts.astype(np.int32), used.astype(np.int32), np.array(crc, np.int64), payload)


def decode(coded: Coded) -> np.ndarray:
    """The ids; raises ValueError if a block does not match its checksum."""
    n, block, blocks = coded.n, coded.block, len(coded.digits)
    if not n:
        return np.zeros(0, np.int32)
    counts = coded.counts.astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    symbol = np.repeat(np.arange(len(counts)), counts)  # by place in [0, 2 ** ID_BITS)
    words = np.frombuffer(coded.payload, "<u4").astype(U)
    words = np.concatenate([words, np.zeros(2, U)])
    at = np.concatenate([[0], np.cumsum(coded.digits)])[:-1].astype(np.int64)
    # the distance of the coded number from the lower end, in the scale of `width`
    value = (words[at] << U(31)) | (words[at + 1] >> U(1))
    spare = words[at + 1] & U(1)  # the digit's last bit, not yet used
    at += 2
    width = np.full(blocks, 2**63, U)
    end = np.concatenate([at[1:] - 2, [len(words) - 2]])

    def slot(bits):
        return np.minimum(value // (width >> U(bits)), U(2**bits - 1)).astype(np.int64)

    def narrow(start, size, bits):
        nonlocal value, width
        unit = width >> U(bits)
        value = value - unit * start
        width = unit * size
        small = np.flatnonzero(width <= LOW)
        if len(small):
            fresh = np.where(at[small] < end[small], words[np.minimum(at[small], len(words) - 1)], U(0))
            value[small] = (value[small] << U(32)) | (spare[small] << U(31)) | (fresh >> U(1))
            spare[small] = fresh & U(1)
            at[small] += 1
            width[small] <<= U(32)

    models = _Models(blocks)
    table = np.zeros((min(block, n), blocks), np.int64)
    for step in range(len(table)):
        models.predict()
        place = slot(EVENT_BITS)
        event = np.where(place < models.a, 0, np.where(place < models.b, 1, 2))
        start, size = models.part(event)
        live = step < n - (blocks - 1) * block
        if not live:
            start[-1], size[-1] = 0, 2**EVENT_BITS
        narrow(start, size, EVENT_BITS)
        plain = event == 2
        found = symbol[slot(ID_BITS)]
        start0, size0 = np.where(plain, starts[found], 0).astype(U), np.where(plain, counts[found], 2**ID_BITS).astype(U)
        if not live:
            start0[-1], size0[-1] = 0, 2**ID_BITS
        narrow(start0, size0, ID_BITS)
        now = np.where(plain, found, np.where(event == 0, models.guess_two, models.guess_one))
        if not live:
            now[-1] = 0
        models.learn(now, event)
        table[step] = now
    ids = coded.ids[table.T.ravel()[:n]]
    for k, crc in enumerate(coded.crc32):
        if zlib.crc32(ids[k * block : (k + 1) * block].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {k} is damaged")
    return ids
