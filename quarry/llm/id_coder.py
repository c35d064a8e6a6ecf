"""Context-mixing range coder for token ids.

Ids are coded in blocks that share nothing but the table of id shares of their
segment: each begins with a fresh model, so any block can be read alone. The
model predicts the next id from the last two ids, from the last one, and from
how frequent each id is (orders 2, 1 and 0). How reliable the first two
predictions were so far, judged by both together, decides how the three are
mixed into the interval that the arithmetic coder takes for the id. All blocks
of a call advance together, one id at a time, as lanes of NumPy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
MIX_BITS = 12
WHOLE = 1 << MIX_BITS  # the shares of the three orders are counted in parts of this
ORDER_0_BITS = 18  # the shares of ids in parts of 2**18, so a segment may hold as many different ids
FLOOR = 12  # least share of order 0
FINE = 4  # further bits in which the shares are learned
RATE = 5  # a share moves by 1 / 2**RATE of its distance
LEARNED = 1 << MIX_BITS + FINE
GAIN = LEARNED - 1 >> RATE
LOW_32 = (1 << 32) - 1
SHARE_HALVES = (LEARNED - 1 >> RATE) * ((1 << 32) + 1)
SLOTS_1, SLOTS_2 = 256, 256  # contexts remembered by a block
SURE = 7  # highest number of successes remembered for a context
NARROW = 1 << 31  # a narrower interval is widened by 32 bits


def id_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in ascending order, and the share of each in parts of ``2**ORDER_0_BITS``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > 1 << ORDER_0_BITS:
        raise ValueError(f"a segment holds more than {1 << ORDER_0_BITS} different ids")
    if not len(symbols):
        return symbols, counts
    shares = 1 + counts * ((1 << ORDER_0_BITS) - len(symbols)) // len(ids)
    shares[np.argmax(shares)] += (1 << ORDER_0_BITS) - shares.sum()
    return symbols, shares


class _Model:
    """What every lane has learned. Ids are known by their rank among the segment's ids."""

    def __init__(self, lanes: int) -> None:
        lane = np.arange(lanes)
        self.begins = lane * SLOTS_1, lane * SLOTS_2, lane * (SURE + 1) ** 2
        self.seen = np.zeros(lanes * SLOTS_1, np.int32), np.zeros(lanes * SLOTS_2, np.int32)
        # First guess at the reliability of a prediction, by its successes so far and the other's.
        known = np.array([0.01, 0.2, 0.4, 0.55, 0.65, 0.75, 0.85, 0.93])
        one, two = np.meshgrid(known, known, indexing="ij")
        # The shares of both are learned in the halves of one number.
        start = ((one * (1 - two) * LEARNED).astype(np.int64) << 32) + (two * LEARNED).astype(np.int64)
        self.trust = np.tile(start.ravel(), lanes)
        self.last = self.mixed = np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Predicted ids of order 1 and 2, and the shares of both."""
        hashed = self.last * 0x9E3779B1
        self.slots = (self.begins[0] + (hashed >> 15 & SLOTS_1 - 1),
                      self.begins[1] + (hashed + self.mixed >> 13 & SLOTS_2 - 1))
        self.mixed = self.last * 0x85EBCA77
        self.held = one, two = [seen.take(slot, mode="clip") for seen, slot in zip(self.seen, self.slots, strict=True)]
        self.sure = one & SURE, two & SURE
        self.state = self.begins[2] + (self.sure[0] * (SURE + 1) + self.sure[1])
        self.shares = self.trust.take(self.state, mode="clip")
        self.guesses = one >> 3, two >> 3
        f2 = np.minimum((self.shares & LOW_32) >> FINE, WHOLE - 2 * FLOOR)
        return *self.guesses, np.minimum(self.shares >> 32 + FINE, WHOLE - FLOOR - f2), f2

    def learn(self, ids: np.ndarray, hit_1: np.ndarray, hit_2: np.ndarray) -> None:
        """Adapt to ``ids``; the hits tell whose share was used."""
        change = self.shares >> RATE & SHARE_HALVES
        self.trust[self.state] = self.shares - change + hit_1 * (GAIN << 32) + hit_2 * GAIN
        fresh = ids * 8 + 1
        for seen, slot, held, sure, guess in zip(self.seen, self.slots, self.held, self.sure, self.guesses, strict=True):
            # A right prediction gains trust; a wrong one loses most of it, then gives way.
            new = held - (sure + 1 >> 1)
            np.copyto(new, fresh, where=sure < 3)
            np.copyto(new, held + (sure < SURE), where=guess == ids)
            seen[slot] = new
        self.last = ids.astype(np.int64)

    def interval(self, hit_1: np.ndarray, hit_2: np.ndarray, f1: np.ndarray, f2: np.ndarray, begin_0: np.ndarray,
                 share_0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of an id's interval: first order 2's, then order 1's, then those of order 0."""
        both = f1 + f2
        rest, two = WHOLE - both, f2 << ORDER_0_BITS
        begin, size = (both << ORDER_0_BITS) + rest * begin_0, rest * share_0
        np.copyto(begin, two, where=hit_1)
        np.copyto(size, f1 << ORDER_0_BITS, where=hit_1)
        np.copyto(begin, 0, where=hit_2)
        np.copyto(size, two, where=hit_2)
        return begin, size


def _write(ranks: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code ``ranks`` (place, lane); one byte string for each lane."""
    steps, lanes = ranks.shape
    begins = np.cumsum(shares) - shares
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 63) - 1, np.int64)
    digits, used = np.zeros((lanes, steps + 3), np.int64), np.zeros(lanes, np.int64)
    for now in ranks:
        g1, g2, f1, f2 = model.predict()
        hit_2 = (now == g2) & (f2 > 0)
        hit_1 = (now == g1) & (f1 > 0) & ~hit_2
        begin, size = model.interval(hit_1, hit_2, f1, f2, begins.take(now, mode="clip"), shares.take(now, mode="clip"))
        part = width >> MIX_BITS + ORDER_0_BITS
        low += (part * begin).view(np.uint64)
        width = part * size
        short = np.flatnonzero(width < NARROW)
        if len(short):
            own = low[short]
            digits[short, used[short]] = own >> np.uint64(31)
            used[short] += 1
            low[short] = (own & np.uint64(NARROW - 1)) << np.uint64(32)
            width[short] <<= 32
        model.learn(now, hit_1, hit_2)
    every = np.arange(lanes)
    for _ in range(2):
        digits[every, used] = low >> np.uint64(31)
        low = (low & np.uint64(NARROW - 1)) << np.uint64(32)
        used += 1
    for i in range(int(used.max()) - 1, 0, -1):  # a digit of more than 32 bits carries into the one before
        digits[:, i - 1] += digits[:, i] >> 32
    return [row[:n].astype("<u4").tobytes() for row, n in zip(digits, used, strict=True)]


def _read(blocks: list[bytes], steps: int, shares: np.ndarray) -> np.ndarray:
    """The first ``steps`` ranks of every block, as (place, lane)."""
    lanes = len(blocks)
    begins = np.cumsum(shares) - shares
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    sizes = np.fromiter(map(len, blocks), np.int64, lanes) // 4
    data = np.append(np.frombuffer(b"".join(blocks), "<u4").astype(np.int64), np.zeros(2, np.int64))
    at = np.cumsum(sizes) - sizes
    # The coder's window has 63 bits, so each later digit is cut from two stored ones.
    code = data[at] << 31 | data[at + 1] >> 1
    cut = (data[:-1] & 1) << 31 | data[1:] >> 1
    at += 1
    model, width = _Model(lanes), np.full(lanes, (1 << 63) - 1, np.int64)
    out = np.zeros((steps, lanes), np.int32)
    for now in out:
        g1, g2, f1, f2 = model.predict()
        part = width >> MIX_BITS + ORDER_0_BITS
        target = np.minimum(code // part, (WHOLE << ORDER_0_BITS) - 1)
        both = f1 + f2
        mixed = target >> ORDER_0_BITS
        hit_2 = mixed < f2
        hit_1 = (mixed < both) & ~hit_2
        # Exact in floating point: both numbers are below 2**31.
        rest = ((target - (both << ORDER_0_BITS)) / (WHOLE - both)).astype(np.int64)
        now[:] = owner.take(rest, mode="clip")
        np.copyto(now, g1, where=hit_1)
        np.copyto(now, g2, where=hit_2)
        begin, size = model.interval(hit_1, hit_2, f1, f2, begins.take(now, mode="clip"), shares.take(now, mode="clip"))
        code -= part * begin
        width = part * size
        short = np.flatnonzero(width < NARROW)
        if len(short):
            code[short] = code[short] << 32 | cut.take(at[short], mode="clip")
            at[short] += 1
            width[short] <<= 32
        model.learn(now, hit_1, hit_2)
    return out


def encode_ids(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Blocks of up to ``BLOCK_IDS`` ids as bytes, with the CRC-32 of each block's ids.

    ``symbols`` and ``shares`` come from ``id_shares`` of the same ids.
    """
    if not len(ids):
        return [], []
    steps, lanes = min(len(ids), BLOCK_IDS), -(-len(ids) // BLOCK_IDS)
    ranks = np.zeros(lanes * steps, np.int32)  # the last block is filled up with the first id
    rank_of = np.zeros(symbols[-1] + 1, np.int32)
    rank_of[symbols] = np.arange(len(symbols))
    ranks[: len(ids)] = rank_of.take(ids)
    sums = [zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    return _write(np.ascontiguousarray(ranks.reshape(lanes, steps).T), np.asarray(shares, np.int64)), sums


def decode_ids(blocks: list[bytes], lengths: list[int], sums: list[int], symbols: np.ndarray,
               shares: np.ndarray) -> np.ndarray:
    """Ids of the given blocks, in order; a block that fails its checksum is an error."""
    if not len(blocks):
        return np.zeros(0, np.int64)
    ranks = _read(blocks, max(lengths), np.asarray(shares, np.int64))
    grid = np.asarray(symbols).take(ranks.T, mode="clip")
    out = [row[:n] for row, n in zip(grid, lengths, strict=True)]
    if any(zlib.crc32(own.astype("<u4").tobytes()) != known for own, known in zip(out, sums, strict=True)):
        raise ValueError("a block of token ids is damaged: its checksum differs")
    return np.concatenate(out)
