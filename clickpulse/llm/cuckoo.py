"""Cuckoo filters: small sets of hashes that answer "surely absent" or "maybe present" and allow removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 400
MIX = 0x9E3779B97F4A7C15


class CuckooFilter:
    """16-bit marks in buckets of four; a full table is followed by another of twice the size."""

    def __init__(self, tables: list[np.ndarray] | None = None) -> None:
        self.tables = tables or []

    @classmethod
    def load(cls, parts: list[bytes] | None) -> CuckooFilter:
        return cls([np.frombuffer(part, np.uint16).reshape(-1, SLOTS).copy() for part in parts or []])

    def dump(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    @staticmethod
    def _mark(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    @staticmethod
    def _other(bucket: np.ndarray, mark: np.ndarray, size: int) -> np.ndarray:
        """The second bucket of a mark; applied twice it gives the first again."""
        with np.errstate(over="ignore"):
            return bucket ^ ((mark.astype(np.uint64) * np.uint64(MIX) >> np.uint64(20)) & np.uint64(size - 1))

    def _places(self, table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = self._mark(hashes)
        first = hashes & np.uint64(len(table) - 1)
        return first, self._other(first, mark, len(table)), mark

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash is surely absent."""
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            first, second, mark = self._places(table, hashes)
            found |= (table[first] == mark[:, None]).any(axis=1) | (table[second] == mark[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are not in yet."""
        while len(hashes):
            if not self.tables or (self.tables[-1] != 0).mean() > 0.8:
                wanted = max(len(hashes) / (0.8 * SLOTS), 2 * len(self.tables[-1]) if self.tables else 1)
                self.tables.append(np.zeros((1 << int(np.ceil(np.log2(max(wanted, 4)))), SLOTS), np.uint16))
            hashes = self._fill(self.tables[-1], hashes)

    def _fill(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Place hashes until one finds no room; gives back the rest."""
        first, second, mark = (x.tolist() for x in self._places(table, hashes))
        rows, size, turn = table.tolist(), len(table), 0
        for i, pair in enumerate(zip(first, second, strict=True)):
            now, bucket, path = mark[i], pair[0], []
            for bucket in pair:
                if 0 in rows[bucket]:
                    rows[bucket][rows[bucket].index(0)] = now
                    break
            else:
                for _ in range(KICKS):
                    turn = (turn + 1) % SLOTS
                    path.append((bucket, turn, rows[bucket][turn]))
                    rows[bucket][turn], now = now, rows[bucket][turn]
                    bucket = bucket ^ ((now * MIX & (1 << 64) - 1) >> 20 & size - 1)
                    if 0 in rows[bucket]:
                        rows[bucket][rows[bucket].index(0)] = now
                        break
                else:
                    for bucket, slot, old in reversed(path):
                        rows[bucket][slot] = old
                    table[:] = rows
                    self.tables.append(np.zeros((2 * size, SLOTS), np.uint16))
                    return hashes[i:]
        table[:] = rows
        return hashes[:0]

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added."""
        for value in hashes:
            one = np.array([value], np.uint64)
            for table in self.tables:
                first, second, mark = self._places(table, one)
                bucket = next((b for b in (int(first[0]), int(second[0])) if mark[0] in table[b]), None)
                if bucket is not None:
                    table[bucket, list(table[bucket]).index(mark[0])] = 0
                    break
