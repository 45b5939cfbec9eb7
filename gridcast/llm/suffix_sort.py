"""Sorting of text positions by the bytes that follow them, compared by hashes."""

from __future__ import annotations

import numpy as np

from gridcast.llm.textbatch import ranges


class SuffixSorter:
    """Mergesort of suffixes, cut at ``depth`` bytes, in numpy.

    Prefix polynomial hashes give the hash of any range of the text.  A binary
    search over them finds how far two suffixes agree, and the next byte decides,
    so a comparison takes logarithmically many steps.
    """

    def __init__(self, data: np.ndarray, depth: int, seed: int = 0):
        random = np.random.default_rng(seed)
        base = int(random.integers(1 << 62)) * 2 + 1
        code = random.integers(1 << 63, size=256, dtype=np.uint64)
        self.data, self.depth = data, depth
        self.power = self._powers(base, depth + 1)
        with np.errstate(over="ignore"):
            # Each prefix's hash, with its last byte at power zero.
            self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(code[data] * self._powers(base, len(data)), out=self.prefix[1:])
            self.prefix *= self._powers(pow(base, -1, 1 << 64), len(data) + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[:1] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def _same(self, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
        """Whether ``size`` bytes from ``a`` and ``b`` have equal hashes."""
        return (self.prefix[a + size] - self.prefix[b + size]) * self.power[size] == self.prefix[a] - self.prefix[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of positions ``a`` and ``b``, up to ``depth``."""
        size = np.full(len(a), self.depth, dtype=np.int64)
        differ = np.flatnonzero(~self._same(a, b, self.depth))
        a, b, found = a[differ], b[differ], np.zeros(len(differ), dtype=np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            fits = found + step <= self.depth
            same = self._same(a + found, b + found, np.where(fits, step, 0))
            found += np.where(same & fits, step, 0)
            step >>= 1
        size[differ] = found
        return size

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at ``a`` comes before, with or after that at ``b``."""
        size = self.common(a, b)
        last = np.minimum(size, self.depth - 1)
        order = np.sign(self.data[a + last].astype(np.int64) - self.data[b + last])
        return np.where(size == self.depth, 0, order)

    def sort(self, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the positions by group, then suffix.  Every suffix has ``depth`` bytes."""
        order = np.argsort(groups, kind="stable")
        sorted_groups = groups[order]
        heads = np.flatnonzero(np.diff(sorted_groups, prepend=-1))
        size = np.diff(np.append(heads, len(at)))
        width, most = 1, int(size.max(initial=0))
        while width < most:
            big = np.flatnonzero(size > width)
            place = ranges(heads[big], size[big])
            head, n = np.repeat(heads[big], size[big]), np.repeat(size[big], size[big])
            rank = place - head
            run = rank // width
            other = run ^ 1
            low = np.minimum(other * width, n)
            begin, high = low.copy(), np.minimum(low + width, n)
            left = run % 2 == 0
            open_ = np.flatnonzero(low < high)
            while len(open_):  # how many of the neighbouring run come first
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(at[order[head[open_] + middle]], at[order[place[open_]]])
                first = np.where(left[open_], sign < 0, sign <= 0)
                low[open_] = np.where(first, middle + 1, low[open_])
                high[open_] = np.where(first, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            merged = order.copy()
            merged[head + np.minimum(run, other) * width + rank - run * width + low - begin] = order[place]
            order, width = merged, 2 * width
        return order

    def classes(self, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Number of the class of equal suffixes within a group, for every position.

        Equal hashes are verified byte by byte; after a collision all is sorted
        again with other hashes.
        """
        seed = 1
        while True:
            order = self.sort(at, groups)
            a, b = order[:-1], order[1:]
            same = np.flatnonzero((groups[a] == groups[b]) & (self.compare(at[a], at[b]) == 0))
            if self._verified(at[a[same]], at[b[same]]):
                break
            self.__init__(self.data, self.depth, seed)
            seed += 1
        new = np.ones(len(at), dtype=np.int64)
        new[same + 1] = 0
        out = np.empty(len(at), dtype=np.int64)
        out[order] = np.cumsum(new) - 1
        return out

    def _verified(self, a: np.ndarray, b: np.ndarray) -> bool:
        return all((self.data[a + k] == self.data[b + k]).all() for k in range(self.depth))
