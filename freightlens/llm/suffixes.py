"""Suffix arrays of many short texts by external induced sorting, with the common prefix of neighbouring suffixes.

A suffix is rising if it is smaller than the one that starts a byte later, and falling otherwise. The rising ones that
follow a falling one are the seeds. Once these are in order, a pass over all first bytes upwards puts the
falling suffixes in order, and a pass downwards the rising ones: whenever a suffix comes up, the
one that starts a byte earlier joins the queue of its own first byte. What two neighbours of a queue have in common
follows from the suffixes that brought them there. Queues are taken in blocks, and lie in
files once they outgrow memory, as does the text.

Prefixes are compared up to a bound. It ends the recursion that unbounded seeds would need: a few words of text settle their order.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Arrays of more bytes lie in files; suffixes are handled so many at a time.
MEMORY_BYTES = 64 << 20
BLOCK = 1 << 16
_BYTES_IN_COMMON = np.uint64(1) << (np.arange(1, 8) * 8).astype(np.uint64)


def scratch(size: int, kind) -> np.ndarray:
    """An array in memory, or in a nameless temporary file that ends with it."""
    if size * np.dtype(kind).itemsize <= MEMORY_BYTES:
        return np.zeros(size, kind)
    return np.memmap(tempfile.TemporaryFile(), kind, "w+", shape=(size,))


class Grower:
    """An array that grows at its end, in memory or in a file."""

    def __init__(self, kind):
        self.kind, self.size, self.file = np.dtype(kind), 0, tempfile.SpooledTemporaryFile(MEMORY_BYTES)

    def add(self, values: np.ndarray) -> None:
        self.file.write(np.ascontiguousarray(values, self.kind).data)
        self.size += len(values)

    def array(self) -> np.ndarray:
        self.file.seek(0)
        if self.size * self.kind.itemsize <= MEMORY_BYTES:
            return np.frombuffer(self.file.read(), self.kind)
        self.file.rollover()
        self.file.flush()
        return np.memmap(self.file._file, self.kind, "r", shape=(self.size,))


class Queues:
    """A queue of suffixes for each first byte: their places, and what each has in common with the one before it."""

    def __init__(self, sizes: np.ndarray):
        self.start = np.cumsum(sizes) - sizes
        self.end = self.start.copy()
        self.place, self.common = scratch(int(sizes.sum()), np.int64), scratch(int(sizes.sum()), np.uint8)

    def push(self, letter: np.ndarray, place: np.ndarray, common: np.ndarray | int) -> None:
        """Add suffixes that are grouped by letter."""
        new = np.bincount(letter, minlength=256)
        at = self.end[letter] + np.arange(len(letter)) - (np.cumsum(new) - new)[letter]
        self.place[at], self.common[at] = place, common
        self.end += new


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of the values from ``first`` to ``last``, for many ranges."""
    size, out, span = last - first + 1, np.empty(len(first), values.dtype), 1
    while True:
        mine = np.flatnonzero((size >= span) & (size < 2 * span))
        out[mine] = np.minimum(values[first[mine]], values[last[mine] - span + 1])
        if not len(size) or size.max() < 2 * span:
            return out
        values, span = np.minimum(values[:-span], values[span:]), 2 * span


class SuffixSorter:
    """Collects texts, then goes through all their suffixes in order."""

    def __init__(self, bound: int):
        self.bound = bound
        self.parts = [Grower(np.uint8) for _ in range(4)]

    @property
    def size(self) -> int:
        """Places taken so far: a text takes one for each byte, and one for its end."""
        return self.parts[1].size

    def add(self, data: np.ndarray, ends: np.ndarray) -> None:
        """Add texts that lie one after the other and end at ``ends``; none is empty, and none holds the byte 255."""
        # A zero ends each text, and other bytes move up by one.
        text = np.insert(data + np.uint8(1), ends, 0)
        last = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
        size = np.diff(last, prepend=-1)
        rises = np.append(text[last[:-1] + 1] > text[last[:-1]], True) | (text[last] == 0)
        place = np.arange(len(text))
        run = np.minimum(np.repeat(last, size) - place + 1, self.bound)
        stop = ends + np.arange(len(ends))
        left = np.minimum(np.repeat(stop, np.diff(stop, prepend=-1)) - place, self.bound)
        for part, values in zip(self.parts, (text, np.repeat(rises, size), run, left)):
            part.add(values)

    def seeds(self) -> Queues:
        """The rising suffixes after a falling one, by first byte."""
        found = None
        for count in (True, False):
            sizes = np.zeros(256, np.int64)
            for at in range(0, len(self.text), BLOCK):
                rising = self.rising[max(at - 1, 0) : at + BLOCK]
                place = np.flatnonzero(rising[1:] > rising[:-1]) + max(at, 1)
                letter = self.text[place]
                if count:
                    sizes += np.bincount(letter, minlength=256)
                else:
                    order = np.argsort(letter, kind="stable")
                    found.push(letter[order], place[order], 0)
            found = found or Queues(sizes)
        return found

    def sort_seeds(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order of their first ``bound`` bytes, and what each has in common with the one before."""
        place, common = place.copy(), np.full(len(place), self.bound, np.int64)
        group, open_ = np.zeros(len(place), np.int64), np.arange(len(place))
        for depth in range(0, self.bound, 8):
            if not len(open_):
                break
            word = self.words[place[open_] + depth].byteswap()
            order = np.lexsort((word, group[open_])) if depth else np.argsort(word)
            place[open_], word = place[open_[order]], word[order]
            tied = group[open_][1:] == group[open_][:-1]
            differ = np.append(False, tied & (word[1:] != word[:-1]))
            which = np.flatnonzero(differ)
            common[open_[which]] = depth + 7 - (word[which] ^ word[which - 1] >= _BYTES_IN_COMMON[:, None]).sum(0)
            group[open_] = np.cumsum(np.append(True, ~tied) | differ)
            same = group[open_][1:] == group[open_][:-1]
            open_ = open_[np.append(same, False) | np.append(False, same)]
        if len(place):
            common[0] = 0
            left = self.left[place]
            common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
        return place, np.minimum(common, self.bound).astype(np.uint8)

    def induce(self, queues: Queues, since: np.ndarray, rising: bool, place: np.ndarray, common: np.ndarray) -> None:
        """Let the suffixes that start a byte earlier join their queues, if they rise or fall as wanted.

        ``since`` holds for every queue the least common prefix since a suffix last joined it.
        """
        before = place - 1
        letter = self.text[before]
        pick = np.flatnonzero((self.rising[before] == rising) & (letter > 0))
        order = pick[np.argsort(letter[pick], kind="stable")]
        letter = letter[order]
        later = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(self.bound))
        if len(order):
            new = np.append(True, letter[1:] != letter[:-1])
            shared = range_minima(common, np.where(new, 0, np.append(0, order[:-1] + 1)), order)
            shared[new] = np.minimum(shared[new], since[letter[new]])
            queues.push(letter, before[order], np.minimum(shared + np.uint8(1), np.uint8(self.bound)))
        np.minimum(since, later[0], out=since)
        if len(order):
            last = np.append(new[1:], True)
            since[letter[last]] = later[order[last] + 1]

    def drain(self, queues: Queues, letter: int, since: np.ndarray, rising: bool) -> None:
        """Take a queue to its end, while suffixes still join it."""
        at = int(queues.start[letter])
        if at < queues.end[letter]:
            queues.common[at] = 0
        while at < queues.end[letter]:
            stop = min(at + BLOCK, int(queues.end[letter]))
            self.induce(queues, since, rising, queues.place[at:stop], queues.common[at:stop])
            at = stop

    def meet(self, falling: Queues, other: int | None, letter: int) -> int:
        """What the greatest falling suffix of a letter has in common with the least rising one: their runs of it."""
        if other is None or falling.start[letter] == falling.end[letter]:
            return 0
        return min(self.run[falling.place[falling.end[letter] - 1]], self.run[other])

    def buckets(self):
        """Yield the places of all suffixes and their common prefixes, one first byte at a time, the greatest first."""
        # Eight bytes can be read from any place that a prefix reaches.
        self.parts[0].add(np.zeros(self.bound + 16, np.uint8))
        self.text, self.rising, self.run, self.left = (part.array() for part in self.parts)
        self.words = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        self.text = self.text[: len(self.rising)]
        if not len(self.text):
            return
        each = sum(np.bincount(self.text[at : at + BLOCK] + 256 * self.rising[at : at + BLOCK].astype(np.int64), minlength=512) for at in range(0, len(self.text), BLOCK))
        falling, seeds, since = Queues(each[:256]), self.seeds(), np.full(256, self.bound, np.uint8)
        # Every text ends in a seed.
        for letter in range(256):
            self.drain(falling, letter, since, False)
            place, common = seeds.place[seeds.start[letter] : seeds.end[letter]], None
            if not len(place):
                continue
            place, common = self.sort_seeds(place) if letter else (place, np.zeros(len(place), np.uint8))
            common[0] = self.meet(falling, int(place[0]), letter)
            for at in range(0, len(place), BLOCK):
                self.induce(falling, since, False, place[at : at + BLOCK], common[at : at + BLOCK])
        del seeds
        each[256] = 0
        rising, since = Queues(each[256:]), np.full(256, self.bound, np.uint8)
        for letter in range(255, 0, -1):
            self.drain(rising, letter, since, True)
            up, down = (slice(int(q.start[letter]), int(q.end[letter])) for q in (rising, falling))
            between = self.meet(falling, int(rising.place[up.stop - 1]) if up.stop > up.start else None, letter)
            above = between
            for stop in range(down.stop, down.start, -BLOCK):
                start = max(stop - BLOCK, down.start)
                common = np.append(np.uint8(above), falling.common[start + 1 : stop][::-1])
                self.induce(rising, since, True, falling.place[start:stop][::-1], common)
                above = falling.common[start]
            if up.stop > up.start or down.stop > down.start:
                place = np.concatenate([falling.place[down], rising.place[up][::-1]])
                yield place, np.concatenate([falling.common[down], np.repeat(np.uint8(between), int(up.stop > up.start)), rising.common[up][1:][::-1]])
