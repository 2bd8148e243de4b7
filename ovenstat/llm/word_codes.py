"""Bit codes of frequent words, and the contexts across words that predict the bits."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np

from ovenstat.llm.near_duplicates import mixed

# How many words back each context looks; the last two also choose the mixing weights.
CONTEXTS = ((), (3,), (2,), (1,), (1, 2))
START = -1
OTHER = 0  # the number that all words without a code of their own share
BLOCK = 1_500  # tokens whose bits are worked on at a time, few enough for a processor's cache
BITS_PER_PLACE = 4  # a power of two: bits of a code whose counts lie side by side, so that memory is visited once for all of them

Decision = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def places(hashed: np.ndarray, node: np.ndarray, inner: np.ndarray | int, slots: int) -> np.ndarray:
    """Where the bit after ``node`` is counted, in one table of ``slots`` for each row of ``hashed``.

    ``inner`` bits of the node were read since the last place was looked up; they choose among its neighbours.
    """
    at = hashed ^ ((node >> inner).view("uint64") * np.uint64(0x9E3779B97F4A7C15))
    at *= np.uint64(0xD6E8FEB86659FD93)
    at >>= np.uint64(65 - slots.bit_length())
    at += (np.arange(len(hashed), dtype="uint64") * np.uint64(slots))[:, None]
    at = at.view("int64")
    at ^= 1 << inner | node & (1 << inner) - 1
    return at


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def huffman(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and their lengths: the more frequent, the shorter."""
    least = sum(counts) >> 40  # keeps codes within 64 bits
    heap = [(max(c, least, 1), i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, int]] = {}
    node = len(counts)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node))
        node += 1
    codes, lengths = np.zeros(node, "int64"), np.zeros(node, "int64")
    for i in range(node - 2, -1, -1):
        parent, side = above[i]
        codes[i], lengths[i] = codes[parent] * 2 + side, lengths[parent] + 1
    return codes[: len(counts)], lengths[: len(counts)]


class WordCodes:
    """Codes for the given words; ``others`` is how often any other word occurred."""

    def __init__(self, frequent: list[tuple[bytes, int]], others: int, slots: int) -> None:
        self.number = {word: i for i, (word, _) in enumerate(frequent, 1)}
        self.codes, self.lengths = huffman([others, *(c for _, c in frequent)])
        self.log_uses = np.log10([1, *(c + 1 for _, c in frequent)])
        self.slots = slots  # per context, a power of two

    def encoded(self, found: list[bytes]) -> np.ndarray:
        """The words' numbers. A word without a number is known by its last two bytes, as a number below ``START``."""
        numbers = np.fromiter(map(self.number.get, found, repeat(OTHER)), "int32", len(found))
        rare = np.flatnonzero(numbers == OTHER)
        numbers[rare] = [-2 - int.from_bytes(found[i][-2:], "big") for i in rare.tolist()]
        return numbers

    def decisions(self, texts: list[bytes]) -> Iterator[Decision]:
        """For all bits of some tokens at a time: table places (contexts by bits), bits, nodes and token positions.

        ``texts`` holds the bytes of each text's ``encoded`` words.
        """
        sizes = np.array([len(text) // 4 for text in texts])
        past = np.frombuffer(b"".join(texts), "int32")
        place = np.arange(len(past)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for start in range(0, len(past), BLOCK):
            at = np.arange(start, min(start + BLOCK, len(past)))
            before = {
                back: np.where(place[at] >= back, past[np.maximum(at - back, 0)], START).astype("int64").view("uint64") + np.uint64(back)
                for back in {back for context in CONTEXTS for back in context}
            }
            hashed = np.zeros((len(CONTEXTS), len(at)), "uint64")
            for k, context in enumerate(CONTEXTS):
                for back in context:
                    hashed[k] = mixed(hashed[k] * np.uint64(1021) + before[back])
            numbers = np.maximum(past[at], OTHER)
            lengths = self.lengths[numbers]
            ends = np.cumsum(lengths)
            # A one and the code, without the bits after the one in question.
            left = np.repeat(self.codes[numbers] | 1 << lengths, lengths) >> np.repeat(ends, lengths) - np.arange(1, ends[-1] + 1)
            depth = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
            node, inner = left >> 1, depth & BITS_PER_PLACE - 1
            yield places(np.repeat(hashed, lengths, axis=1), node, inner, self.slots), left & 1, node & 255, np.repeat(at, lengths)
