"""Hashes of word runs for a whole batch of texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 to base^(n - 1), modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by the first of them."""
    top = np.iinfo(values.dtype).max
    blocks = np.concatenate([values, np.full(-len(values) % width, top, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = max(0, len(values) - width + 1)
    return np.minimum(behind[:n], ahead[width - 1:n + width - 1])


def word_hashes(texts: Sequence[str], apart: np.ndarray = SPACE,
                folded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the number of the text it stands in.

    Words are what lies between the bytes that ``apart`` marks, ASCII white
    space by default. ``folded`` maps each byte to the one hashed for it.
    """
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = data if folded is None else folded[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], apart[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    # Prefix sums of byte * BASE^place; a word's share, shifted back to place 0, depends on its bytes only.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    return hashes, np.searchsorted(text_ends, starts, side="right")


def word_lengths(texts: Sequence[str]) -> np.ndarray:
    """The bytes in each word between ASCII white space, in the order of ``word_hashes``."""
    data = np.frombuffer(b"\n".join([*(text.encode("utf-8", "replace") for text in texts), b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    return edges[1::2] - edges[::2]


def shingle_hashes(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words, and its text; a shorter text is one run of all its words."""
    words, text = word_hashes(texts)
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    place = np.arange(len(words)) - first[text]
    hashes = np.zeros(len(words), np.uint64)
    for i in range(size):
        inside = place + i < n_words[text]
        hashes = mix(hashes * BASE + np.where(inside, padded[i:i + len(words)], np.uint64(0)))
    whole = (place + size <= n_words[text]) | (place == 0)
    return hashes[whole], text[whole]


def distinct_shingles(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of each text in the order of text and hash: hash, text, and how often it occurs there."""
    hashes, text = shingle_hashes(texts, size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(text) != 0)])[:len(hashes)])
    return hashes[new], text[new], np.diff(np.concatenate([new, [len(hashes)]]))
