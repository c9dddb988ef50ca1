"""Context-tree weighting over bytes: the numeric core, without Spark.

The next byte is coded as eight binary decisions. For each decision and each
context (the preceding bytes, nearest first) a Krichevsky-Trofimov estimate
predicts the bit from the counts seen in that context; the weighting mixes
the estimates of all context depths, from none to ``DEPTH`` bytes, with their
exact posterior weights.

Context bytes are reduced to 32 classes. Every context that occurs has a node
of its own, so the tree grows with the corpus. It is cut below the ``SPLIT``
nearest bytes: the parts below are independent of each other and are worked on
one by one, and what is above has at most ``32 ** SPLIT`` contexts at a depth.

Keys are sorted integers: the classes of a context in five bits each, nearest
first, then eight bits for a byte or for a decision within a byte.
"""

from __future__ import annotations

import math

import numpy as np

from cadlake.llm.bytesview import SPACED, Texts

END = 0x0A
DEPTH = 6
SPLIT = 3

# A key without these bits is the context of the SPLIT nearest bytes.
BELOW_SPLIT = 8 + 5 * (DEPTH - SPLIT)

# Classes of lower-cased text: a letter each, then space, signs, digits, the
# end of a text, and two for the bytes of non-ASCII characters.
CLASS = np.full(256, 27, np.int64)
CLASS[97:123] = np.arange(26)
CLASS[0x20], CLASS[48:58], CLASS[END] = 26, 28, 29
CLASS[128:] = 30 + np.arange(128) % 2


def symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as coded: words joined by one space, then an end byte.

    Each text is preceded by ``DEPTH`` end bytes as its first context. Returns
    the bytes, the positions that are coded, and for each text the number of
    coded bytes before it (one more entry than texts).
    """
    words = texts.words(SPACED)
    n = len(texts)
    word_bytes = words.ends - words.starts
    before_word = np.concatenate([[0], np.cumsum(word_bytes + 1)])
    lengths = np.maximum(np.diff(before_word[words.bounds]), 1)
    coded_before = np.concatenate([[0], np.cumsum(lengths)])
    text_at = coded_before[:-1] + np.arange(1, n + 1) * DEPTH
    out = np.full(int(coded_before[-1]) + n * DEPTH, 0x20, np.uint8)
    shift = np.repeat(text_at - before_word[words.bounds[:-1]], words.counts()) + before_word[:-1] - words.starts
    inside = np.flatnonzero(SPACED[texts.data])
    out[np.repeat(shift, word_bytes) + inside] = texts.data[inside]
    heads = (text_at[:, None] - np.arange(1, DEPTH + 1)).ravel()
    out[heads] = END
    out[text_at + lengths - 1] = END
    coded = np.ones(len(out), bool)
    coded[heads] = False
    return out, np.flatnonzero(coded), coded_before


def pair_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The key of each coded byte with its context, and the number of keys before each text."""
    data, at, before = symbols(texts)
    classes = CLASS[data]
    keys = np.zeros(len(data), np.int64)
    for k in range(1, DEPTH + 1):
        keys <<= 5
        keys[k:] |= classes[:-k]
    return (keys << 8 | data)[at], before


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.diff(first, append=len(keys))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log-gamma for x >= 0.5 (Stirling's series after a shift by eight)."""
    y, shift = x + 8, np.zeros(len(x))
    for k in range(0, 8, 2):
        shift += np.log((x + k) * (x + k + 1))
    r = 1 / (y * y)
    series = (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


def _climb(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, steps: int):
    """Weigh the nodes of ``steps`` depths, from the deepest up.

    ``below`` is the log probability that the deeper nodes give to the bits
    seen (None: there are none). Returns for each depth the counts, the
    posterior weight of stopping there and the place of each node's parent,
    then the same four arguments for the next depth.
    """
    depths = []
    for _ in range(steps):
        weighted = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        stop = np.ones(len(key))
        if below is not None:
            here = weighted - math.log(2)
            weighted = np.logaddexp(here, below - math.log(2))
            stop = np.exp(here - weighted)
        key, parent = np.unique(key >> 13 << 8 | key & 255, return_inverse=True)
        depths.append((zeros, ones, stop, parent))
        zeros, ones, below = (np.bincount(parent, x, len(key)) for x in (zeros, ones, weighted))
    return depths, (key, zeros, ones, below)


def _descend(depths: list, zero: np.ndarray, one: np.ndarray, rest: np.ndarray):
    """Mix the estimates of all depths on the way down.

    ``zero`` and ``one`` are the probabilities of either bit gathered so far,
    ``rest`` is the weight left for deeper nodes.
    """
    for zeros, ones, stop, parent in reversed(depths):
        share = rest[parent] * stop / (zeros + ones + 1)
        zero, one = zero[parent] + share * (zeros + 0.5), one[parent] + share * (ones + 0.5)
        rest = rest[parent] * (1 - stop)
    return zero, one, rest


def _decisions(keys: np.ndarray, counts: np.ndarray, level: int):
    """One of the eight decisions: its nodes with their counts, the node of each key, and its bit."""
    byte = keys & 255
    nodes = keys >> 8 << 8 | 1 << level | byte >> (8 - level)
    first = np.diff(nodes, prepend=nodes[:1] - 1) != 0
    place, bit = np.cumsum(first) - 1, byte >> (7 - level) & 1
    ones = np.bincount(place, counts * bit, first.sum())
    return (nodes[first], np.bincount(place, counts, first.sum()) - ones, ones), place, bit


def sums_below(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """What the parts below the split pass up: nodes at the split, zeros, ones, log probability below.

    ``keys`` are sorted and hold each part whole.
    """
    parts = [_climb(*_decisions(keys, counts, level)[0], None, DEPTH - SPLIT)[1] for level in range(8)]
    return [np.concatenate(column) for column in zip(*parts)]


def mix_above(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes at the split, sorted, with the mixture of the depths from none to there."""
    order = np.argsort(key)
    depths, (root, *_) = _climb(key[order], zeros[order], ones[order], below[order], SPLIT + 1)
    return key[order], *_descend(depths, np.zeros(len(root)), np.zeros(len(root)), np.ones(len(root)))


def byte_logs(keys: np.ndarray, counts: np.ndarray, above: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 probability of the byte of each key after its context.

    Takes what ``sums_below`` took, and the result of ``mix_above``. A key
    with a count of 0 is only predicted.
    """
    logs = np.zeros(len(keys))
    for level in range(8):
        nodes, place, bit = _decisions(keys, counts, level)
        depths, (top, *_) = _climb(*nodes, None, DEPTH - SPLIT)
        at = np.searchsorted(above[0], top)
        zero, one, _ = _descend(depths, *(x[at] for x in above[1:]))
        logs += np.log10(np.where(bit, one[place], zero[place]))
    return logs
