"""Suffix sorting by difference cover."""

from __future__ import annotations

import numpy as np


def _joined(*fields: np.ndarray) -> np.ndarray:
    """One integer per position that sorts like the tuple of its non-negative fields."""
    key = fields[0].astype(np.int64)
    for field in fields[1:]:
        bits = int(field.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > 62:
            key = np.unique(key, return_inverse=True)[1]
        key = (key << bits) | field
    return key


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, as far as the first ``depth`` symbols tell them apart.

    Symbols are integers from 1.  Suffixes at positions that leave a remainder
    by three are sorted by their first three symbols; unless these names tell all
    apart, the names are sorted by the same method.  The other suffixes follow
    from their first symbol and the rank of the next, and are merged in.
    """
    n = len(symbols)
    text = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # an extra empty suffix, if needed, keeps the two halves of the names apart
    first, second, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate([first, second])
    found, names = np.unique(_joined(text[sampled], text[sampled + 1], text[sampled + 2]), return_inverse=True)
    order = np.argsort(names) if len(found) == len(sampled) or depth <= 3 else suffix_order(names + 1, -(-depth // 3))
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)

    # how the remaining suffixes lie among those of either half, and those among them
    place = np.zeros(n + 4, np.int64)
    place[sampled] = rank[sampled]
    own = _joined(text[rest], rank[rest + 1])
    place[rest[np.argsort(own)]] = np.arange(len(rest))
    for half, ahead in ((first, 1), (second, 2)):
        both = np.concatenate([rest, half])
        key = _joined(*[text[both + i] for i in range(ahead)], rank[both + ahead])
        left, right = key[: len(rest)], key[len(rest) :]
        place[rest] += np.searchsorted(np.sort(right), left)
        place[half] += np.searchsorted(np.sort(left), right)
    place[sampled] -= 1
    # suffixes that agree in all ``depth`` symbols may share a place; they stay together
    return np.argsort(place[:n])
