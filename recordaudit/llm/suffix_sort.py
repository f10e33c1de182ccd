"""Order byte windows of a buffer as a suffix array would, by deep-shallow sorting."""

from __future__ import annotations

import numpy as np

SHALLOW = 24
WORD = 8
NEVER = 1 << 30


def words_at(data: np.ndarray) -> np.ndarray:
    """At each position of a byte array (but the last 7), the next 8 bytes as a big-endian number."""
    words = data.astype(np.uint64)
    for n in (1, 2, 4):
        words = words[:-n] << np.uint64(8 * n) | words[n:]
    return words


def sort_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of ``length`` (24 or more) bytes at ``starts``: (sorted starts, whether each differs from the one before).

    Multikey quicksort orders windows by their first ``SHALLOW`` bytes, eight
    at a time, and goes on only inside groups that are still equal. Groups with
    longer common prefixes become blind tries, grown level by level for all
    groups at once: a node skips to the first word in which its windows differ,
    and only that word decides between its branches.
    """
    words, order = words_at(data), starts.copy()
    new = np.zeros(len(order), bool)
    new[:1] = True
    slots = np.arange(len(order))

    def groups() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of groups that have several windows, where those groups begin among them, and their numbers."""
        heads = np.flatnonzero(new[slots])
        sizes = np.diff(np.append(heads, len(slots)))
        several = slots[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        return several, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)

    def split(key: np.ndarray, number: np.ndarray) -> None:
        by = np.lexsort((key, number))
        order[slots], key = order[slots][by], key[by]
        new[slots[1:][key[1:] != key[:-1]]] = True

    for depth in range(0, SHALLOW, WORD):
        slots, heads, number = groups()
        split(words[order[slots] + depth], number)
    deep = [*range(SHALLOW, length - WORD, WORD), length - WORD]
    while True:
        slots, heads, number = groups()
        if not len(slots):
            return order, new
        skip = np.full(len(slots), NEVER)
        for depth in reversed(deep):
            word = words[order[slots] + depth]
            skip[word != word[heads][number]] = depth
        skip = np.minimum.reduceat(skip, heads)[number]
        slots, number, skip = slots[skip < NEVER], number[skip < NEVER], skip[skip < NEVER]  # the others hold equal windows
        split(words[order[slots] + skip], number)
