"""Runs of windows that share an anchor: a sparse sample of suffixes that misses no repeat.

To find every string of ``length`` symbols that occurs twice, it is enough to
look at some suffixes. Each window of that length picks the least gram inside it
(by hash) as its anchor. Equal windows pick the same anchor at the same offset,
and neighbouring windows mostly pick the same one, so a document of n symbols
has only about 2n / (length - gram + 2) runs of windows. Two runs with equal
text from the first window to the end of the last are repeats as a whole.
"""

from __future__ import annotations

import numpy as np

from sparkfold.llm.texts import SpanHashes, mix

_POSITION = np.uint64((1 << 31) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(hashes: SpanHashes, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows of each document, as positions in the chunk.

    ``first`` and ``last`` are the starts of a run's first and last window,
    ``anchor`` the position of their common gram, ``gram`` its hash and ``text``
    a hash of all the run covers, from ``first`` to ``last + length``.
    """
    grams = hashes.grams(gram)
    if len(grams) < length - gram + 1:
        none = np.zeros(0, np.int64)
        return {"first": none, "last": none, "anchor": none, "gram": none.astype(np.uint64), "text": none.astype(np.uint64)}
    place = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_min((grams & ~_POSITION) | place, length - gram + 1) & _POSITION
    inside = np.zeros(len(least) + 1, np.int8)  # windows that end in their own document
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, np.minimum(offsets[1:][long] - length + 1, len(least)), -1)
    at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    anchor = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    starts = np.flatnonzero(new)
    first, anchor = at[starts], anchor[starts].astype(np.int64)
    last = at[np.append(starts[1:], len(at)) - 1] if len(at) else first
    text = mix(hashes.of(first, last + length) + (anchor - first).astype(np.uint64))
    return {"first": first, "last": last, "anchor": anchor, "gram": grams[anchor], "text": text}
