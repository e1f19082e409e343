"""Suffix sorting by doubling the compared prefix, on whole arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in order.

    Suffixes are first sorted by as many letters as fit into one number.  Those that are still equal
    are then sorted by the place of what follows the compared letters, which doubles the letters compared
    each time.  Suffixes that differ from all others have their final place and are not touched again.
    """
    n = len(text)
    letters, codes = np.unique(np.asarray(text, np.int64), return_inverse=True)
    bits = max(1, len(letters).bit_length())  # 0 stands behind the end of the text
    width = min(63 // bits, 8)
    padded = np.append(codes + 1, np.zeros(width, np.int64))
    keys = np.zeros(n, np.int64)
    for i in range(width):
        keys = keys << bits | padded[i:i + n]
    order = np.argsort(keys)
    place = np.zeros(n + 1, np.int64)  # 1 + the first place of the suffixes equal so far
    left, at, keys = order, np.arange(n), keys[order]
    while len(left):
        fresh = np.append(True, keys[1:] != keys[:-1])
        first = np.maximum.accumulate(np.where(fresh, at, 0))
        place[left] = first + 1
        order[at] = left
        single = fresh & np.append(fresh[1:], True)
        left, at = left[~single], at[~single]
        keys = first[~single] * (n + 1) + place[np.minimum(left + width, n)]
        by_key = np.argsort(keys)
        left, keys = left[by_key], keys[by_key]
        width *= 2
    return order.tolist()
