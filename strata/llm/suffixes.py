"""Deep-shallow sorting of byte strings, with the common prefix of neighbours.

Strings are first sorted to a shallow depth by multikey quicksort, eight bytes to a key: strings that agree
on one key go on to the next.  What still agrees at that depth tends to agree for long, where comparing key
by key is wasteful; each such group is put into a blind trie, which needs one full comparison per string.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

KEYS = 3  # keys of eight bytes in the shallow part
SHALLOW = 8 * KEYS


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings that agree on their first ``start`` bytes."""
    low, high = start, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    step = 16
    while a[low:low + step] == b[low:low + step]:
        low += step
        step *= 2
    high = min(high, low + step)
    while high - low > 1:
        half = (low + high) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half
    return low


def blind_sort(strings: Sequence[bytes], members: Sequence[int], start: int) -> tuple[list[int], list[int]]:
    """Order ``members`` by their strings, which share ``start`` bytes; also the prefix shared with the one before.

    A trie node is [depth, branches by next byte]; only branching depths are stored.  A string first descends
    by those bytes alone, is compared once with the string it reaches, and then enters at the depth found.
    """
    def branch(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    root: list = [members[:1]]  # a leaf is a list of equal strings' members
    holder: list = root
    for member in members[1:]:
        text = strings[member]
        node = root[0]
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(branch(text, depth)) or next(iter(branches.values()))
        other = strings[node[0]]
        shared = common_prefix(text, other, start)
        if shared == len(text) == len(other):
            node.append(member)
            continue
        holder, slot, node = root, 0, root[0]
        while isinstance(node, tuple) and node[0] < shared:
            holder, slot = node[1], branch(text, node[0])
            node = holder[slot]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][branch(text, shared)] = [member]
        else:
            holder[slot] = (shared, {branch(other, shared): node, branch(text, shared): [member]})
    order: list[int] = []
    prefix: list[int] = []
    stack = [(root[0], start)]
    while stack:
        node, before = stack.pop()
        if isinstance(node, tuple):
            depth, branches = node
            keys = sorted(branches)
            stack += [(branches[k], depth) for k in reversed(keys[1:])]
            stack.append((branches[keys[0]], before))
        else:
            order += node
            prefix += [before] + [len(strings[node[0]])] * (len(node) - 1)
    return order, prefix


def deep_shallow_sort(groups: np.ndarray, strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within their groups, and for each place the prefix shared with the place before.

    The first place of a group has prefix -1.
    """
    count = len(strings)
    lengths = np.fromiter(map(len, strings), dtype=np.int64, count=count)
    head = np.frombuffer(b"".join([s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings]), dtype=np.uint8).reshape(count, SHALLOW)
    keys = np.ascontiguousarray(head).view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    bounds = np.append(True, groups[order][1:] != groups[order][:-1])
    prefix = np.where(bounds, -1, SHALLOW)
    for k in range(KEYS):  # strings that agree so far are told apart by the next key
        part = np.cumsum(bounds)
        order = order[np.lexsort((keys[order, k], part))]
        value = keys[order, k]
        bounds |= np.append(False, value[1:] != value[:-1])
    starts = np.flatnonzero(bounds)
    ends = np.append(starts[1:], count)
    for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        members = order[s:e].tolist()
        sure = min(SHALLOW, *(len(strings[m]) for m in members))
        own, shared = blind_sort(strings, members, sure)
        order[s:e], prefix[s + 1:e] = own, shared[1:]
    at = np.flatnonzero(bounds & (prefix >= 0))
    prefix[at] = np.minimum((head[order[at]] != head[order[at - 1]]).argmax(axis=1),
                            np.minimum(lengths[order[at]], lengths[order[at - 1]]))
    return order, prefix
