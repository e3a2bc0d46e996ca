"""Context-tree weighting of bytes, over sorted arrays of counted contexts.

A byte is eight yes/no decisions, each made at a node of a binary tree: node 1 decides the first bit, node 2 or
3 the second, and so on. For every context of 0 to ``depth`` preceding bytes, a node counts its past
zeros and ones and predicts with the Krichevsky-Trofimov estimate. The prediction used is a mixture over all depths; a depth
weighs as much as its estimate has explained the past better than longer contexts have. Where no longer
context has been seen, the longest seen one decides.

A key holds a context and the byte after it: the last byte of the context comes first, the byte itself last. Keys that
share their first two bytes can be worked on apart from all others; ``Trunk`` has what they have in common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = b"\xff"  # in no UTF-8 text
_BYTE = np.uint64(8)


@dataclass
class Trunk:
    """Contexts of no and one byte: how likely a one is, the weight of that estimate, and whether a node was seen."""

    ones: np.ndarray
    weight: np.ndarray
    seen: np.ndarray
    first_ones: np.ndarray
    first_weight: np.ndarray


def windows(data: np.ndarray, depth: int) -> np.ndarray:
    """The key of every byte that has ``depth`` others before it."""
    keys = np.zeros(max(0, len(data) - depth), np.uint64)
    for back in range(1, depth + 1):
        keys |= data[depth - back : len(data) - back].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    return keys | data[depth:]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series after eight steps up."""
    steps = np.ones_like(x)
    for k in range(8):
        steps = steps * (x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) - np.log(steps)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives to a sequence of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _stop_weight(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh((own - longer) / 2))


class Branch:
    """The tree of the contexts of 2 to ``depth`` bytes, for keys that are sorted and distinct."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int):
        self.levels = []  # longest contexts first: for each bit, the node of each key and the nodes' statistics
        parent = np.arange(len(keys))
        below = None
        for length in range(depth, 1, -1):
            nodes = []
            last = (keys & np.uint64(255)).astype(np.int64)
            for bit in range(8):
                path = keys >> np.uint64(8 - bit)
                start = np.concatenate([[True], path[1:] != path[:-1]])
                node = np.cumsum(start) - 1
                one = (last >> (7 - bit)) & 1
                ones = np.bincount(node, counts * one)
                zeros = np.bincount(node, counts) - ones
                own = log_estimate(zeros, ones)
                if below is None:
                    weight, total = np.ones(len(own)), own
                else:
                    kept, child = below[bit]
                    longer = np.bincount(node[kept], child, len(own))
                    weight, total = _stop_weight(own, longer), np.logaddexp(own, longer) - np.log(2)
                nodes.append((node, start, zeros, ones, weight, total))
            self.levels.append((parent, nodes))
            self.keys = keys
            # Leave out the oldest byte of the context.
            shorter = keys >> np.uint64(16) << _BYTE | keys & np.uint64(255)
            keys, index = np.unique(shorter, return_inverse=True)
            below = [(index[start], total) for _, start, _, _, _, total in nodes]
            counts, parent = np.bincount(index, counts, len(keys)), index

    def top(self) -> tuple[np.ndarray, ...]:
        """Sums for the contexts of one byte: (last byte, node, zeros, ones, log probability of longer contexts)."""
        out = []
        last = (self.keys >> np.uint64(16)).astype(np.int64)
        for bit, (_, start, zeros, ones, _, total) in enumerate(self.levels[-1][1]):
            path = (1 << bit) | ((self.keys[start] & np.uint64(255)).astype(np.int64) >> (8 - bit))
            place, at = np.unique(last[start] << 8 | path, return_inverse=True)
            out.append(np.stack([place, *(np.bincount(at, v, len(place)) for v in (zeros, ones, total))]))
        return tuple(np.concatenate(out, axis=1))

    def log10_probabilities(self, trunk: Trunk) -> np.ndarray:
        """Log10 probability of each key's byte in its context."""
        # For each key of the longest contexts, its place among those of every shorter length.
        places = [np.arange(len(self.levels[0][0]))]
        for parent, _ in self.levels[1:]:
            places.append(parent[places[-1]])
        context = (self.keys >> np.uint64(16)).astype(np.int64)[places[-1]]
        last = (self.keys & np.uint64(255)).astype(np.int64)[places[-1]]
        found = np.zeros(len(last))
        for bit in range(8):
            path = (1 << bit) | (last >> (8 - bit))
            one = (last >> (7 - bit)) & 1
            steps = [(trunk.ones[path], trunk.weight[path], None),
                     (trunk.first_ones[context, path], trunk.first_weight[context, path], trunk.seen[context, path])]
            for place, (_, nodes) in zip(places[::-1], self.levels[::-1], strict=True):
                node, _, zeros, ones, weight, _ = nodes[bit]
                at = node[place]
                steps.append((((ones + 0.5) / (zeros + ones + 1))[at], weight[at], (zeros + ones > 0)[at]))
            # From the longest context to the shortest; a length that was never seen has no say.
            mixed = None
            for likely, weight, seen in steps[::-1]:
                if mixed is None:
                    mixed, any_longer = likely, seen
                else:
                    mixed = np.where(any_longer, weight * likely + (1 - weight) * mixed, likely)
                    any_longer = seen
            found += np.log10(np.where(one == 1, mixed, 1 - mixed))
        return found


def trunk(place: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Trunk:
    """Contexts of no and one byte from the sums of all branches; there are at most 256 * 255 of them."""
    table = np.zeros((3, 1 << 16))
    for row, values in zip(table, (zeros, ones, longer), strict=True):
        np.add.at(row, place, values)
    zeros, ones, longer = table.reshape(3, 256, 256)
    own = log_estimate(zeros, ones)
    shorter = log_estimate(zeros.sum(0), ones.sum(0))
    return Trunk(
        (ones.sum(0) + 0.5) / (zeros.sum(0) + ones.sum(0) + 1), _stop_weight(shorter, (np.logaddexp(own, longer) - np.log(2)).sum(0)),
        zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), _stop_weight(own, longer),
    )
