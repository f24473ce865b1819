"""Vectorised matching of vocabulary entries at every position in a batch of words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd


class Trie:
    """A prefix tree over symbols in `range(alphabet_size)`, stored as a hash table where edge n leads to node n + 1."""

    def __init__(
        self, entries: Iterable[tuple[int, Sequence[int]]], alphabet_size: int
    ) -> None:
        edges: dict[int, int] = {}
        entry_by_node: dict[int, int] = {}
        for entry_id, symbols in entries:
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * alphabet_size + symbol, len(edges) + 1)
            entry_by_node[node] = entry_id
        self.alphabet = alphabet_size
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.entry_at = np.full(len(edges) + 1, -1, np.int32)
        self.entry_at[list(entry_by_node)] = list(entry_by_node.values())

    def matches(
        self, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, entry ids) for each length from 1 up. Matches never cross word boundaries."""
        starts = np.arange(len(symbols))
        remaining_lengths = np.repeat(word_offsets[1:], np.diff(word_offsets)) - starts
        nodes = np.zeros(len(symbols), np.int64)
        for length in count(1):
            nodes = (
                self.edges.get_indexer(
                    nodes * self.alphabet + symbols[length - 1 :][starts]
                )
                + 1
            )
            entry_ids = self.entry_at[nodes]
            matched = np.flatnonzero(entry_ids >= 0)
            yield length, starts[matched], entry_ids[matched]
            active = np.flatnonzero((nodes > 0) & (remaining_lengths[starts] > length))
            if not len(active):
                return
            starts, nodes = starts[active], nodes[active]
