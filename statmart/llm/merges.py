"""Batched byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if each token and each adjacent pair encodes to itself (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap candidate encoding can therefore be verified pairwise,
and only words with an incompatible pair fall back to step-by-step merging.

Words are concatenated into a `symbols` array of single-character token ids, delimited by `offsets`. An encoding is an
array of the same length with each token at the position of its first symbol, and NO_TOKEN elsewhere.
"""

import heapq

import numpy as np
import pandas as pd

from statmart.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from statmart.llm.trie import Trie

NO_TOKEN = -1

_MAX_VECTORISED_WORD_LENGTH = 128


class MergeRules:
    """A vocabulary's BPE merge rules, given as rows of (left, right, merged) token ids in rank order."""

    def __init__(self, merges: np.ndarray, n_tokens: int) -> None:
        left, right, self.merged = merges.T
        self.n_tokens, self.never = n_tokens, len(merges)
        self.pairs = pd.Index(left * n_tokens + right)
        self.born, self.left_part, self.right_part = np.full((3, n_tokens), -1)
        self.born[self.merged] = np.arange(len(merges))
        self.left_part[self.merged], self.right_part[self.merged] = left, right
        is_ordered = (
            np.maximum(self.born[left], self.born[right]) < self.born[self.merged]
        )
        if len(np.unique(self.merged)) < len(merges) or not is_ordered.all():
            raise ValueError(
                "Every token must be made by one merge, from parts that were made before"
            )
        self.trie = self._trie_of_reachable_tokens(merges)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of a batch of non-empty words."""
        tokens = self.propose(symbols, offsets)
        failed = self.failing_words(tokens, offsets)
        lengths = np.diff(offsets)
        fallback_mask = np.repeat(failed, lengths)
        tokens[fallback_mask] = self.merge(
            symbols[fallback_mask], lengths_to_offsets(lengths[failed])
        )
        return tokens

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a candidate encoding by greedy longest match from the start of each word."""
        longest_tokens, match_lengths = np.empty((2, len(symbols)), np.int64)
        for length, starts, token_ids in self.trie.matches(symbols, offsets):
            longest_tokens[starts], match_lengths[starts] = token_ids, length
        tokens = np.full(len(symbols), NO_TOKEN)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            tokens[positions] = longest_tokens[positions]
            positions = positions + match_lengths[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(tokens != NO_TOKEN)
        token_ids = tokens[positions]
        word_indices = offsets_to_parent_indices(offsets)[positions]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_indices[pair_starts][
                ~self.compatible(token_ids[pair_starts], token_ids[pair_starts + 1])
            ]
        ] = True
        return failed

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each token pair, that no merge across its boundary would precede the tokens' own merges.

        Merges at the boundary are undone in reverse order. The two parts that become adjacent must not have a merge
        that precedes the one just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), self.never)
        while len(pair_indices):
            has_conflict = self._rank(left, right) < rank_limit
            is_compatible[pair_indices[has_conflict]] = False
            left_rank = self.born[left]
            right_rank = self.born[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            )
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self.right_part[left], left)[active]
            right = np.where(undo_left, right, self.left_part[right])[active]
            pair_indices = pair_indices[active]
        return is_compatible

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode with standard BPE: repeatedly apply the lowest-rank merge at its leftmost position."""
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORISED_WORD_LENGTH
        in_short_word = np.repeat(is_short, lengths)
        tokens = np.empty(len(symbols), np.int64)
        tokens[in_short_word] = self._merge_in_lockstep(
            symbols[in_short_word], lengths[is_short]
        )
        if not is_short.all():
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
                tokens[start:stop] = self._merge_by_heap(
                    symbols[start:stop].tolist(), ranks
                )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * self.n_tokens + right)
        return np.where(ranks < 0, self.never, ranks)

    def _merge_in_lockstep(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply one merge to every unfinished word per vectorised step. Runtime is quadratic in word length."""
        tokens = symbols.astype(np.int64)
        positions = np.arange(len(tokens))
        while len(positions):
            token_ids = tokens[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = np.append(self._rank(token_ids[:-1], token_ids[1:]), self.never)
            ranks[offsets[1:] - 1] = self.never
            min_ranks, pair_starts = np.divmod(
                np.minimum.reduceat(
                    ranks * len(token_ids) + np.arange(len(token_ids)), offsets[:-1]
                ),
                len(token_ids),
            )
            can_merge = min_ranks < self.never
            pair_starts = pair_starts[can_merge]
            tokens[positions[pair_starts]], tokens[positions[pair_starts + 1]] = (
                self.merged[min_ranks[can_merge]],
                NO_TOKEN,
            )
            active_mask = np.repeat(can_merge, lengths)
            active_mask[pair_starts + 1] = False
            positions = positions[active_mask]
            lengths = lengths[can_merge] - 1
        return tokens

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Encode one long word in O(n log n) using a linked list and a priority queue of candidate merges."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or next_pos[pos] == size or tokens[pos] == NO_TOKEN:
                return self.never
            return ranks.get(
                tokens[pos] * self.n_tokens + tokens[next_pos[pos]], self.never
            )

        heap = sorted((rank_at(pos), pos) for pos in range(size))
        while heap[0][0] < self.never:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self.merged[rank]), NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return tokens

    def _trie_of_reachable_tokens(self, merges: np.ndarray) -> Trie:
        """Build a trie of the tokens that encode to themselves. Others appear in no encoding, so are never proposed."""
        token_symbols = [(token,) for token in range(self.n_tokens)]
        for left, right, merged in merges.tolist():
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        offsets = lengths_to_offsets([len(symbols) for symbols in token_symbols])
        first_tokens = self.merge(
            np.array([symbol for symbols in token_symbols for symbol in symbols]),
            offsets,
        )[offsets[:-1]]
        reachable = np.flatnonzero(first_tokens == np.arange(self.n_tokens)).tolist()
        return Trie(
            ((token, token_symbols[token]) for token in reachable), self.n_tokens
        )
