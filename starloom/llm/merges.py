"""Vectorized byte-pair encoding using speculation and verification.

A token sequence is the encoding of its word if and only if every token and every adjacent pair
encodes to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap greedy
longest-match candidate can therefore be verified, and only words that fail need the full merge loop.
"""

import heapq

import numpy as np
import pandas as pd

from starloom.llm import arrays

_NO_MERGE_RANK = 2**30
_MERGED_MARKER = -1
# Words are processed in lockstep, so the longest one determines the number of iterations.
_MAX_VECTORIZED_SYMBOLS = 64


class MergeTable:
    """BPE merge rules, where rank r merges ``left[r]`` and ``right[r]`` into ``merged[r]``.

    Words are ragged arrays of symbols, the base tokens that no merge produces. Encoding steps return
    an array of the same length, with each token at its first symbol's position and -1 elsewhere.
    """

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
    ):
        self._left = left
        self._right = right
        self._made = merged
        self._size = size
        ranks = np.arange(len(merged))
        self._born = np.full(size, -1)
        self._born[merged] = ranks
        max_input_ranks = np.maximum(self._born[left], self._born[right])
        if (self._born[merged] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "Every token must come from one merge, of tokens made before it."
            )
        self._pairs = pd.Index(left * size + right)
        self._edges, self._token_at = self._build_trie()

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> arrays.Ragged:
        """Encode each word into tokens. Words must not be empty."""
        tokens = self.propose(symbols, offsets)
        failed = self.failing_words(tokens, offsets)
        starts = offsets[failed]
        lengths = np.diff(offsets)[failed]
        positions = arrays.concat_ranges(starts, lengths)
        tokens[positions] = self.merge(
            symbols[positions], arrays.lengths_to_offsets(lengths)
        )
        token_starts = np.flatnonzero(tokens != _MERGED_MARKER)
        return tokens[token_starts], np.searchsorted(token_starts, offsets)

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Propose an encoding by greedy longest match. Long words are processed in chunks."""
        chunk_counts = -(-np.diff(offsets) // _MAX_VECTORIZED_SYMBOLS)
        chunk_offsets = (
            arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * _MAX_VECTORIZED_SYMBOLS
        )
        start = np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
        end = np.append(start[1:], len(symbols))
        tokens = np.full(len(symbols), _MERGED_MARKER)
        while len(start):
            match_end, pos = start.copy(), start
            active = np.arange(len(start))
            state = np.zeros(len(start), np.int64)
            while len(active):
                state = self._edges.get_indexer(state * self._size + symbols[pos]) + 1
                pos, token = pos + 1, self._token_at[state]
                hit = token != _MERGED_MARKER
                tokens[start[active[hit]]], match_end[active[hit]] = (
                    token[hit],
                    pos[hit],
                )
                can_extend = (state > 0) & (pos < end[active])
                active = active[can_extend]
                state = state[can_extend]
                pos = pos[can_extend]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain incompatible adjacent tokens."""
        token_starts = np.flatnonzero(tokens != _MERGED_MARKER)
        word_ids = arrays.parent_indices(np.searchsorted(token_starts, offsets))
        tokens = tokens[token_starts]
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        codes, pairs = pd.factorize(
            tokens[pair_starts] * self._size + tokens[pair_starts + 1]
        )
        return np.unique(
            word_ids[
                pair_starts[~self.compatible(*np.divmod(pairs, self._size))[codes]]
            ]
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each concatenated token pair encodes back to the same two tokens.

        Merges at the boundary are undone in reverse rank order. A pair fails if the newly adjacent
        tokens would have merged before the step just undone. The leftmost merge wins ties.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(active):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            unresolved = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            active = active[unresolved]
            left_rank = left_rank[unresolved]
            right_rank = right_rank[unresolved]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[unresolved])
            right = np.where(undo_left, right[unresolved], self._left[right_rank])
        return is_compatible

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run exact BPE: repeatedly apply the lowest-rank merge at its leftmost position."""
        tokens = np.empty(len(symbols), np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_SYMBOLS
        positions = arrays.concat_ranges(offsets[:-1][is_short], lengths[is_short])
        tokens[positions] = self._merge_in_lockstep(
            symbols[positions], lengths[is_short]
        )
        if not is_short.all():
            ranks = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
                tokens[start:end] = self._merge_by_heap(
                    symbols[start:end].tolist(), ranks
                )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_in_lockstep(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merged = np.full(len(tokens), _MERGED_MARKER)
        positions = np.arange(len(tokens))
        ranks = self._rank(tokens, np.roll(tokens, -1))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE_RANK
        while len(tokens):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            can_merge = best >> 32 < _NO_MERGE_RANK
            keep = np.repeat(can_merge, lengths)
            merged[positions[~keep]] = tokens[~keep]
            best = best[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            pos = best & (2**32 - 1)
            tokens[pos], ranks[pos], keep[pos + 1] = (
                self._made[best >> 32],
                _NO_MERGE_RANK,
                False,
            )
            with_prev = pos[pos > starts]
            with_next = pos[pos + 2 < starts + lengths]
            ranks[with_prev - 1] = self._rank(tokens[with_prev - 1], tokens[with_prev])
            ranks[with_next] = self._rank(tokens[with_next], tokens[with_next + 2])
            tokens = tokens[keep]
            ranks = ranks[keep]
            positions = positions[keep]
            lengths = lengths - 1
        return merged

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        count = len(tokens)
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))

        def heap_key(pos: int) -> int:
            if pos < 0 or next_pos[pos] == count or tokens[pos] == _MERGED_MARKER:
                return _NO_MERGE_RANK * count
            return (
                ranks.get(
                    tokens[pos] * self._size + tokens[next_pos[pos]], _NO_MERGE_RANK
                )
                * count
                + pos
            )

        heap = sorted(map(heap_key, range(count)))
        while (best := heapq.heappop(heap)) < _NO_MERGE_RANK * count:
            rank, pos = divmod(best, count)
            if heap_key(pos) == best:
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self._made[rank]),
                    _MERGED_MARKER,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, heap_key(pos))
                heapq.heappush(heap, heap_key(prev_pos[pos]))
        return tokens

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Edge i leads to state i + 1."""
        token_symbols = [[token] for token in range(self._size)]
        for left, right, merged in zip(self._left, self._right, self._made):
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        offsets = arrays.lengths_to_offsets([len(symbols) for symbols in token_symbols])
        encoded = self.merge(np.concatenate(token_symbols), offsets)[offsets[:-1]]
        edges = {}
        token_by_state = np.full(offsets[-1] + 1, _MERGED_MARKER)
        for token in np.flatnonzero(encoded == np.arange(self._size)):
            state = 0
            for symbol in token_symbols[token]:
                state = edges.setdefault(state * self._size + symbol, len(edges) + 1)
            token_by_state[state] = token
        return pd.Index(list(edges)), token_by_state[: len(edges) + 1]
