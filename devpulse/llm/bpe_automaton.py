"""Byte-pair merges compiled into a deterministic automaton over tokens.

Follows the construction of Berglund, Martens and van der Merwe (2024): start from a single state
with a self-loop on every symbol, then apply one gadget per merge in rank order. The result accepts
exactly the token sequences that byte-pair encoding can produce, so a word's encoding is the unique
accepting path whose arc labels concatenate to that word.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

_START = 0
_NO_TOKEN = -1


class TokenAutomaton:
    """Automaton built from a vocabulary and its merges. Every state is accepting.

    All arcs for a token share one target state. Tokens are the columns of the transition table,
    ordered so that those merged from the same left token are contiguous. A state's missing arcs
    therefore form a few column ranges, and its row stores only the range boundaries.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        merged = {token for _, _, token in rules}
        if len(merged) < len(rules):
            raise ValueError("Two merges make the same token")
        token_symbols = {
            token: (label,)
            for label, token in vocabulary.items()
            if token not in merged
        }
        n_tokens = max(vocabulary.values()) + 1
        self._column, forbidden_ranges = _lay_out_columns(
            n_tokens, list(token_symbols), rules
        )
        self._rows = {_START: array("i")}
        self._target = [_START] * n_tokens
        for (left, right, token), forbidden_range in zip(
            rules, forbidden_ranges, strict=True
        ):
            is_reachable = left in token_symbols and right in token_symbols
            if is_reachable and self._apply_gadget(left, right, token, forbidden_range):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._rows = {state: self._rows[state] for state in {_START, *self._target}}
        self._size = [len(token_symbols.get(token, ())) for token in range(n_tokens)]
        self._trie, self._shorter = _build_token_trie(n_tokens, token_symbols)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the canonical BPE encoding of their text."""
        states = [_START, *(self._target[token] for token in tokens)]
        return all(
            self._size[t] and self._has_arc(s, t) for s, t in zip(states, tokens)
        )

    def encode(self, symbols: Sequence[str]) -> list[int]:
        """Find the symbols' unique accepting path by longest-match search with backtracking.

        Each prefix also has a unique accepting path, so no position is visited twice and the
        search runs in linear time.
        """
        size = self._size
        fallback = self._shorter
        target = self._target
        path: list[int] = []
        state, position = _START, 0
        while position < len(symbols):
            token = self._longest_label(symbols, position)
            while not self._has_arc(state, token):
                token = fallback[token]
                while token == _NO_TOKEN:
                    last_token = path.pop()
                    position = position - size[last_token]
                    token = fallback[last_token]
                    state = target[path[-1]] if path else _START
            path.append(token)
            state = target[token]
            position = position + size[token]
        return path

    def _has_arc(self, state: int, token: int) -> bool:
        return not bisect_right(self._rows[state], self._column[token]) & 1

    def _apply_gadget(
        self, left: int, right: int, token: int, forbidden_range: tuple[int, int]
    ) -> bool:
        """Apply one merge, or do nothing and return False if `right` can never follow `left`.

        Every path of `left` then `right` gets a direct arc for the merged token. The arcs of `left`
        are then redirected to a new copy of their target state that has no arc for `right`.
        """
        if not self._has_arc(self._target[left], right):
            return False
        self._target[token] = self._target[right]
        row = self._rows[self._target[left]]
        low = bisect_left(row, forbidden_range[0])
        high = bisect_right(row, forbidden_range[1])
        boundaries = array(
            "i", [bound for bound, i in zip(forbidden_range, (low, high)) if i % 2 == 0]
        )
        new_state = len(self._rows)
        self._rows[new_state] = row[:low] + boundaries + row[high:]
        self._target[left] = new_state
        return True

    def _longest_label(self, symbols: Sequence[str], start: int) -> int:
        token, children = _NO_TOKEN, self._trie
        for position in range(start, len(symbols)):
            node = children.get(symbols[position])
            if node is None:
                break
            token, children = node
        if token == _NO_TOKEN:
            raise ValueError(f"The vocabulary has no symbol {symbols[start]!r}")
        return token


def _lay_out_columns(
    n_tokens: int, symbols: list[int], rules: list[tuple[int, int, int]]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column index and the column range that each merge forbids.

    A state with no arc for a token also has none for tokens later formed by extending it to the
    right. Those descendants take the columns immediately after it, most recent merge first.
    """
    subtree_size = [1] * n_tokens
    for left, _, token in reversed(rules):
        subtree_size[left] += subtree_size[token]
    column = [-1] * n_tokens
    subtree_end = [0] * n_tokens
    next_column = 0
    for token in symbols:
        column[token], next_column = next_column, next_column + subtree_size[token]
        subtree_end[token] = next_column
    forbidden_ranges = []
    for left, right, token in rules:
        if min(column[left], column[right]) < 0:
            raise ValueError("A merge uses a token that only a later merge makes")
        forbidden_ranges.append((column[right], subtree_end[right]))
        subtree_end[token] = subtree_end[left]
        column[token] = subtree_end[left] = subtree_end[left] - subtree_size[token]
    return column, forbidden_ranges


def _build_token_trie(
    n_tokens: int, token_symbols: dict[int, tuple[str, ...]]
) -> tuple[dict, list[int]]:
    """Build a token trie and a fallback table for longest-match search.

    Each node stores the longest token matched so far. A token's fallback is the longest token that
    is a proper prefix of it.
    """
    trie: dict = {}
    fallback = [_NO_TOKEN] * n_tokens
    for token, (*prefix, last_symbol) in sorted(
        token_symbols.items(), key=lambda entry: len(entry[1])
    ):
        longest_match, children = _NO_TOKEN, trie
        for symbol in prefix:
            longest_match, children = children.setdefault(symbol, (longest_match, {}))
        fallback[token], children[last_symbol] = longest_match, (token, {})
    return trie, fallback
