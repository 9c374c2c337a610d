"""A generalised suffix automaton that finds the token windows of benchmark items in one pass over a document."""

from collections.abc import Callable, Hashable, Iterator, Sequence

_ROOT_STATE = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Recognises every contiguous token sequence that occurs in any item, using at most two states per token.

    Args:
        items: ``(item_id, tokens)`` pairs.
        window_size_fn: Maps an item's token count to its window size in tokens.
    """

    def __init__(
        self,
        items: Sequence[tuple[str, Sequence[Hashable]]],
        window_size_fn: Callable[[int], int],
    ):
        self._edges: list[dict[Hashable, int]] = [{}]
        self._suffix = [_NO_STATE]
        self._longest = [0]
        for _, tokens in items:
            state = _ROOT_STATE
            for token in tokens:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set[str]]] = {}
        for item_id, tokens in items:
            self._mark_windows(item_id, tokens, window_size_fn(len(tokens)))
        # Map each state to the nearest state on its suffix link chain that has a window, or to the root if none does.
        self._marked = [_ROOT_STATE] * len(self._edges)
        for state in sorted(range(1, len(self._edges)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._suffix[state]]
            )

    def search(
        self, tokens: Sequence[Hashable]
    ) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the merged ``(start, end)`` token spans covered by matching windows, and the matched item ids."""
        spans: list[tuple[int, int]] = []
        matched_windows = set()
        for end, state, match_length in self._longest_matches(tokens):
            windows = list(self._windows_ending(state, match_length))
            if windows:
                matched_windows.update(windows)
                start = end - max(length for _, length in windows)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, set().union(
            *(self._windows[state][length] for state, length in matched_windows)
        )

    def _longest_matches(
        self, tokens: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` of the longest match at each token whose suffix link chain has a window."""
        edges = self._edges
        suffix_links = self._suffix
        max_lengths = self._longest
        nearest_marked = self._marked
        vocabulary = edges[_ROOT_STATE]
        state, match_length = _ROOT_STATE, 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state, match_length = _ROOT_STATE, 0
                continue
            while token not in edges[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = edges[state][token]
            match_length += 1
            if nearest_marked[state]:
                yield end, state, match_length

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        state = self._marked[state]
        while state != _ROOT_STATE:
            yield from (
                (state, length)
                for length in self._windows[state]
                if length <= match_length
            )
            state = self._marked[self._suffix[state]]

    def _mark_windows(
        self, item_id: str, tokens: Sequence[Hashable], window_size: int
    ) -> None:
        state = _ROOT_STATE
        for end, token in enumerate(tokens, 1):
            state = self._edges[state][token]
            while self._longest[self._suffix[state]] >= window_size:
                state = self._suffix[state]
            if end >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._edges[state]:
            return self._exact_successor(state, token)
        new_state = self._add({}, _ROOT_STATE, self._longest[state] + 1)
        while state != _NO_STATE and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._suffix[state]
        if state != _NO_STATE:
            self._suffix[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._edges[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._edges[target]), self._suffix[target], self._longest[state] + 1
        )
        self._suffix[target] = clone
        while state != _NO_STATE and self._edges[state][token] == target:
            self._edges[state][token] = clone
            state = self._suffix[state]
        return clone

    def _add(
        self, edges: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._edges) - 1
