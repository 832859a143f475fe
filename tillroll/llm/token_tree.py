"""A segment tree that updates a document's token count after an edit by re-encoding only the affected region."""

import re
from collections.abc import Callable, Sequence

# Byte-level BPE splits text with this pattern and encodes each pre-token independently.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters: before whitespace that follows
# non-whitespace, and before common punctuation that follows a letter or digit.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]"
)


class TokenTree:
    """Array-backed segment tree of character and token counts.

    Each leaf covers a run of whole pre-tokens, and node i holds the sum of nodes 2i and 2i + 1.
    """

    def __init__(
        self,
        text: str,
        count: Callable[[str], int],
        leaf_chars: int,
        node_sums: tuple[list[int], list[int]] | None = None,
    ) -> None:
        """Build the tree by encoding ``text`` with ``count``, or restore it from ``node_sums`` for the same text."""
        self.text = text
        self._count = count
        self._leaf_chars = leaf_chars
        self.encoded_chars = 0
        if node_sums is None:
            self._rebuild(self._encode(text, leaf_chars))
        else:
            self.chars, self.tokens = node_sums

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replace ``deleted`` characters at ``start`` with ``inserted``, clamping the range to the text.

        The re-encoded region extends one character past the edit on each side, then out to the enclosing leaf
        boundaries. The characters on both sides of those boundaries are unchanged, so they remain safe to split at.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(deleted, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(inserted) - (end - start)
        )
        self.text = self.text[:start] + inserted + self.text[end:]

        region = self.text[region_start:region_end]
        num_leaves = last_leaf - first_leaf + 1
        if len(region) > 2 * self._leaf_chars * num_leaves:
            leaves = list(zip(self.chars, self.tokens))
            new_leaves = self._encode(region, self._leaf_chars)
            self._rebuild(
                [
                    *leaves[len(leaves) // 2 : first_leaf],
                    *new_leaves,
                    *leaves[last_leaf + 1 :],
                ]
            )
            return
        leaves = self._encode(
            region, max(self._leaf_chars, -(-len(region) // num_leaves))
        )
        leaves += [(0, 0)] * (num_leaves - len(leaves))
        (
            self.chars[first_leaf : last_leaf + 1],
            self.tokens[first_leaf : last_leaf + 1],
        ) = zip(*leaves)
        self._add_up(first_leaf, last_leaf)

    def _encode(self, text: str, min_chars: int) -> list[tuple[int, int]]:
        """Return ``(chars, tokens)`` per leaf, ending each leaf at the first safe boundary after ``min_chars``."""
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + min_chars)
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, self._count(text[start:end])))
            start = end
        self.encoded_chars += len(text)
        return leaves

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _rebuild(self, leaves: Sequence[tuple[int, int]]) -> None:
        leaves = [leaf for leaf in leaves if leaf[0]]
        capacity = 2 ** max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        self.chars, self.tokens = map(list, zip(*nodes))
        self._add_up(capacity, 2 * capacity - 1)

    def _add_up(self, first: int, last: int) -> None:
        """Recompute the sums of all ancestors of nodes ``first`` through ``last``."""
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
