"""Linear-time WordPiece token counting.

Greedy WordPiece tokenization repeatedly takes the longest matching piece. The automaton from Song et
al., "Fast WordPiece Tokenization" (2021), does this without backtracking. When a character has no edge
in the vocabulary trie, a failure link gives the number of pieces to emit and the node at which matching resumes.
This implementation stores only the counts and never materializes the pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.llm.tables import sanitize_text
from geocloak.llm.texts import split_distinct_chunks, iter_text_blocks
from geocloak.llm.vocabularies import BLOCK_BYTES, CONTINUATION_PREFIX

# Each punctuation mark, symbol and Chinese character is a separate word. Whitespace is only a delimiter.
WORD_PATTERN = r"[^\s\p{P}\p{S}\p{Han}]+|\S"

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1


class LongestMatchAutomaton:
    """A WordPiece trie with failure links, and separate roots for word-initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._failure = [_STUCK] * len(self._edges)
        self._popped = [0] * len(self._edges)

        # Traverse breadth-first, because a failure link always points to a shorter prefix.
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                n_pieces += popped[node]
                if (node := failure[node]) == _STUCK:
                    return None
            node = next_node
        while node != _INSIDE_WORD:
            n_pieces += popped[node]
            if (node := failure[node]) == _STUCK:
                return None
        return n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until a node has an edge for `character`. Return its target and the pieces popped."""
        n_popped = self._popped[node]
        while (node := self._failure[node]) != _STUCK:
            if character in self._edges[node]:
                return self._edges[node][character], n_popped
            n_popped += self._popped[node]
        return _STUCK, 0


def count_word_pieces(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row of `docs` (`doc_id`, `text`).

    A word that cannot be tokenized with `pieces` counts as one unknown token. Matching is case-sensitive, and word
    length is unlimited. Null and empty texts have zero counts. Duplicate rows and rows with a null id are counted
    normally, and empty input gives empty output. No shuffle is needed, and the automaton's size depends only on the
    vocabulary. Other columns are ignored, regardless of name.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_tokens(batches):
        find_words = regex.compile(WORD_PATTERN).findall
        count_pieces = automaton.count

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            words = find_words(chunk)
            n_known = 0
            n_unknown = 0
            for n_pieces in map(count_pieces, words):
                n_known += n_pieces or 0
                n_unknown += n_pieces is None
            return len(words), n_known + n_unknown, n_unknown

        for block in iter_text_blocks(batches, BLOCK_BYTES):
            chunks, chunk_indices = split_distinct_chunks(block["text"])
            counts = np.fromiter(
                map(count_chunk, chunks.to_numpy(zero_copy_only=False)), (np.int32, 3)
            )
            totals = [
                chunk_indices.with_values(column[chunk_indices.values]).sums()
                for column in counts.T
            ]
            yield pa.record_batch(
                [block["doc_id"], *totals],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(
        count_tokens, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
