"""Count greedy WordPiece tokens in a single pass over each word, without materialising them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no edge for
the next character, longest-match-first would emit some pieces and restart on the remaining suffix. Both depend only on
the node, so each node stores a failure link to the node for that suffix, and the number of failure pops.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tableguard.llm.columns import ASCII_WHITESPACE, select_id_and_text
from tableguard.llm.flat_text import (
    iter_chunks,
    build_normalization_table,
    lengths_to_offsets,
    split_words,
)
from tableguard.llm.sentencepiece_bpe import WORD_BOUNDARY_MARKER

_WORD_START, _INSIDE_WORD, _DEAD = 0, 1, -1
_NORMALIZATION_TABLE = build_normalization_table(ASCII_WHITESPACE, lower=False)
_CHUNK_SIZE = 2**22


class WordPieceCounter:
    """Token-counting automaton built from word-initial and continuation pieces.

    An empty initial piece represents the standalone word boundary marker. It counts as a token and starts any word
    that no longer initial piece matches.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure, self._n_popped = [_DEAD] * len(self._edges), [0] * len(
            self._edges
        )
        if _WORD_START in terminal_nodes:
            self._failure[_WORD_START], self._n_popped[_WORD_START] = _INSIDE_WORD, 1

        bfs_queue = deque([_WORD_START, _INSIDE_WORD])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for character, node in self._edges[parent].items():
                fallback = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._n_popped[node] = fallback
                bfs_queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        n_popped = self._n_popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, n_pieces = failure[node], n_pieces + n_popped[node]
                if node == _DEAD:
                    return 0
            node = next_node
        while node != _INSIDE_WORD:
            node, n_pieces = failure[node], n_pieces + n_popped[node]
            if node == _DEAD:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int, int]:
        """Return the failure link and pop count for the non-terminal child of ``parent`` along ``character``."""
        node = self._failure[parent]
        n_pieces = self._n_popped[parent]
        while node != _DEAD and character not in self._edges[node]:
            node, n_pieces = self._failure[node], n_pieces + self._n_popped[node]
        return (_DEAD, 0) if node == _DEAD else (self._edges[node][character], n_pieces)


def load_word_pieces(path: str | Path) -> tuple[list[str], list[str]]:
    """Load the word-initial and continuation pieces of a vocabulary.

    In a SentencePiece ``.model``, initial pieces start with the word boundary marker. Any other file is read as one
    piece per line, with continuation pieces prefixed by ``##``; empty lines are skipped.
    """
    if Path(path).suffix != ".model":
        pieces = [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
        return [p for p in pieces if not p.startswith("##")], [
            p[2:] for p in pieces if p.startswith("##")
        ]
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    return [p[1:] for p in pieces if p.startswith(WORD_BOUNDARY_MARKER)], [
        p for p in pieces if not p.startswith(WORD_BOUNDARY_MARKER)
    ]


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace and case is preserved. A word that cannot be tokenised counts as one token and
    as unknown. Each distinct word is run through the automaton once per batch.

    Null, empty or blank text has counts of 0. Texts and words are never truncated. Rows are counted independently, so
    duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", size=_CHUNK_SIZE):
            words = split_words(chunk["text"], _NORMALIZATION_TABLE)
            encoded = words.strings().dictionary_encode()
            distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
            n_pieces = np.fromiter(
                map(counter.count, distinct), np.int64, len(distinct)
            )[encoded.indices.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "n_tokens": np.diff(
                        lengths_to_offsets(np.maximum(n_pieces, 1))[words.bounds]
                    ),
                    "n_unknown": np.diff(
                        lengths_to_offsets(n_pieces == 0)[words.bounds]
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens,
        "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
    )
