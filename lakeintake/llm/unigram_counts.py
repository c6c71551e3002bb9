"""Token counts under a unigram tokenizer, without building the tokens.

A unigram tokenizer picks the segmentation with the highest sum of piece scores. To count, only the best
score and its number of pieces are carried along a text: an Aho-Corasick automaton lists the vocabulary
pieces that end at each character.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


class PieceCounter:
    """Counts pieces by the vocabulary and scores of a SentencePiece model file.

    Scores are summed in double precision. Of equal sums, the one whose last piece starts earliest wins, as
    in the tokenizers that read such vocabularies. A character without a piece counts as its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in range(size)}
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        # Words can be counted apart when no piece reaches from one into the next.
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of pieces on the best path through ``word``."""
        matches = self.automaton.iter(word)  # by end, longest first, so the earliest start comes first
        if not self.single.issuperset(word):
            unknown = (
                (last, (1, self.unknown, len(char.encode("utf-8"))))
                for last, char in enumerate(word)
                if char not in self.single
            )
            matches = sorted(chain(matches, unknown), key=itemgetter(0))
        scores, pieces = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for last, (length, score, count) in matches:
            start = last + 1 - length
            if scores[start] + score > scores[last + 1]:
                scores[last + 1] = scores[start] + score
                pieces[last + 1] = pieces[start] + count
        return pieces[-1]

    def count(self, text: str) -> int:
        """Number of pieces of a text after the model's own normalization."""
        text, total, known = self.model.normalize(text), 0, self.known
        for word in WORDS.findall(text) if self.apart else [text]:
            count = known.get(word)
            if count is None:
                count = self.count_word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = count
            total += count
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """One counter per Python worker, kept from task to task with the words it remembers."""
    return PieceCounter(model)


def piece_count(text: Column, model: bytes) -> Column:
    """Number of pieces of every whole text; null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model)
        return pa.array([counter.count(value.as_py()) if value.as_py() else 0 for value in texts], pa.int64())

    return count(text)
