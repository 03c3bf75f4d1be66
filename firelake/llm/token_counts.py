"""Token counts under a unigram vocabulary, without building the tokens.

A vocabulary gives each piece a score; the tokens of a text are the pieces of the split
with the highest total score. Words are independent of each other, because no piece spans
the start of a word: an Aho-Corasick automaton lists the pieces that occur in a word, and
dynamic programming carries the best score and its number of pieces to each position. On
equal scores the longest last piece wins, as in the usual unigram tokenizers. A character
that no piece covers counts as many tokens as it has UTF-8 bytes.

Null and empty texts have no tokens.
Repeated rows are each counted.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firelake.llm.textscan import map_texts

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
# A word with the spaces before it, a line end, or spaces that nothing follows
_UNIT = re.compile(r"\n| *[^ \n]+| +")


class WordCounter(dict):
    """Word to its number of pieces; remembers up to CACHED_WORDS words."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.pieces(word.replace(" ", SPACE))
        return count

    def pieces(self, word: str) -> int:
        """Pieces in the best split of one word, in which spaces are written as SPACE."""
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for last, piece in self.automaton.iter(word):
                matches[last].append(piece)
        best, count = [0.0], [0]
        for i, pieces in enumerate(matches):
            top, parts, covered = float("-inf"), 0, False
            for length, score in pieces:  # the longest comes first, so it wins ties
                total = best[i + 1 - length] + score
                if total > top:
                    top, parts = total, count[i + 1 - length] + 1
                covered = covered or length == 1
            if not covered and best[i] + self.unknown > top:
                top, parts = best[i] + self.unknown, count[i] + len(word[i].encode())
            best.append(top)
            count.append(parts)
        return count[-1]


class _CountRows:
    """Counts the texts of Arrow batches; builds its automaton where it runs."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.counter: WordCounter | None = None

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self.counter is None:
            self.counter = WordCounter(self.scores)
        look_up = self.counter.__getitem__
        counts = [sum(map(look_up, _UNIT.findall(" " + t))) if t else 0 for t in batch.column("text").to_pylist()]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64())})


def read_scores(model_file: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: doc_id and n_tokens, under pieces whose SPACE marks begin them or fill them."""
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError("a piece of the vocabulary spans the start of a word")
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _CountRows(scores), "doc_id long, n_tokens long")
