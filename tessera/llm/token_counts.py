"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the best total
score.  One pass of an Aho-Corasick automaton lists all pieces that occur in the
word; dynamic programming over their ends carries only the best score and its
number of pieces.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_memo import WordMemo
from tessera.llm.words import words_of

#: The mark of a word's start, as pieces hold it.
MARK = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities from a sentencepiece model file.

    Files of merge-based models hold ranks, not probabilities; a piece then gets
    the one that its rank has under Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = all(float(model.get_score(i)).is_integer() for i in ids)
    return [(model.id_to_piece(i), -math.log(k + 2) if ranks else model.get_score(i)) for k, i in enumerate(ids)]


class UnigramCounter:
    """Counts the pieces of single words.

    Ties go to the longer last piece, as in common unigram tokenizers, which
    replace a path only by a strictly better one.  A character that is no piece
    may be spelt as its UTF-8 bytes, a token each.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Tokens of one word that follows white space or begins the text."""
        text = MARK + word
        ends: list[list] = [[] for _ in range(len(text) + 1)]
        for last, piece in self.automaton.iter(text):
            ends[last + 1].append(piece)
        score, tokens = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            best, number, single = -math.inf, 0, False
            for size, gain in sorted(ends[end], reverse=True) if len(ends[end]) > 1 else ends[end]:
                total = score[end - size] + gain
                single |= size == 1
                if total > best:
                    best, number = total, tokens[end - size] + 1
            if not single and score[end - 1] + self.unknown > best:
                best, number = score[end - 1] + self.unknown, tokens[end - 1] + len(text[end - 1].encode())
            score[end], tokens[end] = best, number
        return tokens[-1]

    def counts(self, words: list[str]) -> list[tuple[int]]:
        return [(sum(self.count(part) for part in word.split(MARK) if part),) for word in words]


@functools.cache
def _memo(model_path: str) -> WordMemo:
    """Counts of words; kept by a Python worker between its tasks."""
    return WordMemo(UnigramCounter(read_pieces(model_path)).counts, limit=4_000_000)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document; a null or blank text has no tokens."""

    def count(batches):
        memo = _memo(model_path)
        for batch in batches:
            words = words_of(batch["text"])
            tokens = np.concatenate([[0], np.cumsum(memo.values[slots] if len(slots := memo.slots_of(words)) else [], dtype=np.int64)])
            yield pa.record_batch([batch["id"], pa.array(words.counts, pa.int64()), pa.array(np.diff(tokens[words.first]), pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(count, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_tokens long")
