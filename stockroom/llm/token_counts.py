"""Number of tokens of a text under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word.  Dynamic programming over
the places where they end keeps only the best score and its number of pieces.  Pieces do not
cross from one marked word to the next, so each distinct word is counted once in a task.
"""

from __future__ import annotations

import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.sentencepieces import MARK, check_pieces, read_model
from stockroom.llm.texts import WordTable, map_texts, read_table

_WORDS = re.compile(f"{MARK}+[^{MARK}]*")
#: How much less than the worst piece a character scores that no piece covers.
UNKNOWN_PENALTY = 10.0


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Ordinary pieces of a SentencePiece file with their scores."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    check_pieces(pieces)
    other = lambda i: pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i)
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size()) if not other(i)]


def piece_counter(pieces: list[tuple[str, float]]):
    """Function from a marked word to (pieces of its best segmentation, score).

    The best segmentation has the highest sum of scores.  Of equal ones, the longest piece
    that ends at a place wins, as it starts first.  A character that is no piece counts as
    one piece for each of its UTF-8 bytes.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> tuple[int, float]:
        best, number = [0.0], [0]
        top, pieces_here, single = None, 0, False

        def close():
            """Fix the next place once all pieces that end there are known."""
            nonlocal top, pieces_here, single
            if not single:
                total = best[-1] + unknown
                if top is None or total > top:
                    top, pieces_here = total, number[-1] + len(word[len(best) - 1].encode())
            best.append(top)
            number.append(pieces_here)
            top, single = None, False

        # Matches come by their end, and the longest first for each end.
        for end, (length, score) in automaton.iter(word):
            while len(best) <= end:
                close()
            start = end + 1 - length
            total = best[start] + score
            if top is None or total > top:
                top, pieces_here = total, number[start] + 1
            single = single or length == 1
        while len(best) <= len(word):
            close()
        return number[-1], best[-1]

    return count


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_tokens`` and ``score`` of the best segmentation.

    Spaces become markers and one marker goes in front, as in SentencePiece.  NULL and empty
    texts have no tokens and score 0.  Repeated rows are counted each.
    """
    def start():
        table = WordTable(piece_counter(pieces))

        def count(text: str):
            words = _WORDS.findall(MARK + text.replace(" ", MARK)) if text else []
            counts = [table[w] for w in words]
            return sum(n for n, _ in counts), sum((s for _, s in counts), 0.0)

        return count

    return map_texts(documents, start, "n_tokens long, score double")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, with a SentencePiece file's pieces read as a unigram vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary(read_model()))
