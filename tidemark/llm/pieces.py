"""Count a unigram tokenizer's pieces without building token lists.

A word's best split has the greatest sum of piece scores. Aho-Corasick finds all vocabulary
pieces in one pass, and dynamic programming carries, for each place in the word, only the
best score and its number of pieces. Of equal scores, the split whose last piece is longest
wins, as in the common implementation. Each word begins with the mark ``▁``. Characters
that no piece covers cost 10 less than the least score and count one piece for each byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, per_text, slices

MARK = "▁"
#: Words whose counts a task remembers at most, to bound its memory; others are counted again
REMEMBERED = 500_000


def vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    skip = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not skip(i)}


class Counter:
    """Numbers of pieces of words under a vocabulary."""

    def __init__(self, pieces: dict[str, float]):
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - 10.0
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()

    def count(self, words: list[str]) -> list[int]:
        """Number of pieces of each word; words hold no line feed."""
        text = "\n".join(MARK + w for w in words) + "\n"
        ends = np.cumsum([len(w) + 2 for w in words]).tolist()
        matches = self.found.iter(text)
        at, (size, score) = next(matches, (len(text), (0, 0.0)))
        out, first = [], 0
        for end in ends:
            best, pieces = [0.0], [0]
            for i in range(first, end - 1):
                top, n = None, 0
                while at == i:  # the longest piece that ends here comes first
                    start = i + 1 - size - first
                    if start >= 0 and (top is None or best[start] + score > top):
                        top, n = best[start] + score, pieces[start] + 1
                    at, (size, score) = next(matches, (len(text), (0, 0.0)))
                if text[i] not in self.single and (top is None or best[-1] + self.unknown > top):
                    top, n = best[-1] + self.unknown, pieces[-1] + len(text[i].encode())
                best.append(top)
                pieces.append(n)
            while at < end:  # pieces with a line feed
                at, (size, score) = next(matches, (len(text), (0, 0.0)))
            out.append(pieces[-1])
            first = end
        return out


def count_pieces(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_pieces``; 0 for null and blank texts.

    `pieces` goes to every task; a vocabulary does not grow with the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = Counter(pieces), {}
        for batch in batches:
            for part in slices(batch, "text"):
                t = Texts.of(part.column("text"))
                starts, ends, rows = t.words()
                keys, first, at = np.unique(t.hashes(t.sums(), starts, ends), return_index=True, return_inverse=True)
                keys = keys.tolist()
                new = [i for i, k in enumerate(keys) if k not in known]
                data = t.data.tobytes()
                fresh = counter.count([data[starts[j] : ends[j]].decode() for j in first[new]]) if new else []
                known.update(zip((keys[i] for i in new), fresh, strict=True))
                n = np.array([known[k] for k in keys], np.int64)
                if len(known) > REMEMBERED:
                    known.clear()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.bincount(rows, minlength=len(t))), pa.array(per_text(n[at], rows, len(t)))],
                    ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", F.col("text")).mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def default_vocabulary() -> str:
    """The sentencepiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
