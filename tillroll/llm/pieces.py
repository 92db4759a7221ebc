"""SentencePiece BPE encoding and decoding with a table of last tokens.

In a merge-type vocabulary every prefix of a word has exactly one encoding, so it
is enough to store the last token of each prefix: of the pieces that end there (an
automaton finds them all), it is the one that goes with the last token of the
prefix before it.  Two tokens go together if merging their joined text gives just
these two.  Reading the table backwards from the end of the word gives its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.word_cache import WordCache
from tillroll.session import ship_package

MARK = "▁"  # stands for a space inside pieces


class PieceEncoder:
    """Encodes texts as the library does for a BPE model with byte fallback and no text normalization."""

    def __init__(self, model_bytes: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        n = self.library.get_piece_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.ids = {self.library.id_to_piece(i): i for i in range(n) if not special(i)}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # No piece goes on past the start of a word, nor over a line feed: words can be encoded one by one.
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.cache = WordCache(self._word)

    def _merged(self, text: str) -> list[str]:
        """The text's pieces by merging neighbours, best score first, leftmost first among equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            options = [(-scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
            if not options:
                break
            i = min(options)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        if len(self.pairs) > 400_000:
            self.pairs.clear()
        fits = self.pairs[left, right] = self._merged(left + right) == [left, right]
        return fits

    def _word(self, word: str) -> bytes:
        """The word's ids as 4-byte integers."""
        last, pairs = [""] * (len(word) + 1), self.pairs
        for end, piece in self.automaton.iter(word):  # of the pieces that end at one place, the longest comes first
            end += 1
            if not last[end]:
                before = last[end - len(piece)]
                if not before and end > len(piece):
                    before = last[end - len(piece)] = word[end - len(piece) - 1]  # a character outside the vocabulary
                if not before or ((fits := pairs.get((before, piece))) is None and self._fit(before, piece)) or fits:
                    last[end] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end] or word[end - 1]
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> array:
        ids = array("i")
        if text:
            ids.frombytes(b"".join(map(self.cache.__getitem__, self.words.findall(MARK + text.replace(" ", MARK)))))
        return ids

    def forget(self) -> None:
        """Drop what was learned from the texts of a task; the model stays."""
        self.pairs.clear()
        self.cache.forget()


def _coded(coder: PieceEncoder, texts: pa.Array, end_id: bool) -> pa.Array:
    ends = [coder.library.eos_id()] if end_id else []
    ids, starts, decoded = array("i"), [0], []
    for value in texts:
        found = coder.encode(value.as_py() or "")
        found.extend(ends)
        ids += found
        starts.append(len(ids))
        decoded.append(coder.library.decode(found.tolist()))
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
    return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])


@lru_cache(maxsize=1)
def encoder(model_bytes: bytes) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(model_bytes)


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text", end_id: bool = True) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded``, the text that the ids give back.

    Whole texts are encoded, without sampling; ``end_id`` adds the model's end id.
    A null text counts as empty and has at most the end id.  Columns of ``docs``
    named ``ids`` or ``decoded`` are replaced; repeated rows are encoded alike.
    ``model`` is the content of a SentencePiece model file of the BPE type.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(shared.value)
        for texts in batches:
            yield _coded(coder, texts, end_id)
        coder.forget()

    columns = [c for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*columns, pieces(F.col(text)).alias("_pieces")).select(*columns, "_pieces.ids", "_pieces.decoded")


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
