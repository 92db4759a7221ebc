"""A text encoder over a vocabulary of word pieces with fixed vectors.

A word is cut into the longest pieces that the vocabulary has, from left to right;
a text's vector is the mean of its pieces' vectors, scaled to unit length.  Pieces of
related meaning have similar vectors, and so have texts about the same subject.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package

WORD = re.compile(r"[^\W_]+")
CONTINUED = "##"  # begins a piece that goes on with a word
MOST_PIECES = 200_000  # a vocabulary is sent to every task
CELLS = 4_000_000  # of the matrix of piece counts that is held at once
TEXTS = 500  # whose words are held at once


class PieceEncoder:
    """Turns an array of texts into an array of unit vectors."""

    def __init__(self, pieces: list[str], vectors: np.ndarray):
        self.numbers = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=0)
        self.vectors = vectors

    def fingerprint(self) -> str:
        """Tells encoders apart that give different vectors."""
        return hashlib.sha256("\n".join(self.numbers).encode() + self.vectors.tobytes()).hexdigest()

    def pieces_of(self, word: str) -> list[int]:
        """Numbers of the word's pieces; a character that begins none is left out."""
        found, at = [], 0
        while at < len(word):
            before = CONTINUED if at else ""
            ends = range(min(len(word), at + self.longest), at, -1)
            end, piece = next(((e, n) for e in ends if (n := self.numbers.get(before + word[at:e])) is not None), (at + 1, None))
            if piece is not None:
                found.append(piece)
            at = end
        return found

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Null texts have no vector, texts without a known piece one of zeros."""
        return pa.concat_arrays([self._encoded(texts.slice(first, TEXTS)) for first in range(0, max(1, len(texts)), TEXTS)])

    def _encoded(self, texts: pa.Array) -> pa.Array:
        words = [WORD.findall(plain(text.as_py() or "")) for text in texts]
        row = np.repeat(np.arange(len(words)), list(map(len, words)))
        coded = pa.array([w for found in words for w in found], pa.string()).dictionary_encode()
        pieces = [self.pieces_of(word) for word in coded.dictionary.to_pylist()]  # once for each different word
        sizes = np.array(list(map(len, pieces)), np.int64)
        flat, starts, word = np.array([p for found in pieces for p in found], np.int64), np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        times = sizes[word]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        piece, row = flat[np.repeat(starts[word], times) + within], np.repeat(row, times)

        n, dim = self.vectors.shape
        step, result = max(1, CELLS // max(n, 1)), np.zeros((len(words), dim))
        for first in range(0, len(words), step):
            last = min(first + step, len(words))
            a, b = np.searchsorted(row, [first, last])
            result[first:last] = np.bincount((row[a:b] - first) * n + piece[a:b], minlength=(last - first) * n).reshape(-1, n) @ self.vectors
        length = np.linalg.norm(result, axis=1, keepdims=True)
        result = np.divide(result, length, out=np.zeros_like(result), where=length > 0).astype(np.float32)
        absent = texts.is_null().to_numpy(zero_copy_only=False)
        lists = np.cumsum([0, *np.where(absent, 0, dim)])
        return pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(result[~absent].ravel()), mask=texts.is_null())


def plain(text: str) -> str:
    """Lower case without accents."""
    text = text.lower()
    return text if text.isascii() else "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def piece_encoder(vocabulary: DataFrame) -> PieceEncoder:
    """The encoder of a table (piece, vector); rows without a piece or vector are left out, of repeated pieces one counts."""
    rows = vocabulary.where("piece is not null and vector is not null").groupBy("piece").agg(F.min("vector").alias("vector"))
    rows = rows.orderBy("piece").limit(MOST_PIECES + 1).collect()
    if len(rows) > MOST_PIECES:
        raise ValueError(f"a vocabulary may hold {MOST_PIECES} pieces at most")
    return PieceEncoder([r.piece for r in rows], np.array([r.vector for r in rows], np.float64).reshape(len(rows), -1))


def embed(df: DataFrame, text: Column, encoder: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``embedding`` (array<float>), the vector that ``encoder`` gives for ``text``."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(encoder)
    return df.withColumn("embedding", F.arrow_udf(lambda texts: shared.value(texts), "array<float>")(text))
