"""SentencePiece ids of whole texts, each distinct word segmented once.

Where no piece runs on past the end of a word, a word has the same ids wherever
it stands. So a text is cut before each run of blanks into marked words, the
distinct ones are segmented into a table, and the ids of a text are those of
its words, joined by position.

Texts stay in their task, and nothing is shuffled. A task adds to its table as
it goes and starts a new one at ``TABLE_CHARS``, which costs time but changes
no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import unused

# How the library writes a blank, and the most characters of words that a task keeps.
MARK = "▁"
TABLE_CHARS = 64 << 20
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class WordEncoder:
    """Encodes texts as the model does, through a table of marked words.

    The model must keep all characters and blanks, put a blank before the text
    and have no piece with a blank after another character; other models are
    refused with a ValueError.
    """

    def __init__(self, model: bytes, table_chars: int = TABLE_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that run on into the next word")
        if self.model.normalize(" ａ  b ") != f"{MARK * 2}ａ{MARK * 2}b{MARK}":
            raise ValueError("the model changes characters or blanks before it segments a text")
        self.most, self.kept = table_chars, 0
        self.table: dict[str, bytes] = {}  # ids as 32-bit numbers

    def _learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks; the model itself adds the first mark to each."""
        if self.kept > self.most:
            self.table, self.kept = {}, 0
        new = [word for word in words if word not in self.table]
        found = self.model.encode([word[1:] for word in new], num_threads=1)
        self.table.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, found))
        self.kept += sum(map(len, new))
        if MARK in words:  # to an empty text the model adds no mark
            self.table[MARK] = np.int32(self.model.piece_to_id(MARK)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without control ids."""
        words = _MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
        self._learn(set(words))
        return np.frombuffer(b"".join([self.table[word] for word in words]), np.int32)


def encode_texts(
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids", end: bool = True, decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col`` (array<int>), which replaces a column of that name.

    ``model`` is the content of a SentencePiece model file. Null texts count as
    empty. With ``end`` the model's end id closes each text. ``decoded_col``
    adds what the model decodes from the ids, to see what a text loses.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(model)
        close = [encoder.model.eos_id()] if end else []
        for texts in batches:
            ids, decoded = [], []
            for text in texts:
                ids.append(np.append(encoder.encode(text.as_py() or ""), close).astype(np.int32))
                decoded.append(encoder.model.decode(ids[-1].tolist()) if decoded_col else None)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else pa.array([], pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    result = unused(docs, "encoded")
    encoded = docs.withColumn(result, F.arrow_udf(encode, "struct<ids: array<int>, decoded: string>")(F.col(text_col)))
    new = {ids_col: F.col(f"{result}.ids")} | ({decoded_col: F.col(f"{result}.decoded")} if decoded_col else {})
    return encoded.withColumns(new).drop(result)
