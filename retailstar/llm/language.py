"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a zstandard dictionary holds raw excerpts of labelled texts; a text is encoded,
whole, with every dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import excerpt, sample_per_value

UNKNOWN = "und"
# Texts are encoded in blocks, so that each part of a long text is measured against the dictionaries.
BLOCK = 4096
# A margin of this many bytes makes the best language e times as likely as the other.
SCALE = 4.0
_LETTER = re.compile(r"[^\W\d_]")


class Languages:
    """One compressor per language; pickles as the dictionaries alone."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(dictionaries)
        self.names = sorted(self.dictionaries)
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "names": self.names, "_compressors": []}

    def _encoders(self) -> list[zstandard.ZstdCompressor]:
        if not self._compressors:
            params = zstandard.ZstdCompressionParameters.from_level(
                6, min_match=3, window_log=16, hash_log=13, chain_log=13,
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            for name in self.names:
                known = zstandard.ZstdCompressionDict(
                    self.dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT
                )
                known.precompute_compress(compression_params=params)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=params))
        return self._compressors

    def identify(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        """The likeliest language, its share of likelihood, and whether its margin is wide enough."""
        if not self.names or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in self._encoders()], float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        wide = not len(others) or others.min() - sizes[best] > min_margin * sizes[best]
        return self.names[best], float(1 / np.exp((sizes[best] - sizes) / SCALE).sum()), bool(wide)


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    texts: int = 200, dictionary_bytes: int = 32 << 10,
) -> Languages:
    """Dictionaries from about ``texts`` texts per language, an excerpt of each.

    An excerpt may come from anywhere in its text. Rows without a text or
    language are left out. Only the excerpts reach the driver: at most twice ``dictionary_bytes`` characters per language.
    """
    known = labelled.where(F.length(text_col) > 0).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    rows = (
        sample_per_value(known, "lang", "doc_id", texts)
        .select("lang", "doc_id", excerpt(F.col("text"), F.col("doc_id"), dictionary_bytes // texts).alias("text"))
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    dictionaries = {}
    for lang, own in rows.groupby("lang"):
        share = dictionary_bytes // len(own)  # so that each text has a part
        dictionaries[str(lang)] = "\n".join(own["text"].str.lower().str[:share]).encode()[:dictionary_bytes]
    return Languages(dictionaries)


def identify_languages(
    docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text", min_margin: float = 0.01
) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (0 to 1), reliable.

    ``reliable`` is false where the second-best language compresses to within
    ``min_margin`` of the best one's size: reject those where errors cost more
    than gaps. A text that is null or has no letter is ``und`` with score 0.
    """

    def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(
                [languages.identify(t, min_margin) for t in batch], columns=["lang_pred", "score", "reliable"]
            )

    found = F.pandas_udf(identified, "lang_pred string, score double, reliable boolean")
    return docs.select(F.col(id_col).alias("doc_id"), found(text_col).alias("found")).select("doc_id", "found.*")
