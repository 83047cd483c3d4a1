"""Finding benchmark items in training documents.

The items are indexed by word with BM25 scores, in blocks of similar length.
Every document is cut into overlapping passages, each long enough to hold any
item whole, and every passage is a query. As in block-max WAND, only what can
reach the threshold is scored:

1. a word's best score in a block bounds its score for each item there. A
   passage goes on to a block only if those bounds, over its rare words, plus
   the most that common words can add, reach the threshold;
2. the block's items get their full BM25 score, and those from the threshold
   on are hits;
3. a hit is a leak if the passage has the item's question and its answer.

The bounds of many passages are summed at once with numpy, but never of more
than ``PASSAGES``, so that a very long text needs little memory. Scores are shares of what the item's own text would score, so one threshold fits all.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items per index. More are searched index by index, each small enough to broadcast.
INDEX_ITEMS = 4096
BLOCK_ITEMS = 2
PASSAGES = 256
# Characters of a text that are cut into words at a time.
CHARS = 1 << 18
# BM25's usual parameters.
K1, B = 1.2, 0.75
# Common words of an item may make up this share of its score without being looked up.
COMMON_SHARE = 0.25
SHINGLE = 5
_WORD = re.compile(r"\w+")
_GAP = re.compile(r"\W")


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    return _WORD.findall(text.lower()) if text else []


def _words_in_turn(text: str | None) -> Iterator[str]:
    """The same words one after another, without a list of them all."""
    text = text.lower() if text else ""

    def parts() -> Iterator[list[str]]:
        start = 0
        while start < len(text):
            gap = _GAP.search(text, start + CHARS)
            end = gap.start() if gap else len(text)
            yield _WORD.findall(text, start, end)
            start = end

    return chain.from_iterable(parts())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words before an item's last sentence or line, and those of it; all are question if there is one only."""
    parts = [p for p in (words_of(x) for x in re.split(r"(?<=[.!?])\s+|\n", text)) if p]
    if len(parts) < 2:
        return (parts or [[]])[0], []
    return [w for p in parts[:-1] for w in p], parts[-1]


def shingles(words: Sequence[str]) -> set[tuple[str, ...]]:
    """All runs of ``SHINGLE`` words; a shorter text is one run."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class ItemIndex:
    """BM25 index of up to ``INDEX_ITEMS`` texts with block maxima."""

    def __init__(self, items: Sequence[tuple[int, str]], threshold: float = 0.5):
        known = sorted(((i, words_of(t), t) for i, t in items if words_of(t)), key=lambda x: (len(x[1]), str(x[0]), x[2]))
        self.ids = [i for i, _, _ in known]
        self.threshold = threshold
        self.parts = [tuple(map(shingles, question_and_answer(t))) for _, _, t in known]
        self.longest = len(known[-1][1]) if known else 1
        self.terms: dict[str, int] = {}
        in_items = Counter(w for _, words, _ in known for w in set(words))
        mean = sum(len(words) for _, words, _ in known) / max(1, len(known))
        scores: list[dict[int, float]] = []
        rare: dict[tuple[int, int], float] = {}
        for item, (_, words, _) in enumerate(known):
            own = {}
            for word, n in Counter(words).items():
                idf = math.log(1 + (len(known) - in_items[word] + 0.5) / (in_items[word] + 0.5))
                term = self.terms.setdefault(word, len(self.terms))
                own[term] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            total = sum(own.values())
            own = {t: s / total for t, s in own.items()}
            scores.append(own)
            common = 0.0
            for term, score in sorted(own.items(), key=lambda x: (x[1], x[0])):
                common += score
                if common > COMMON_SHARE:
                    place = term, item // BLOCK_ITEMS
                    rare[place] = max(rare.get(place, 0.0), score)
        self.scores = scores
        # Blocks and bounds of each term's rare uses, end to end: term t has those from starts[t] to starts[t + 1].
        places = sorted(rare)
        self.blocks = np.array([b for _, b in places], np.int64)
        self.bounds = np.array([rare[p] for p in places])
        self.starts = np.searchsorted(np.array([t for t, _ in places], np.int64), np.arange(len(self.terms) + 2))
        self.uses = np.diff(self.starts)

    def _passages(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, block) pairs whose bounds reach the threshold, of the first ``PASSAGES`` passages.

        Passage p starts at word p * longest.
        """
        at = np.flatnonzero(self.uses[terms])
        if not len(at):
            return
        counts = self.uses[terms[at]]
        use = np.arange(counts.sum()) + np.repeat(self.starts[terms[at]] - np.cumsum(counts) + counts, counts)
        # Sums over pieces of ``longest`` words; a passage is two neighbouring pieces.
        pieces, blocks = -(-len(terms) // self.longest), -(-len(self.ids) // BLOCK_ITEMS)
        place = np.repeat(at // self.longest, counts) * blocks + self.blocks[use]
        sums = np.bincount(place, self.bounds[use], (pieces + 1) * blocks).reshape(-1, blocks)
        for passage, block in np.argwhere((sums[:-1] + sums[1:])[:PASSAGES] >= self.threshold - COMMON_SHARE - 1e-9):
            yield int(passage), int(block)

    def search(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Hits by item: score, and the shares of question and answer found where they are best."""
        unknown = len(self.terms)
        known = self.terms.get
        found: dict[int, tuple[float, float, float]] = {}
        rest, step = _words_in_turn(text), PASSAGES * self.longest
        words = list(islice(rest, step + self.longest))
        while words:
            terms = np.array([known(w, unknown) for w in words], np.int64)
            for passage, block in self._passages(terms):
                span = slice(passage * self.longest, (passage + 2) * self.longest)
                self._score(block, words[span], set(terms[span].tolist()), found)
            # The last passage reaches into the piece of words that the next one starts with.
            words = words[step:] + list(islice(rest, step))
        return found

    def _score(self, block: int, words: list[str], present: set[int], found: dict[int, tuple[float, float, float]]) -> None:
        """Add the hits of a passage among a block's items to ``found``."""
        for item in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
            score = sum(s for t, s in self.scores[item].items() if t in present)
            if score >= self.threshold:
                here = shingles(words)
                question, answer = (self._overlap(part, here, words) for part in self.parts[item])
                if item not in found or min(question, answer) > min(found[item][1:]):
                    found[item] = score, question, answer

    @staticmethod
    def _overlap(part: set, here: set, words: list[str]) -> float:
        """Share of the part's shingles in the passage; one shorter than a shingle must stand there as it is."""
        if not part:
            return 1.0
        short = next(iter(part))
        if len(short) < SHINGLE:
            size = len(short)
            return float(any(tuple(words[i:i + size]) == short for i in range(len(words) - size + 1)))
        return len(part & here) / len(part)


def _indexes(items: DataFrame, id_col: str, text_col: str, threshold: float) -> Iterator[ItemIndex]:
    """The items in indexes of about ``INDEX_ITEMS`` or fewer, one at a time."""
    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    parts = 1 + 2 * rows.count() // INDEX_ITEMS
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield ItemIndex([tuple(r) for r in own.toLocalIterator()], threshold)


def _leaks_in(text: Column, index: ItemIndex, item_type: str, overlap: float) -> Column:
    """Array of the index's items that a text leaks."""

    def leaked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([
                [
                    {"item_id": index.ids[i], "score": score, "question": question, "answer": answer}
                    for i, (score, question, answer) in sorted(index.search(text).items())
                    if min(question, answer) >= overlap
                ]
                for text in batch
            ], dtype=object)

    kind = f"array<struct<item_id: {item_type}, score: double, question: double, answer: double>>"
    return F.pandas_udf(leaked, kind)(text)


def _leaks(docs: DataFrame, items: DataFrame, text_col: str, item_col: str, item_text_col: str, threshold: float, overlap: float) -> Column:
    kind = items.schema[item_col].dataType.simpleString()
    return F.concat(*[
        _leaks_in(docs[text_col], index, kind, overlap) for index in _indexes(items, item_col, item_text_col, threshold)
    ])


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score, question, answer.

    ``score`` is the passage's BM25 score as a share of the item's own; from
    ``threshold`` on, the item is checked. It is a leak if the passage has at
    least ``overlap`` of the five-word runs of its question (all but the last
    sentence) and of its answer (the last one). Case and punctuation do not
    count. Documents and items without words leak nothing; an item repeated
    under several ids is found under each.
    """
    leaks = _leaks(docs, items, text_col, item_col, item_text_col, threshold, overlap)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    return docs.where(F.size(_leaks(docs, items, text_col, "item_id", "text", threshold, overlap)) == 0)
