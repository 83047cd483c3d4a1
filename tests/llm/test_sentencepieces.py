"""Ids and decoded texts against the sentencepiece library over whole texts."""

import os
import random

import pytest
import sentencepiece

from retailstar.llm.sentencepieces import WordEncoder, encode_texts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


# Made-up texts with blanks of all kinds, control strings and characters without a piece.
ODD = [
    None, "", " ", "  ", "   ", "a", " a", "a ", "a  b   c    ", "a\nb\n\n c\t d\r\n", "▁", "a▁b", " ▁ ", "<s> </s> <unk>", "<0x0A>",
    "ﬁ² Ａ　b", "żółć 漢字かな 🙂👩‍👩‍👧 é", "\x00 \x01﻿", "the " * 5000, "x" * 20000, " " * 3000,
]


def _random_texts(n):
    draw = random.Random(7)
    return ["".join(draw.choice("  \n\taAbez.é漢▁🙂the") for _ in range(draw.randint(0, 60))) for _ in range(n)]


def test_equals_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + _random_texts(300) + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for row in encode_texts(docs, model, decoded_col="decoded").collect():
        assert row.ids == library.encode(texts[row.id] or "", add_eos=True), texts[row.id]
        assert row.decoded == library.decode(row.ids)
    plain = encode_texts(docs, model, end=False, ids_col="text").where("id = 9").first()
    assert plain.text == library.encode(texts[9])


def test_a_full_table_changes_nothing(model):
    small, large = WordEncoder(model, table_chars=50), WordEncoder(model)
    texts = _random_texts(200)
    assert all(small.encode(t).tolist() == large.encode(t).tolist() for t in texts)
    assert len(small.table) < len(large.table)


def test_no_documents(spark, model):
    none = spark.createDataFrame([], "id int, text string, encoded int, decoded int")
    got = encode_texts(none, model, decoded_col="decoded")
    assert got.columns == ["id", "text", "encoded", "decoded", "ids"] and got.count() == 0
