"""The corpus jobs over the small tables and the odd ones: shape, coverage of every row, and contents by plain Python."""

import base64
import hashlib
import os

import pytest
import sentencepiece

from retailstar.llm import queries
from tests.llm.test_phrases import expected as expected_collocations

PER_DOCUMENT = [
    queries.document_languages, queries.document_copies, queries.document_quality, queries.document_near_copies, queries.source_mix,
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", PER_DOCUMENT)
def test_one_row_per_document(spark, data_dir, job, folder):
    root = os.path.join(data_dir, folder)
    ids = sorted(r.doc_id for r in queries.table(spark, root, "documents").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, root).select("doc_id").collect()) == ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    first, expected = {}, []
    for page in sorted(queries.table(spark, root, "pages").collect(), key=lambda p: p.page_id):
        payload = (page.html or "").encode()
        same = first.setdefault(payload, page.page_id)
        kind = ("response", None) if same == page.page_id else ("revisit", same)
        expected.append((page.page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind, 0, f"id: {page.page_id}"))
    assert sorted(map(tuple, queries.archived_pages(spark, root).collect())) == expected


def test_every_page_has_a_verdict(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = queries.page_verdicts(spark, root).collect()
    assert len(rows) == queries.table(spark, root, "pages").count()
    assert {r.verdict for r in rows} == {"allow", "block"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_of_the_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [(r.lang, r.text) for r in queries.table(spark, root, "documents").select("lang", "text").collect()]
    assert sorted(map(tuple, queries.document_collocations(spark, root).collect())) == expected_collocations(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_pieces(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc in queries.table(spark, root, "documents").collect():
        ids = library.encode(doc.text or "", add_eos=True)
        expected.append((doc.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, queries.document_pieces(spark, root).collect())) == sorted(expected)
