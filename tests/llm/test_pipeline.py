import os

import corpus_pipeline
from retailstar.llm import queries


def test_each_stage_keeps_documents_and_drops_what_it_should(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = first = queries.table(spark, root, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == first.columns, name
        docs = corpus_pipeline.stored(kept, "test")
        counts.append(docs.count())
        assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == len(counts)
    assert counts[-1] > counts[0] / 2
    mix = corpus_pipeline.run(spark, root)
    assert 0 < mix.count() <= counts[-1]


def test_the_pipeline_takes_odd_and_empty_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert corpus_pipeline.run(spark, root).count() > 0
    docs = queries.table(spark, root, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0, name
