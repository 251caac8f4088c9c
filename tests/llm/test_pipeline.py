import os

import corpus_pipeline
from spindle.llm.jaccard_join import one_per_group


def test_one_document_of_each_group_stays(texts):
    copy = "one two three four five six seven eight"
    rows = [(3, copy), (2, copy.upper()), (5, "something else"), (5, "something else"), (6, None), (None, copy), (None, "x"), (9, copy), (9, copy)]
    out = one_per_group(texts(rows))
    assert out.columns == ["doc_id", "text", "start"]
    assert sorted((str(r.doc_id) for r in out.collect())) == ["2", "5", "6", "None", "None"]


def test_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() <= docs.count()
    assert out.where("n_tokens * 4 != octet_length(ids)").isEmpty()
