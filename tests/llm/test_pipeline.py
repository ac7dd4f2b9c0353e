import numpy as np

import corpus_pipeline
from tests.llm.conftest import sentence


def test_pipeline_keeps_clean_documents_once_and_handles_no_rows(spark, scratch):
    rows = [(i, sentence("en", i, 80), "en", f"s{i % 2}") for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0") for i in range(5)] + [(200, None, None, None), (201, "", "en", "s1"), (202, "12 + 3", "en", "s1")]
    schema = "doc_id long, text string, lang string, source string"
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    for name, own in (("some", rows), ("none", [])):
        spark.createDataFrame(own, schema).write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    assert {r.doc_id for r in found} <= set(range(60)) and len({r.doc_id for r in found}) > 50
    sequences = {}
    for r in found:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0, *(n for _, n in sorted(parts)[:-1])]))
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
