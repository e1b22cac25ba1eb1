"""The corpus pipeline from raw documents to token ids."""

import random

import corpus_pipeline
import pytest


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Texts invented for the test: five of twenty lines, each with three copies in which one word differs."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    docs = []
    for n in range(5):
        lines = [[word() for _ in range(12)] for _ in range(20)]
        for copy in range(4):
            own = [list(line) for line in lines]
            if copy:
                own[copy * 3][copy] = word()
            docs.append((n * 10 + copy, "\n".join(map(" ".join, own)), "en", f"src{n % 2}", 0))
    docs += [(90, None, None, None, 0), (91, "12 34", "en", "src1", 5), (92, docs[0][1], "en", "src0", 0), (93, "A short text of its own.", None, None, 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_one_document_of_each_group_is_left(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        found = stage(spark, docs, corpus)
        assert found.columns == docs.columns
        found.write.parquet(f"{corpus}/{number}")
        docs = spark.read.parquet(f"{corpus}/{number}")
        left.append(sorted(r.doc_id for r in docs.collect()))
    near = [n * 10 + copy for n in range(5) for copy in range(4)]
    assert left == [[*near, 92, 93], [0, 10, 20, 30, 40, 93], [0, 10, 20, 30, 40, 93]]


def test_whole_run(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in found} <= {0, 10, 20, 30, 40, 93}
    assert len({r.doc_id for r in found}) >= 5 and all(len(r.ids) > 4 for r in found)
