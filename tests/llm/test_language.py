"""Language identification: held-out accuracy and texts without a language."""

from collections import Counter

import corpus_pipeline
from conftest import data_dir

from cinerank.llm import language, queries


def test_held_out_accuracy(spark):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, data_dir("sf0.01")).collect()]
    assert sorted(r.doc_id for r in rows) == sorted(labels)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = [(1, "the cat sat on the mat with the hat", "en"), (2, "der Hund und die Katze und der Baum", "de"), (3, None, "fr"), (4, "le chat", None)]
    profiles = language.learn(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert {r.lang for r in profiles.collect()} == {"en", "de"}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 3.4 ²³ _"), (4, "The THE"), (4, "und der " * 20_000), (None, "the")], "key long, text string")
    found = language.identify(odd, profiles).select("row.key", "lang_pred").collect()
    assert sorted((r.key or 0, r.lang_pred) for r in found) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en")]
    kept = language.keep_identified(odd, profiles)
    assert kept.columns == odd.columns and kept.count() == 3
    none = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(odd, none).where("lang_pred != 'und' OR score != 0").collect() == []


def test_unlabelled_corpus_stays(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "été", None), (3, "12 _", None), (4, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_ngrams_stay_within_words_across_pieces(monkeypatch):
    text = "Ab, c1d  été\n"
    expected = Counter()
    for word in (" ab ", " c ", " d ", " été "):
        expected.update(word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1))
    del expected[" "]
    packed = {sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram))): n for gram, n in expected.items()}
    for size in (1 << 20, 4, 1):
        monkeypatch.setattr(language, "AT_ONCE", size)
        grams, counts = language._counts(text)
        assert dict(zip(grams.tolist(), counts.tolist())) == packed
    assert not len(language._counts(" 12 ")[0])
