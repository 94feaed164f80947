import math
import zlib
from collections import Counter

import pytest

from tests.llm.helpers import documents, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)

EXAMPLES = [
    ("the cat is on the mat with the other cats", "en"),
    ("this is what they think", "en"),
    ("der hund ist nicht mit der katze im haus", "de"),
    ("собака и кошка в доме", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("no label at all", None), (None, "fr"), ("12345", "es")]
    return fit_language_model(
        spark.createDataFrame(EXAMPLES + invalid_rows, "text string, lang string")
    )


def ngrams(text: str) -> list[str]:
    padded = f" {text} "
    return [padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)]


@pytest.mark.parametrize("text", ["is", "mat", "mit", "и", "x"])
def test_posteriors_match_naive_bayes_on_unhashed_counts(model, text):
    joint_probs = {}
    for language in ("de", "en", "ru"):
        examples = [example for example, label in EXAMPLES if label == language]
        counts = Counter(gram for example in examples for gram in ngrams(example))
        total = counts.total() + 0.1 * model.hasher.buckets
        joint_probs[language] = len(examples) * math.prod(
            (counts[g] + 0.1) / total for g in ngrams(text)
        )
    best_language = max(joint_probs, key=joint_probs.get)
    joint_probs["none of them"] = model.hasher.buckets ** -len(ngrams(text))
    [(language, score)] = model.predict([text])
    assert language == best_language and score == pytest.approx(
        joint_probs[best_language] / sum(joint_probs.values()), rel=1e-3
    )


def test_batch_predictions_match_single_predictions(model):
    texts = ["is", "der " * 20_000, "", "at"]
    assert model.predict(texts) == [model.predict([text])[0] for text in texts]


def test_handles_edge_case_rows(spark, model):
    mostly_german = "the cat " * 10_000 + "der hund ist nicht im haus " * 20_000
    texts = [None, "", "12 + 34 = ?", "😀", "THE CAT!", "THE CAT!", mostly_german]
    docs = with_conflicting_columns(documents(spark, texts, [1, 2, 3, 4, 5, 5, None]))
    rows = identify_language(docs, model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["en", "en", "de"]
    assert [row.score for row in rows[:4]] == [0] * 4
    english_df = filter_by_language(docs, model, languages=["en"])
    assert english_df.columns == docs.columns and [
        row.doc_id for row in english_df.collect()
    ] == [5, 5]


def test_tie_predicts_first_language_and_passes_filter_only_if_both_are_allowed(spark):
    tied_model = fit_language_model(
        spark.createDataFrame([("ab", "y"), ("ab", "x")], ["text", "lang"])
    )
    assert tied_model.predict(["ab"]) == [("x", pytest.approx(0.5))]
    assert filter_by_language(
        documents(spark, ["ab"]), tied_model, languages=["x"]
    ).isEmpty()
    assert filter_by_language(documents(spark, ["ab"]), tied_model).count() == 1


def test_empty_model_predicts_undetermined(spark):
    assert fit_language_model(documents(spark, [])).predict(["words"]) == [("und", 0)]


def test_empty_model_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123", None]).selectExpr(
        "text", "string(NULL) AS lang"
    )
    empty_model = fit_language_model(docs)
    assert [row.text for row in filter_by_language(docs, empty_model).collect()] == [
        "words"
    ]
    assert filter_by_language(docs, empty_model, languages=["en"]).isEmpty()


def test_filter_drops_unknown_scripts_and_gibberish_but_keeps_corpus(spark, small_data):
    corpus_df = spark.read.parquet(f"{small_data}/documents.parquet")
    corpus_model = fit_language_model(corpus_df)
    # The last text is synthetic gibberish.
    outliers = [
        "今天下雨了，我们在家里看书。",
        "Сегодня идёт сильный дождь.",
        "xqzj wvkx qqzx jjwq " * 9,
    ]
    assert all(
        lang in corpus_model.languages and p < 0.01
        for lang, p in corpus_model.predict(outliers)
    )
    mixed_df = corpus_df.select("text").union(documents(spark, outliers).select("text"))
    assert filter_by_language(mixed_df, corpus_model).count() == corpus_df.count()


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, "abc"), label_column="doc_id", most_languages=2
        )


def test_language_predictions_query_held_out_accuracy(spark, small_data):
    labels = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")[
            "doc_id", "lang"
        ].collect()
    )
    rows = queries.language_predictions(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) > 0.98
