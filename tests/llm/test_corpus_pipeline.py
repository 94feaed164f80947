import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.helpers import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from txrisk.llm.word_cache import get_tokenizer_path

LONG_TEXT = generate_text(1, 20_000)
ROWS = [
    (1, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (2, LONG_TEXT + " more", "en", None, None),
    (3, generate_text(2, 50), None, "a", 0),
    (3, generate_text(2, 50), None, "a", 0),
    (4, generate_text(2, 50).upper(), "en", "a", 0),
    # Fake credential, for testing only.
    (
        5,
        "das passwort steht hier: token = abcdefghijklmnop und bleibt geheim",
        "de",
        "b",
        0,
    ),
    (6, None, None, None, None),
    (7, "", "en", "a", 0),
    (8, "12345 !!!", "en", "a", 9),
    (None, generate_text(3, 40), "en", "a", 0),
]


def test_pipeline_applies_all_stages_to_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENT_SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    token_ids = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, "<u4").tolist()
        )

    redacted = "das passwort steht hier: [REDACTED] und bleibt geheim"
    expected_texts = {
        1: LONG_TEXT,
        3: generate_text(2, 50),
        5: redacted,
        None: generate_text(3, 40),
    }
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_redaction_recomputes_n_chars(spark):
    docs = spark.createDataFrame(ROWS[5:8], DOCUMENT_SCHEMA)
    rows = corpus_pipeline.remove_secrets(spark, docs, "").collect()
    assert [row.n_chars for row in rows] == [len(rows[0].text), None, 0]


def test_empty_input_stays_empty_and_cleaning_stages_preserve_schema(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    results = [stage(spark, empty_df, "") for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 4
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
