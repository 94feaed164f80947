import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents, generate_text, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from txrisk.llm.word_cache import WordCache, get_tokenizer_path

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(vocabulary: ByteBpe):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(deadline=None, max_examples=25)
@given(
    st.lists(
        st.text("aeinst TH'.,01\n\t\x00\x1c\x85\xa0éß語😀́", max_size=60), max_size=30
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    encoded = vocabulary.encode(texts)
    assert encoded == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded) == [text.encode() for text in texts]


def test_merges_prefer_lowest_rank_then_leftmost_pair():
    tokenizer = ByteBpe(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded = tokenizer.encode(["abc", "aaa", "aaaaa", "xyz", "xyzz"])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [97, 256],
        [258, 97],
        [258, 258, 97],
        [259],
        [120, 121, 122, 122],
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_very_long_words(name):
    vocabulary = ByteBpe.from_file(get_tokenizer_path(name))
    rng = random.Random(1)
    texts = [
        "a" * 50_001,
        " " * 999 + "x",
        "=" * 777,
        "".join(rng.choices("ACGT", k=2_000)),
    ]
    texts += [generate_text(1, 100).replace(" ", ""), "日本語のテキスト" * 30]
    assert vocabulary.encode(texts) == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode([(10**6).to_bytes(4, "little")])
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})


@settings(deadline=None)
@given(
    st.lists(st.lists(st.lists(st.text("abc", max_size=12), max_size=6), max_size=3))
)
def test_word_cache_overflow_does_not_change_token_ids(batches):
    cache = WordCache(
        lambda words: [word.encode("utf-32-le") for word in words], capacity=4
    )
    for texts in batches:
        assert cache.encode(texts) == [
            "".join(words).encode("utf-32-le") for words in texts
        ]


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    texts = [None, "", "<|endoftext|>", "<|endoftext|>", generate_text(1, 200_000)]
    docs = with_conflicting_columns(documents(spark, texts, [1, 2, 3, 3, None]))
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == list(map(expected_ids, texts))
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert encode_texts(docs.limit(0), vocabulary).collect() == []


def test_byte_bpe_digests_query_matches_reference(spark, tiny_data, expected_ids):
    def compute_digests(text: str) -> tuple:
        payloads = expected_ids(text), text.encode()
        return len(payloads[0]) // 4, *(
            hashlib.sha256(data).hexdigest() for data in payloads
        )

    docs = spark.read.parquet(f"{tiny_data}/documents.parquet").collect()
    actual = {
        row.doc_id: row[1:]
        for row in queries.byte_bpe_digests(spark, tiny_data).collect()
    }
    assert actual == {doc.doc_id: compute_digests(doc.text) for doc in docs}
