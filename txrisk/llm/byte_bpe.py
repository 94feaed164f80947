"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

Each word starts as one row per byte. A recursive query joins those token-position rows to the merge
table and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding is
an ordered aggregation of the tokens' bytes. DuckDB runs in memory on a single thread, and no
shuffle is needed.
"""

import base64
import os
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from txrisk.llm.batches import (
    as_bytes,
    as_texts,
    apply_arrow_kernel,
    quoted_col,
    compute_offsets,
    text_or_empty,
)
from txrisk.llm.word_cache import ID_TYPE, WordCache, split_ids

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A token's id is its rank. Rank and position are packed into one integer so that min selects the
# leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, next_token, settled) AS (
    SELECT word, position, token, next_token, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN position > place THEN position - 1 ELSE position END,
           CASE WHEN position = place + 1 THEN merged ELSE token END,
           CASE WHEN position = place - 1 THEN merged ELSE next_token END,
           merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (lowest >> 32)::INTEGER AS merged, (lowest & 4294967295)::INTEGER AS place
        FROM (
            SELECT word, min(merged * 4294967296 + position) AS lowest
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM place
)
SELECT position, token FROM tokens WHERE settled
"""

# Merging one pair per step takes quadratic time on very long words. Training ranks a token after
# its parts, so the next steps would merge later occurrences of the same pair. This query merges
# them all in one step.
MERGE_REPEATED_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, settled) AS (
    SELECT word, position, token, false FROM symbols
    UNION ALL
    SELECT word, position, CASE WHEN merged = lowest THEN merged ELSE token END, lowest IS NULL
    FROM (
        SELECT word, position, token, place, merged, min(merged) OVER (PARTITION BY word) AS lowest
        FROM (
            SELECT *, lead(token) OVER in_word AS next_token, row_number() OVER in_word AS place
            FROM tokens
            WHERE NOT settled
            WINDOW in_word AS (PARTITION BY word ORDER BY position)
        ) LEFT JOIN merges USING (token, next_token)
    )
    WINDOW earlier AS (
        PARTITION BY word ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY lowest IS NULL
        OR (place - coalesce(max(if(merged = lowest, 0, place)) OVER earlier, 0)) % 2 = 1
)
SELECT position, token FROM tokens WHERE settled
"""

DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY position)), count(*)
FROM encoded JOIN vocabulary USING (token)
GROUP BY document
"""

_LONG_WORD_BYTES = 64
_WORD_CACHE_SIZE = 750_000
_NO_TOKEN = -1


class ByteBpe:
    """A BPE tokenizer over ranked byte strings. Each Python worker builds its own lookup tables."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern.pattern)

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @staticmethod
    def _database_with(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.from_arrow(table).create(name)
        return connection

    @cached_property
    def _merges(self) -> duckdb.DuckDBPyConnection:
        """Connection to the merge table: all token pairs whose concatenation is also a token."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        return self._database_with(
            "merges", pa.table(columns, ["token", "next_token", "merged"])
        )

    @cached_property
    def _vocabulary(self) -> duckdb.DuckDBPyConnection:
        tokens = pa.array(self.ranks.values(), pa.uint32())
        hex_tokens = [token.hex() for token in self.ranks]
        return self._database_with(
            "vocabulary", pa.table({"token": tokens, "digits": hex_tokens})
        )

    @cached_property
    def _neighbouring_bytes(self) -> np.ndarray:
        """Boolean matrix marking the ordered byte pairs that are adjacent in any token."""
        pairs = {pair for token in self.ranks for pair in zip(token, token[1:])}
        return np.array(
            [[(left, right) in pairs for right in range(256)] for left in range(256)]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, _WORD_CACHE_SIZE)

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> pa.Table:
        """Build one row per byte, splitting words further wherever adjacent bytes cannot merge."""
        is_start = np.r_[True, ~self._neighbouring_bytes[data[:-1], data[1:]], True]
        is_start[offsets] = True
        tokens = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)[
            data
        ]
        return pa.table(
            {
                "word": np.cumsum(is_start[:-1], dtype=np.int32),
                "position": np.arange(len(data), dtype=np.int32),
                "token": tokens,
                "next_token": np.where(is_start[1:], _NO_TOKEN, np.roll(tokens, -1)),
            }
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        word_bytes = [word.encode() for word in words]
        offsets = compute_offsets(word_bytes)
        symbols = self._symbols(np.frombuffer(b"".join(word_bytes), np.uint8), offsets)
        word_ids = symbols["word"].to_numpy()
        is_long = np.bincount(word_ids)[word_ids] > _LONG_WORD_BYTES

        tokens = np.full(len(symbols), _NO_TOKEN)
        for query, mask in (MERGE_LEFTMOST_PAIRS_SQL, ~is_long), (
            MERGE_REPEATED_PAIRS_SQL,
            is_long,
        ):
            if mask.any():
                self._merges.register("symbols", symbols.filter(mask))
                result = self._merges.execute(query).fetchnumpy()
                tokens[result["position"]] = result["token"]
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        merged_ids = split_ids(tokens[positions], positions.searchsorted(offsets))
        # A word in the vocabulary encodes as a single token, even if no merge sequence produces it.
        return [
            (
                self.ranks[word].to_bytes(ID_TYPE.itemsize, "little")
                if word in self.ranks
                else ids
            )
            for word, ids in zip(word_bytes, merged_ids)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as token ids. Matches of the split pattern are encoded independently."""
        return self._cache.encode(
            self.pattern.findall(text, concurrent=False) for text in texts
        )

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """Decode each sequence of token ids to bytes."""
        counts, remainders = np.divmod(
            np.diff(compute_offsets(encoded)), ID_TYPE.itemsize
        )
        if remainders.any():
            raise ValueError(f"token ids take {ID_TYPE.itemsize} bytes each")
        tokens = np.frombuffer(b"".join(encoded), ID_TYPE)
        columns = {
            "document": np.repeat(np.arange(len(encoded), dtype=np.int32), counts),
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        self._vocabulary.register("encoded", pa.table(columns))
        rows = self._vocabulary.execute(DECODE_TOKENS_SQL).fetchall()
        if sum(count for _, _, count in rows) != len(tokens):
            raise ValueError("some token ids are not in the vocabulary")
        decoded = {document: data for document, data, _ in rows}
        return [decoded.get(document, b"") for document in range(len(encoded))]


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text. Special tokens are treated as plain text.

    Rows are encoded independently, and null or empty text produces no ids.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list[bytes]:
        return broadcast_tokenizer.value.encode(as_texts(texts))

    return docs.withColumn(
        "token_ids",
        apply_arrow_kernel(docs, encode, "binary", text_or_empty(text_column)),
    )


def decode_ids(
    docs: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` by decoding token ids to bytes. Null or empty input produces empty bytes.

    The result is binary because a truncated token sequence may end mid-character. An
    out-of-vocabulary id fails the job.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> list[bytes]:
        return broadcast_tokenizer.value.decode(as_bytes(ids))

    decoded = apply_arrow_kernel(
        docs, decode, "binary", quoted_col(ids_column), slice_bytes=512 * 1024
    )
    return docs.withColumn("decoded", decoded)
