"""Pack documents into training sequences, grouping related documents together.

1. A single scan computes corpus-wide BM25 statistics and a sort key for each document: two
   MinHashes of its words, followed by a row hash as salt. This co-locates documents with similar
   vocabulary, which keeps indexes small, while still spreading out large groups of duplicates.
2. The key space is range-partitioned by text size, and the texts are shuffled once, tokenized, and
   indexed in shards.
3. Each window starts with a seed document and is filled with the seed's unused neighbours from the
   whole corpus, ranked by BM25 score. The document that overflows is split and seeds the next window.

Many windows are open at once. Their seeds are queried against every shard, and the windows draw
from the merged results round-robin. A seed is queried again once its results are exhausted. As the
corpus runs out, the number of open windows is reduced by returning the remainders of split
documents to the unused pool. Only the windows still open at the end, about one per shard, are
partially filled.

The output is deterministic and independent of input order and partitioning.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.llm.batches import (
    as_bytes,
    apply_arrow_kernel,
    map_batches,
    quoted_col,
    compute_offsets,
    runs,
    text_or_empty,
)
from txrisk.llm.bm25 import FREQUENCY_BUCKETS, CorpusStatistics, ShardIndex, Words
from txrisk.llm.neighbours import ROW_BITS, DocumentSet, best_unused, stored_index
from txrisk.llm.text_tokenizer import TextTokenizer
from txrisk.llm.word_cache import ID_TYPE
from txrisk.operators.layout import get_shuffle_partitions
from txrisk.session import changed_setting
from txrisk.storage.scratch import materialize, scratch_scope

_STORE_SCHEMA = (
    "number long, doc_tokens long, token_ids binary, shard long, index binary"
)
_PLACEMENT_COLUMNS = ["number", "start", "length", "sequence_id", "offset"]
_CORPUS_STATS_SCHEMA = "key long, size long, words long, block long, frequencies binary"
_FREQUENCY_BLOCKS = 256
_CORPUS_STATS_SLICE_BYTES = 512 * 1024
# Per-document overhead added to the text size. This also caps the number of documents per shard.
_ROW_BYTES = 128
# Together these limit the sampled keys collected to the driver to about 16 MiB.
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 32
# These limit memory per search, not coverage: any excess carries over to the next search.
_MAX_OPEN_WINDOWS = 2_048
_SEED_TOKENS_PER_BATCH = 16_000_000
_NEIGHBOURS_PER_BATCH = 256
_PLACEMENTS_PER_BATCH = 500_000
# Limit open windows so that the unused tokens could fill each one this many times.
_FILLS_IN_RESERVE = 3
# A task holds several off-heap copies of each Arrow batch, so lower Spark's 64 MB default.
_SMALL_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def _sort_keys(words: Words, salts: pa.Array) -> np.ndarray:
    """Build sort keys from two MinHashes (24 and 16 bits) followed by 23 bits of the row hash."""
    first_hash = words.min_hash(1) >> 40
    second_hash = words.min_hash(0x9E3779B97F4A7C15) >> 48
    return ((first_hash << 16 | second_hash) << 23).view(
        np.int64
    ) | salts.to_numpy() & ((1 << 23) - 1)


def _compute_corpus_stats(corpus_df: DataFrame) -> DataFrame:
    """Return each document's sort key and sizes, plus per-task document frequencies in blocks."""
    schema = to_arrow_schema(StructType.fromDDL(_CORPUS_STATS_SCHEMA))

    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            texts = as_bytes(batch["text"])
            sizes = np.diff(compute_offsets(texts)) + _ROW_BYTES
            for start, end in runs(np.cumsum(sizes) // _CORPUS_STATS_SLICE_BYTES):
                words = Words(texts[start:end])
                np.add.at(frequencies, words.postings()[0] & (FREQUENCY_BUCKETS - 1), 1)
                keys = _sort_keys(words, batch["salt"][start:end])
                yield build_batch(
                    len(keys), key=keys, size=sizes[start:end], words=words.lengths
                )
        if frequencies.any():
            blocks = [
                block.tobytes() for block in np.split(frequencies, _FREQUENCY_BLOCKS)
            ]
            yield build_batch(
                len(blocks), block=np.arange(len(blocks)), frequencies=blocks
            )

    return map_batches(
        corpus_df.select("text", "salt"), compute_partition_stats, _CORPUS_STATS_SCHEMA
    )


def _sum_document_frequencies(stats_df: DataFrame) -> np.ndarray:
    """Sum the per-task frequency blocks. Tasks keep one running sum per block to bound memory."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for block, counts in zip(
                batch["block"].to_pylist(), as_bytes(batch["frequencies"])
            ):
                sums[block] += np.frombuffer(counts, np.int64)
        for block, counts in sums.items():
            yield pa.record_batch({"block": [block], "frequencies": [counts.tobytes()]})

    partial_counts_df = (
        stats_df.select("block", "frequencies").dropna().repartition("block")
    )
    blocks = np.zeros(
        (_FREQUENCY_BLOCKS, FREQUENCY_BUCKETS // _FREQUENCY_BLOCKS), np.int64
    )
    for block, counts in map_batches(
        partial_counts_df, sum_blocks, partial_counts_df.schema
    ).collect():
        blocks[block] = np.frombuffer(counts, np.int64)
    return blocks.ravel()


def _compute_range_boundaries(
    stats_df: DataFrame, total_bytes: int, shard_bytes: int
) -> np.ndarray:
    """Estimate boundary keys for equal-sized ranges from a deterministic, size-weighted sample."""
    num_ranges = min(math.ceil(total_bytes / shard_bytes), _MAX_RANGES)
    if num_ranges < 2:
        return np.zeros(0, np.int64)
    bytes_per_sample = max(total_bytes // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = stats_df.where(f"pmod(xxhash64(key), {bytes_per_sample}L) < size")
    keys = np.sort(sample_df.select("key").distinct().toArrow()["key"].to_numpy())
    return (
        np.unique(keys[np.arange(1, num_ranges) * len(keys) // num_ranges])
        if len(keys)
        else keys
    )


def _range_partition_and_sort(
    corpus_df: DataFrame, boundaries: np.ndarray
) -> DataFrame:
    """Return ``range``, ``id`` and ``text``, with each range sorted within a single partition."""

    def assign_ranges(texts: pa.Array, salts: pa.Array) -> pa.Array:
        keys = _sort_keys(Words(as_bytes(texts)), salts)
        range_ids = boundaries.searchsorted(keys, side="right").astype(np.int32)
        return pa.StructArray.from_arrays([range_ids, keys], ["range", "key"])

    inputs = F.col("text"), F.col("salt")
    assignment = apply_arrow_kernel(
        corpus_df,
        assign_ranges,
        "struct<range: int, key: bigint>",
        *inputs,
        slice_bytes=_CORPUS_STATS_SLICE_BYTES,
    )
    return (
        corpus_df.select(
            "id",
            "text",
            assignment["range"].alias("range"),
            assignment["key"].alias("key"),
        )
        .repartitionById(
            min(len(boundaries) + 1, get_shuffle_partitions(corpus_df)), "range"
        )
        .sortWithinPartitions("key", "id", "text")
        .select("range", "id", "text")
    )


def _split_into_shards(
    rows: Iterable[tuple], max_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Split a range's rows into ``(ids, texts)`` shards, each small enough for one index."""
    ids, texts, size = [], [], 0
    for _, doc_id, text in rows:
        ids.append(doc_id)
        texts.append(text)
        size += len(text) + _ROW_BYTES
        if size >= max_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def retrieval_order(
    index: ShardIndex, lengths: list[int], window_size: int, packed_tokens: int
) -> list[int]:
    """Return the packing order of an index's documents, starting after ``packed_tokens`` tokens.

    Ties, such as between documents that share no words with the seed, are broken by index order.
    """
    order: list[int] = []
    used = np.zeros(len(lengths), bool)
    scores = np.zeros(len(lengths))
    scored_window = None
    for _ in lengths:
        if order and scored_window != packed_tokens // window_size:
            scores = np.where(used, -1, index.scores(order[-1]))
            scored_window = packed_tokens // window_size
        best = int(scores.argmax())
        used[best], scores[best] = True, -1
        order.append(best)
        packed_tokens += lengths[best]
    return order


def _split_across_windows(
    packed_tokens: int, num_tokens: int, window_size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, length, sequence_id, offset)`` for each chunk of a document.

    The document is placed after ``packed_tokens`` tokens and split at window boundaries.
    """
    start = 0
    while start < num_tokens:
        sequence_id, offset = divmod(packed_tokens + start, window_size)
        length = min(num_tokens - start, window_size - offset)
        yield start, length, sequence_id, offset
        start += length


def _tokenize_and_index(
    sorted_df: DataFrame, tokenizer: TextTokenizer, eos_id: int, shard_bytes: int
) -> DataFrame:
    """Return one row per document with its number and token ids, and one per shard with its index."""
    broadcast_tokenizer = sorted_df.sparkSession.sparkContext.broadcast(tokenizer)
    id_field = StructField("id", sorted_df.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_STORE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = eos_id.to_bytes(ID_TYPE.itemsize, "little")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), as_bytes(batch[2])
            )
        )
        for range_id, range_rows in groupby(input_rows, itemgetter(0)):
            for part, (ids, texts) in enumerate(
                _split_into_shards(range_rows, 2 * shard_bytes)
            ):
                shard_id = part * _MAX_RANGES + range_id
                token_ids = [
                    encoded + eos_bytes
                    for encoded in broadcast_tokenizer.value.encode(texts)
                ]
                lengths = [len(encoded) // ID_TYPE.itemsize for encoded in token_ids]
                doc_numbers = (shard_id << ROW_BITS | row for row in range(len(ids)))
                rows = [
                    (*fields, None, None)
                    for fields in zip(ids, doc_numbers, lengths, token_ids)
                ]
                rows.append(
                    (None, None, None, None, shard_id, stored_index(texts, lengths))
                )
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return map_batches(sorted_df, index_partition, schema)


def _pack_single_shard(
    sorted_df: DataFrame, store_df: DataFrame, statistics: Broadcast, window_size: int
) -> DataFrame:
    """Compute placements for a corpus small enough to index and pack sequentially in one task."""
    token_counts = store_df.select("number", "doc_tokens").dropna().collect()
    lengths = [num_tokens for _, num_tokens in sorted(token_counts)]

    def compute_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if texts := [text for batch in batches for text in as_bytes(batch["text"])]:
            placements, packed_tokens = [], 0
            for doc in retrieval_order(
                ShardIndex(texts, statistics.value), lengths, window_size, 0
            ):
                placements += [
                    (doc, *chunk)
                    for chunk in _split_across_windows(
                        packed_tokens, lengths[doc], window_size
                    )
                ]
                packed_tokens += lengths[doc]
            yield pa.record_batch(list(zip(*placements)), names=_PLACEMENT_COLUMNS)

    return map_batches(
        sorted_df,
        compute_placements,
        ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS),
    )


@dataclass
class _Window:
    """An open window. Its seed's tokens from ``start`` onward are pending until ``sequence`` is set."""

    seed: int
    start: int
    tokens: int
    sequence: int | None = None
    filled: int = 0


class _Packer:
    """Assigns documents to windows, tracking the open windows and a bitmap of used documents."""

    def __init__(self, store_df: DataFrame, statistics: Broadcast, window_size: int):
        num_tasks = store_df.sparkSession.sparkContext.defaultParallelism
        self.shards = (
            store_df.select("shard", "index")
            .where("shard IS NOT NULL")
            .coalesce(num_tasks)
        )
        self.statistics = statistics
        self.window = window_size
        self.used = DocumentSet()
        self.starts = {}
        self.sequences = 0
        self.shard_count, self.unused_tokens = store_df.selectExpr(
            "count(shard)", "sum(doc_tokens)"
        ).first()
        docs_df = store_df.select("number", "doc_tokens").dropna()
        seeds = (
            docs_df.orderBy(F.xxhash64("number"), "number")
            .limit(self._most_open())
            .collect()
        )
        self.windows = [
            _Window(seed, self._claim(seed, num_tokens), num_tokens)
            for seed, num_tokens in seeds
        ]

    def _most_open(self) -> int:
        fillable_windows = self.unused_tokens // (_FILLS_IN_RESERVE * self.window)
        return min(max(fillable_windows, self.shard_count), _MAX_OPEN_WINDOWS)

    def _claim(self, doc: int, num_tokens: int) -> int:
        """Mark a document as used and return the offset of its first unpacked token."""
        start = self.starts.pop(doc, 0)
        self.used.add(doc)
        self.unused_tokens -= num_tokens - start
        return start

    def _release(self, window: _Window) -> None:
        if window.start < window.tokens:
            self.starts[window.seed] = window.start
            self.used.discard(window.seed)
            self.unused_tokens += window.tokens - window.start

    def _begin(self, window: _Window) -> Iterator[tuple]:
        """Yield placements for the seed's remaining tokens. A long seed fills whole sequences first."""
        remaining = window.tokens - window.start
        first_sequence_id = self.sequences
        for start, length, sequence_id, offset in _split_across_windows(
            0, remaining, self.window
        ):
            yield window.seed, window.start + start, length, first_sequence_id + sequence_id, offset
        window.sequence, window.filled = (
            first_sequence_id + remaining // self.window,
            remaining % self.window,
        )
        self.sequences = window.sequence + 1

    def _fill(
        self, search_results: Iterable[tuple[_Window, Iterator]]
    ) -> Iterator[tuple]:
        """Assign neighbours to windows round-robin. Requeue each window, or its successor if full."""
        queue = deque(search_results)
        while queue:
            window, neighbours = queue.popleft()
            if not (
                best := next(
                    (hit for hit in neighbours if hit[0] not in self.used), None
                )
            ):
                self.windows.append(window)
                continue
            doc, num_tokens = best
            start = self._claim(doc, num_tokens)
            length = min(num_tokens - start, self.window - window.filled)
            yield doc, start, length, window.sequence, window.filled
            window.filled += length
            if window.filled < self.window:
                queue.append((window, neighbours))
            else:
                self.windows.append(_Window(doc, start + length, num_tokens))

    def places(self) -> Iterator[tuple]:
        """Yield a ``(number, start, length, sequence_id, offset)`` placement for every chunk."""
        while True:
            num_excess, active_windows = len(self.windows) - self._most_open(), []
            for window in self.windows:
                if window.sequence is None and num_excess > 0:
                    self._release(window)
                    num_excess -= 1
                    continue
                if window.sequence is None:
                    yield from self._begin(window)
                active_windows.append(window)
            if not self.unused_tokens:
                return
            cumulative_tokens = np.cumsum([window.tokens for window in active_windows])
            batch = active_windows[
                : cumulative_tokens.searchsorted(_SEED_TOKENS_PER_BATCH) + 1
            ]
            self.windows, seeds = active_windows[len(batch) :], [
                window.seed for window in batch
            ]
            neighbours = best_unused(
                self.shards, self.statistics, seeds, self.used, _NEIGHBOURS_PER_BATCH
            )
            yield from self._fill(zip(batch, neighbours, strict=True))


def pack_documents(
    docs_df: DataFrame,
    tokenizer: TextTokenizer,
    eos_id: int,
    window_size: int = 2_048,
    shard_bytes: int = 4 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into sequences.

    Returns one row per chunk, with the document id, the chunk's ``start`` in the document, its
    ``length`` and ``token_ids``, the document's total ``doc_tokens``, a ``sequence_id`` and the
    chunk's ``offset`` in that sequence. Every token belongs to exactly one chunk, and a sequence
    holds up to ``window_size`` contiguous tokens.

    Each index covers about ``shard_bytes`` of text, and at most twice that plus one document. Every
    seed searches all indexes, so runtime is quadratic in corpus size.

    A null or empty text produces only ``eos_id``, and a long text spans as many sequences as needed.
    All rows are packed, including duplicates and rows with null ids. Other columns are ignored.
    """
    if window_size < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs_df.sparkSession
    corpus_df = docs_df.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    corpus_df = corpus_df.withColumn("salt", F.xxhash64("id", "text"))
    with scratch_scope(spark), changed_setting(spark, *_SMALL_ARROW_BATCH_CONF):
        stats_df = materialize(_compute_corpus_stats(corpus_df))
        [(num_docs, num_words, total_bytes)] = stats_df.selectExpr(
            "count(key)", "coalesce(sum(words), 0)", "coalesce(sum(size), 0)"
        ).collect()
        statistics = CorpusStatistics.from_counts(
            _sum_document_frequencies(stats_df), num_docs, num_words
        )
        boundaries = _compute_range_boundaries(stats_df, total_bytes, shard_bytes)

    broadcast_stats = spark.sparkContext.broadcast(statistics)
    sorted_df = _range_partition_and_sort(corpus_df, boundaries)
    with changed_setting(spark, *_SMALL_ARROW_BATCH_CONF):
        store_df = materialize(
            _tokenize_and_index(sorted_df, tokenizer, eos_id, shard_bytes)
        )
        if total_bytes <= shard_bytes:
            batch_dfs = [
                _pack_single_shard(sorted_df, store_df, broadcast_stats, window_size)
            ]
        else:
            batch_dfs, placements = (
                [],
                _Packer(store_df, broadcast_stats, window_size).places(),
            )
            while len(
                batch := np.fromiter(
                    islice(placements, _PLACEMENTS_PER_BATCH), (np.int64, 5)
                )
            ):
                table = pa.table(list(batch.T.copy()), names=_PLACEMENT_COLUMNS)
                batch_dfs.append(materialize(spark.createDataFrame(table)))
    placements_df = (
        F.broadcast(batch_dfs[0])
        if len(batch_dfs) == 1
        else reduce(DataFrame.union, batch_dfs)
    )
    token_bytes = ID_TYPE.itemsize
    return store_df.join(placements_df, "number").select(
        F.col("id").alias(id_column),
        "start",
        "length",
        F.expr(
            f"substring(token_ids, start * {token_bytes} + 1, length * {token_bytes})"
        ).alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
