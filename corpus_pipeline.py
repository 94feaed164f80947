"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.language import fit_language_model, filter_by_language
from txrisk.llm.queries import packed_pieces
from txrisk.llm.secret_scan import redact_secrets
from txrisk.llm.simhash import drop_near_duplicates
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import materialize, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled documents and use it to filter the corpus.

    Drops texts that are null, contain no letters, use an unknown script or are random letters.
    Prose in an unseen language is kept if it shares a script with a training language. ``lang``
    may be null or incorrect. If no document is labeled, every text containing a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and SimHash near-duplicates, keeping one row per group with the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into chunks that pack into 2,048-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_scope(spark) as materialize_output:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_output(last_stage(spark, docs, sf_dir))
