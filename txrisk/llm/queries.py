"""Named queries that apply the corpus operators to ``documents``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from txrisk.llm.edit_embedding import edit_distance_groups
from txrisk.llm.embedding_dedup import embedding_groups
from txrisk.llm.html_text import extract_main_text
from txrisk.llm.language import fit_language_model, identify_language
from txrisk.llm.packing import pack_documents
from txrisk.llm.secret_scan import BASE_RULES, find_secrets
from txrisk.llm.simhash import group_by_simhash
from txrisk.llm.surrogates import replace_personal_data
from txrisk.llm.url_filter import RULE_SCHEMA, classify_urls
from txrisk.llm.word_cache import ID_TYPE, get_tokenizer_path
from txrisk.sources.tables import read_table
from txrisk.storage.tables import create_small_table

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SURROGATE_KEY_SETTING = "spark.txrisk.surrogates.secret"
# This key is public, so use it only for sample data.
_SAMPLE_SURROGATE_KEY = "sample data"
_END_OF_DOCUMENT_ID = 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, propagating blocks to aliases."""
    rules_df = create_small_table(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_table(spark, data_dir, "pages"), rules_df)


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans.

    Also includes per-kind counts and a SHA-256 digest of the spans matched by ``BASE_RULES``.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with about a quarter ``held_out`` from training."""
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumn("held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2"))
    model = fit_language_model(docs_df.filter("NOT held_out"))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def edit_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by an edit distance of up to 2% of their length, or up to 32."""
    return edit_distance_groups(read_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document using the session's surrogate key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _SAMPLE_SURROGATE_KEY).encode()
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    )
    replaced_count = F.size("replaced").cast("long").alias("n_replaced")
    return pseudonymized_df.select("doc_id", "text", replaced_count, "replaced")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3)."""
    return group_by_simhash(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicates and group at a cosine similarity of at least 0.9."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both results."""
    tokenizer = ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded_df, tokenizer).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
