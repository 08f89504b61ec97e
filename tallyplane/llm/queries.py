"""Predefined queries that apply each operator to a directory of tables.

Each query takes ``(spark, data_dir)``. Tokenizer files are read from the directory set in the
TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
)

from tallyplane.llm import packing, quality_rules
from tallyplane.llm.bpe import BytePairEncoding
from tallyplane.llm.html_text import extract_main_text
from tallyplane.llm.jaccard_join import find_near_duplicate_groups
from tallyplane.llm.language import LanguageModel
from tallyplane.llm.licenses import scan_licenses
from tallyplane.llm.quality_model import TextClassifier, score_documents
from tallyplane.llm.vocabulary import read_ranks, resolve_tokenizer_path
from tallyplane.llm.warc import WarcArchive
from tallyplane.workspace import new_temp_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_language_vocabulary() -> list[bytes]:
    """Load the token vocabulary used for language identification."""
    return list(read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)))


def pooled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = load_table(spark, data_dir, "documents")
    classifier = TextClassifier.fit(docs, load_table(spark, data_dir, "labels"))
    return score_documents(docs, classifier, host="source", path="lang")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoding = BytePairEncoding.from_file(spark, resolve_tokenizer_path(RANKS_FILE))
    docs = load_table(spark, data_dir, "documents")
    return docs.select("doc_id", encoding.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = load_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (4-word shingles, Jaccard >= 0.85)."""
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_table(spark, data_dir, "pages"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(
        docs.filter(~is_held_out), load_language_vocabulary()
    ).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return record and payload metadata."""
    pages = load_table(spark, data_dir, "pages")
    archive = WarcArchive.write(pages, folder or new_temp_path(spark, "archive"))
    return archive.read_pages().select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its results for the base and full rule sets."""
    results = quality_rules.apply_rules(load_table(spark, data_dir, "documents"))
    base_signals = lit([rule.signal for rule in quality_rules.BASE_RULES])
    base_failed = arrays_overlap("failed_rules", base_signals).alias("base_failed")
    return results.select(
        "doc_id", *quality_rules.COUNT_SIGNALS, base_failed, "kept", "failed_rules"
    )
