"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from gaugeworks.llm import tables, warc
from gaugeworks.llm.byte_bpe import ByteBpe
from gaugeworks.llm.documents import doc_id
from gaugeworks.llm.exact_dedup import find_exact_duplicates
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.pii import pseudonymize_pii
from gaugeworks.llm.quality_ranker import score_quality
from gaugeworks.llm.quality_rules import fit_quality_trees, classify_documents
from gaugeworks.llm.sentence_spans import remove_repeated_spans
from gaugeworks.llm.simhash import find_near_duplicates
from gaugeworks.llm.training import held_out
from gaugeworks.session import work_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document so restricted texts can be filtered out."""
    return scan_licenses(tables.read_documents(spark, data_dir))


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents; ``held_out`` flags those excluded from training."""
    scored = score_quality(
        tables.read_documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the surrogate spans."""
    docs = tables.read_documents(spark, data_dir).select(doc_id(), "text")
    pseudonymized = pseudonymize_pii(
        docs, tables.get_surrogate_key(spark), spans="surrogates"
    )
    n_replaced = size("surrogates").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "surrogates")


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the tree model."""
    docs = tables.read_documents(spark, data_dir)
    return classify_documents(
        docs, fit_quality_trees(docs, tables.labels(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning SHA-256 digests for auditing both steps."""
    tokenizer = ByteBpe(spark, tables.get_tokenizer_path(BYTE_VOCABULARY))
    return tokenizer.encode(
        tables.read_documents(spark, data_dir), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the segment manifest."""
    return pack_with_checksums(tables.read_documents(spark, data_dir)).drop("ids")


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    digest_hex = lower(F.hex("document.digest")).alias("text_sha256")
    duplicate_groups = find_exact_duplicates(tables.read_documents(spark, data_dir))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", digest_hex
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(tables.read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the pages read back."""
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(tables.read_pages(spark, data_dir), archive_dir)
    records = warc.read_records(spark, archive_dir, payloads=False)
    return warc.extract_archived_pages(warc.assemble_captures(records))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each text that already occur earlier in the corpus."""
    return remove_repeated_spans(
        tables.read_documents(spark, data_dir).select(doc_id(), "text")
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents and return each segment's position, token ids and CRC32 checksum."""
    return pack_documents(docs, tables.get_tokenizer_path(PACKING_VOCABULARY)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
