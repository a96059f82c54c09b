"""Predefined queries that run each corpus operator with its production settings on a folder of source tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from placewise.llm import warc
from placewise.llm.decontamination import find_contamination
from placewise.llm.extraction import extract_main_text, fit_block_classifier
from placewise.llm.language import fit_language_identifier, identify_language
from placewise.llm.lm_scoring import score_documents
from placewise.llm.near_duplicates import find_near_duplicate_groups
from placewise.llm.packing import pack_documents
from placewise.llm.quality import (
    assess_quality,
    fit_quality_model,
    select_trusted_documents,
)
from placewise.llm.repeats import remove_repeats, find_repeated_words
from placewise.llm.runtime import document_key, store
from placewise.llm.token_files import read_token_files, write_token_files
from placewise.llm.tokens import get_tokenizer_path
from placewise.sources.scratch import create_scratch_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference statement for each query expressible in SQL, keyed by function name."""
    return {
        path.name.removesuffix(".sql"): path.read_text()
        for path in (files(__package__) / "sql").iterdir()
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's payload size, digest and record type."""
    archives_uri = create_scratch_folder(spark, "archives").uri
    warc.write_archives(read_table(spark, folder, "pages"), archives_uri)
    records = warc.filter_valid_records(warc.scan_archives(spark, archives_uri)).select(
        try_element_at("fields", lit(warc.PAGE_ID_FIELD.lower()))
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        *("record_type", "record_id", "refers_to_record"),
    )
    return warc.resolve_revisits(
        store(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count in repeats of at least 400 bytes, and a digest of the remaining text.

    ``n_repeated_words`` counts the words in repeats of over 50 words, including repeats below the byte threshold.
    """
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", document_key().alias("document")
    )
    word_counts = find_repeated_words(documents).select("document", "n_repeated_words")
    removal_stats = remove_repeats(documents).select(
        "row.document",
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        removal_stats.join(word_counts, "document", "left")
        .drop("document")
        .fillna(0, "n_repeated_words")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in 10-grams shared with benchmark items, and a digest of those item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard 0.75 on five-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to range-coded token files and read back each one's offset, token count and checksum."""
    tokens_uri = create_scratch_folder(spark, "tokens").uri
    write_token_files(
        read_table(spark, folder, "documents"),
        tokens_uri,
        get_tokenizer_path(VOCABULARY),
        END_ID,
    )
    return read_token_files(spark, tokens_uri).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document piece."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(
        documents, get_tokenizer_path(VOCABULARY), END_ID, SEQUENCE_TOKENS
    ).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(5)
    prediction = identify_language(
        spark, fit_language_identifier(documents.filter(~held_out))
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out a tenth of them from training."""
    scored = score_documents(read_table(spark, folder, "documents"), ~_is_held_out(10))
    return scored.withColumnRenamed("unigram_score", "base_score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using the documents labelled good as the trusted target."""
    documents = read_table(spark, folder, "documents")
    trusted = select_trusted_documents(documents, read_table(spark, folder, "labels"))
    assessed = assess_quality(documents, fit_quality_model(trusted, documents))
    return assessed.select(
        *(name for name in assessed.columns if name != "log_ratio"), "log_ratio"
    )


def _is_held_out(n_buckets: int) -> Column:
    """Flag one in ``n_buckets`` documents as held out, by a checksum of the id. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 0, lit(True))
