"""Pipeline stages that apply the corpus operators to documents while preserving the input columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from placewise.llm.decontamination import find_contamination
from placewise.llm.language import fit_language_identifier, identify_language
from placewise.llm.near_duplicates import find_near_duplicate_groups
from placewise.llm.repeats import MIN_BYTES, remove_repeats
from placewise.llm.runtime import document_key, materialize_stage

# A repeat is removed if it has at least MIN_BYTES bytes, or at least _MIN_PASSAGE_BYTES bytes and more than
# _MAX_SHORT_PASSAGE_WORDS words.
_MIN_PASSAGE_BYTES = 250
_MAX_SHORT_PASSAGE_WORDS = 50


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """Drop documents rejected by a language identifier trained on the corpus's own ``lang`` labels.

    Texts that are null or contain no letters are dropped. A null label only excludes a row from training. Other rows,
    including duplicates, pass through unchanged. Empty input produces empty output.
    """
    prediction = identify_language(
        documents.sparkSession, fit_language_identifier(documents)
    )
    return documents.filter(~prediction["rejected"])


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Rows with the same id and text are deduplicated. Rows with a null id or no words belong to no group and are kept.
    Columns are unchanged, and empty input produces empty output.
    """
    duplicate_ids = materialize_stage(
        documents.sparkSession,
        lambda _: find_near_duplicate_groups(documents)
        .filter("NOT kept")
        .select("doc_id"),
    )
    keyed = documents.select(
        document_key().alias("key"), struct("*").alias("row")
    ).select("key.*", "row")
    return (
        keyed.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text_hash"])
        .select("row.*")
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove from ``text`` all occurrences of repeats of at least 400 bytes, or at least 250 bytes and over 50 words.

    ``n_chars`` is updated if present. A character split by a span boundary is removed entirely. Documents left empty
    are dropped, including duplicate rows long enough to count as repeats. Rows without such repeats, including null
    and empty texts, pass through unchanged. Empty input produces empty output.
    """
    has_repeats = size("spans") > 0
    cleaned_text = col("kept").cast("string")
    updated = col("row").withField("text", cleaned_text)
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars", length(cleaned_text).cast(documents.schema["n_chars"].dataType)
        )
    deduplicated = remove_repeats(
        documents,
        _MIN_PASSAGE_BYTES,
        whole_characters=True,
        worth_cutting=_is_long_passage,
    )
    # Using this condition in a filter would make Spark evaluate the span removal UDF twice per row.
    output_rows = when(~has_repeats, array("row")).when(
        length("kept") > 0, array(updated)
    )
    return deduplicated.select(inline(output_rows))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item.

    Each row is evaluated on its own text, regardless of id. Uncontaminated rows, including null, empty and duplicate
    ones, pass through unchanged. Empty input produces empty output.
    """
    contaminated_keys = materialize_stage(
        documents.sparkSession,
        lambda _: find_contamination(documents, benchmark)
        .filter("contaminated")
        .select("document"),
    )
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed.join(contaminated_keys, "document", "left_anti").select("row.*")


def _is_long_passage(passage: bytes) -> bool:
    return len(passage) >= MIN_BYTES or len(passage.split()) > _MAX_SHORT_PASSAGE_WORDS
