"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. See the underlying
functions for how null, empty and duplicate rows are handled.

    python corpus_pipeline.py --folder /data/extract --output /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from placewise.llm import stages
from placewise.llm.packing import pack_documents
from placewise.llm.queries import END_ID, SEQUENCE_TOKENS, VOCABULARY, read_table
from placewise.llm.runtime import materialize_stage
from placewise.llm.tokens import get_tokenizer_path
from placewise.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail language identification."""
    return stages.drop_unidentified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return stages.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated passages from the document text."""
    return stages.remove_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return stages.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a training sequence."""
    return pack_documents(docs, get_tokenizer_path(VOCABULARY), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_stage(spark, stage, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--folder", required=True, help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a path that does not exist yet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
