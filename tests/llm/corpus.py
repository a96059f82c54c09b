"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, added to inputs to expose name collisions.
CLASHING_NAMES = """bucket chunk count document found ids kept key label length n_words node offset rank role row score
    share spans start text_hash words""".split()

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu re sa ti vo é ß an or"
) -> str:
    """Generate a text of ``n_words`` words, each with one to three random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, blank and very long texts, unusual characters, duplicate rows, null and duplicate ids."""
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "x",
        "12 345 !!!",
        "ÀB ç d e \x00 \x1f 日本語 😀😀 İSTANBUL <|endoftext|> it's  \n\n  done ",
        "w" * 5000,
        generate_text(first_id, 30_000),
    ]
    duplicate_row = (first_id + 20, generate_text(first_id + 1, 90))
    duplicate_id_rows = [
        (first_id + 21, generate_text(first_id + seed, 70)) for seed in (2, 3)
    ]
    null_id_rows = [
        (None, generate_text(first_id + 4, 80)),
        (None, generate_text(first_id + 5, 60)),
        (None, None),
    ]
    boundary_id_rows = [(-(2**63), "least id"), (2**63 - 1, "z")]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *null_id_rows,
        *boundary_id_rows,
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with ``columns`` (default: ``doc_id``, ``text``) plus ``CLASHING_NAMES``."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit(name) for name in CLASHING_NAMES})
    )


def fetch(rows: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a list of tuples."""
    table = rows.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(rows: DataFrame, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(fetch(rows, *columns))


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
