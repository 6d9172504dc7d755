"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from claimloom.llm.jobs import load_standard_vocabulary
from tests.support import assert_rows, sample_folder, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that Spark treats specially.
CONFLICTING_COLUMNS = """
    address block by_slot clauses col content copies digest document draw file fingerprint host ids kept key kind
    length offset position row score size slot spans start target template toxic value whole word words _metadata a.b
""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of ``num_words`` random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "nu", "pé", "ro", "ta"], k=3))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Ünï cödé 𝔘 ÉA\x0b\x00end"),
    (6, generate_text(40, 1)),
    (6, generate_text(40, 1)),
    (6, generate_text(30, 2)),
    (None, generate_text(40, 1).replace("ka", "KA")),
    (None, generate_text(25, 3)),
    (-7, generate_text(70_000, 4)),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build an in-memory DataFrame from ``rows``, with no backing files."""
    return spark.createDataFrame(arrow(rows, schema_ddl)).coalesce(3)


def arrow(rows: Iterable[Sequence], schema_ddl: str = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from ``rows``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return collect_tuples(
        pq.read_table(
            f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
        )
    )


def assert_matches_reference_sql(
    result: DataFrame, table_name: str, query: str
) -> None:
    """Assert that ``result`` matches the column names, types and rows of a DuckDB query on one sample table."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_folder('sf0.01')}/{table_name}.parquet"
        ).create_view(table_name)
        actual = result.toArrow()
        expected = connection.sql(query).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows
    assert_rows(actual, collect_tuples(expected))


@cache
def plain_ids(text: str | None) -> list[int]:
    """Tokenize the full text in one call and return its token ids followed by the end-of-text id."""
    return [
        *_load_tokenizer().encode(text or "", add_special_tokens=False).ids,
        load_standard_vocabulary().end_id,
    ]


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(load_standard_vocabulary().path)
