"""Small corpora for testing the text operators. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!! 123",
    "Ünï cödé 😀 文字 ́ \x00 end",
    "same twice",
    "same twice",
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_NAMES = "row key rank share order place slot spans guess draw run table origin number selected redacted label"


def create_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return frame(
        spark, "doc_id bigint, text string", list(zip(ids or range(len(texts)), texts))
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*_CONFLICTING_NAMES.split(), "odd.name", *extra_cols)
        }
    )


def extra_columns_preserved(df: DataFrame, *excluded_cols: str) -> bool:
    """Return whether the default columns from `with_conflicting_columns` are unchanged, ignoring `excluded_cols`."""
    names = [
        name
        for name in (*_CONFLICTING_NAMES.split(), "odd.name")
        if name not in excluded_cols
    ]
    return all(row[name] == "extra" for row in df.collect() for name in names)


def generate_text(rng: Random, n_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def read_column(data_dir: Path, table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
