"""Synthetic text and reference implementations for testing the corpus operators."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from packflow.definitions import build_job_sql

# Synthetic inputs for every tokenizer rule: whitespace, special tokens, case, Unicode composition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's what they'll've DONE,  isn't it?\n\n\nYes \n no",
    "<|endoftext|>",
    "a  <|endoftext|>\n\n<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE ǅ",
    "café ́x 한",
    "no  break　\n\nwide  line\u0085 next \x1c\x1f ctl\x00 ​ ﻿",
    "中文没有空格。" * 40,
    "👩‍👩‍👧 🇯🇵 12345.678 ½ ²",
    "a" * 3000,
    "ab " * 3000,
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random space-separated words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(
    text: str, seed: int, num_edits: int, vocabulary: int = 5000
) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        replacement = [f"x{rng.randrange(vocabulary)}"] * rng.randrange(2)
        words[position : position + rng.randrange(2)] = replacement
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs escaping, all set to ``"mine"``."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.`name")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connected_components(neighbours: dict[int, list[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def assert_query_matches_sql(
    spark, query, data_dir: str, table: str = "documents"
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(build_job_sql(query))
        expected_columns = expected.columns
        expected_rows = sorted(expected.fetchall())
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert sorted(map(tuple, result_df.collect())) == expected_rows
