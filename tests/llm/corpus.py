"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id label group score row_key count kept digest host ids payload _salt _slot".split()

# Edge cases: null or blank text, contractions, Unicode, special tokens and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "it's they're we've I'm he'll she'd 'S ''s 's\n's",
    "a  b   c\n\n d \u00a0e\u3000\u2028f  ",
    "naïve café 東京 ٣٤ ½ e\u0301 😀😀 \x00\x1c\x85",
    "<|endoftext|> a <|endoftext|><|endoftext|>'s <|endoftext",
    "|> x" + "ab" * 3000,
]


def prose(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return ["".join(rng.choices(syllables, k=3)) for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = prose(rng, 1)[0]
    return edited_words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def read_column_by_key(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key_col]: row[value_col] for row in rows}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
