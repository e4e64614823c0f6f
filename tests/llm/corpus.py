"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.links import link_tiles

SYLLABLES = "ka lo mi ne ru sa ti vo de é ba chu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\tThree\n",
    "no break em \x1f \x85 \x00 nul\x00",
    "ÉCOLE école İstanbul ΟΔΟΣ café J̌ ́alone",
    "日本語のテキスト。 \U0001f600\U0001f600 \U00010348",
    "it's 3.14, e.g., a...b,,c <|endoftext|>x<|startoftext|> #$%&*|<>",
    "x" * 20_000,
    "ab " * 40_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate sentences totalling ``count`` words, with occasional line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count)
    sentence_starts = [True, *("." in sep for sep in separators)]
    parts = zip(words(rng, count), separators, sentence_starts)
    return "".join(
        (word.title() if is_start else word) + sep for word, sep, is_start in parts
    ).strip()


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": "int64", "text": "string"})
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def create_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[Sequence]
) -> DataFrame:
    records = [{"doc_id": doc_id, label_col: label} for doc_id, label in rows]
    schema = pa.schema({"doc_id": "int64", label_col: "int32"})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], lit("mine")))


def query_documents(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(sql).to_arrow_table()


def track_tile_pair_counts(monkeypatch, operator: ModuleType) -> list[int]:
    """Spy on ``link_tiles`` and return a list that records each call's candidate pair count."""
    pair_counts = []

    def link_tiles_spy(members: DataFrame, tiles: DataFrame, find_links) -> DataFrame:
        block_sizes = Counter(members.select("block").toArrow()[0].to_pylist())
        pair_counts.append(
            sum(
                block_sizes[left] * block_sizes[right]
                for left, right in tiles.collect()
            )
        )
        return link_tiles(members, tiles, find_links)

    monkeypatch.setattr(operator, "link_tiles", link_tiles_spy)
    return pair_counts


def brute_force_components(
    ids: Sequence, adjacency: Sequence[Sequence[bool]]
) -> list[tuple]:
    """Return ``(minimum ID in the connected component, degree)`` for each node."""
    neighbours = [
        {b for b, link in enumerate(row) if link} - {a}
        for a, row in enumerate(adjacency)
    ]
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, frontier = {start}, {start}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited |= frontier
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]
