"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow.parquet
from pyspark.sql import functions as F

from chronomart.operators.frames import from_records

# Edge cases that every operator must handle as documented.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ß ǅ 🌿 漢字 é \x00 \x1c",
    "word " * 60_000,
    "a" * 100_000,
    "7" * 20_000,
]


def make_documents(spark, texts, ids=None):
    """Build a multi-partition DataFrame of `doc_id` and `text`. Ids are sequential from 0 by default."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return from_records(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names collide with the operators' temporary columns. Each holds its own name as a literal."""
    default_names = [
        "key",
        "row",
        "count",
        "size",
        "first",
        "origin",
        "words",
        "rank",
        "slice",
        "spare_key",
        "odd.name",
    ]
    return df.withColumns(
        {name: F.lit(name) for name in [*default_names, *extra_names]}
    )


def collect_column_by_id(df, column, id_column="doc_id"):
    return {
        row[id_column]: row[column]
        for row in df.select(id_column, column).toArrow().to_pylist()
    }


def read_table_rows(directory, name):
    return pyarrow.parquet.read_table(f"{directory}/{name}.parquet").to_pylist()


def run_sql(directory, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


class TextGenerator(random.Random):
    """Seeded generator of reproducible random text."""

    def words(self, count):
        return [
            "".join(self.choices("abcdefghiklmnoprstuvw", k=self.randint(3, 8)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_edits):
            words[position] = self.text(1)
        return " ".join(words)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking every pair."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels
