"""Builders for small synthetic corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row",
    "found",
    "spans",
    "version",
    "identity",
    "rank",
    "data",
    "cut",
    "new_text",
    "_key",
    "a.b",
    "_slice",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "x",
    "é",
    "🚗 🚗",
    "a\x00b",
    "A B   c\u0085 d",
    "<|endoftext|>",
]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random lowercase text that is very unlikely to repeat across calls."""
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqvwxzäé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None, partitions=3):
    """Build a documents DataFrame from ``texts`` with `COLLIDING_COLUMNS`, numbered from 0 unless ``ids`` are given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(partitions)


def labels(spark, values, ids=None):
    ids = range(len(values)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_by_id(df, id_column="doc_id"):
    """Collect the rows as dicts sorted by ID, nulls last."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is None, row[id_column]),
    )


def assert_extra_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def connected_component_labels(num_nodes, edges):
    """Label each node with the smallest node in its connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def held_out_confusion_counts(predictions, data_dir, label_column):
    """Return confusion matrix counts for the held-out documents, keyed by (actual, predicted)."""
    true_labels = {
        row["doc_id"]: row[label_column]
        for row in read_sample_table(data_dir, "labels")
    }
    pairs = [
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in predictions
        if row["held_out"]
    ]
    return {
        (actual, predicted): pairs.count((actual, predicted))
        for actual in (0, 1)
        for predicted in (0, 1)
    }
