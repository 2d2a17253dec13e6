"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "de": ["sch", "ung", "keit", "ein", "lich", "pf", "tz", "ü"],
    "en": ["th", "ing", "wh", "ed", "ly", "ea", "ou", "sh"],
    "ru": ["ст", "но", "ова", "при", "ый", "ч", "ен", "ка"],
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "doc_key",
    "text_key",
    "salt",
    "runs",
    "start",
    "node",
    "size",
    "before",
    "input_2",
    "segment",
    "a.b",
)


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words that resemble ``lang``."""
    generated_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in generated_words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``extra_schema`` columns, in up to three partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return table(spark, rows, schema)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions, held in the JVM so actions don't refetch rows from Python."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def add_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns with the constant value ``"own"`` whose names collide with internal and ``output_columns`` names."""
    return docs.select(
        "*",
        *[F.lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return in_order(map(tuple, df.select(*columns).collect()))


def in_order(rows) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def compute_component_ids(ids: list[int], has_edge) -> list[int]:
    """Return the minimum ID in each node's connected component. ``has_edge(i, j)`` takes indices into ``ids``."""
    component_ids = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += [
                    neighbor
                    for neighbor in range(len(ids))
                    if neighbor not in component_ids and has_edge(node, neighbor)
                ]
    return [component_ids[node] for node in range(len(ids))]
