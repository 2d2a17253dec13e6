"""Read corpus tables, derive document keys, and join per-document results back to the input."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.workspace import get_size_bytes

# Composite key used to identify and sort documents. Neither column is ever null.
DOC_KEY_COLUMNS = ("doc_key", "text_key")

_MAX_ID = 2**63 - 1
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, tables_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, f"{tables_dir}/documents.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> dict[str, Column]:
    """Return the expressions that compute :data:`DOC_KEY_COLUMNS`."""
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "text_key": F.xxhash64(text_or_empty()),
    }


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only :data:`DOC_KEY_COLUMNS` and a non-null ``text`` for each row."""
    return (
        docs.select("doc_id", "text")
        .withColumns(key_columns())
        .select(*DOC_KEY_COLUMNS, text_or_empty().alias("text"))
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as columns. It is evaluated once per row, even with a downstream filter."""
    fields = F.inline(F.array(struct_column))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def join_document_results(
    docs: DataFrame,
    doc_results: DataFrame,
    outputs: Mapping[str, Column],
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``doc_results`` to ``docs`` on :data:`DOC_KEY_COLUMNS`, then add or overwrite the ``outputs`` columns.

    ``doc_results`` must have at most one row per key. ``outputs`` may reference ``doc_id``, ``text``, the columns of
    ``doc_results`` (null for unmatched documents) and ``metrics``. Metrics are computed before the join, so text
    that is needed only for them is not shuffled.
    """
    aliases, keyed_docs = _alias_passthrough_columns(docs)
    joined = keyed_docs.withColumns(metrics or {}).join(
        doc_results, list(DOC_KEY_COLUMNS), "left"
    )
    projection = [
        outputs.get(name.lower(), F.col(alias)).alias(name)
        for name, alias in zip(docs.columns, aliases)
    ]
    input_names = {name.lower() for name in docs.columns}
    return joined.select(
        *projection,
        *[
            expr.alias(name)
            for name, expr in outputs.items()
            if name not in input_names
        ],
    )


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents listed in ``keys``, deduplicated on :data:`DOC_KEY_COLUMNS`."""
    return apply_text_transform(
        docs,
        lambda df: df.join(keys, list(DOC_KEY_COLUMNS), "left_semi").dropDuplicates(
            DOC_KEY_COLUMNS
        ),
    )


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``docs`` with :data:`DOC_KEY_COLUMNS` added, then restore the input columns.

    The transform may drop rows or modify ``text``, but must not modify other columns or add new ones.
    """
    aliases, keyed_docs = _alias_passthrough_columns(docs)
    return transform(keyed_docs).select(aliases).toDF(*docs.columns)


def _alias_passthrough_columns(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """Alias all columns except ``doc_id`` and ``text`` to avoid collisions. Return the new names and the keyed rows."""
    names = map(str.lower, docs.columns)
    aliases = [
        name if name in ("doc_id", "text") else f"input_{index}"
        for index, name in enumerate(names)
    ]
    return aliases, docs.toDF(*aliases).withColumns(key_columns())
