"""Read exported documents from a folder and parse them against the document schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.json_values import (
    is_json,
    strict_number,
    strict_text,
    with_parsed_json,
)
from airledger.functions.text import full_match
from airledger.schemas import ENTRY_SCHEMA
from airledger.settings import DEFAULT_PREFIX
from airledger.workspace import qualify_path

# Read values as variants so that a type mismatch in one does not invalidate the rest of the document.
DOCUMENT_SCHEMA = "now: variant, messages: variant, aircraft: array<variant>"


def read_document_folder(
    spark: SparkSession, folder: str, glob_pattern: str = "*"
) -> DataFrame:
    """Recursively read the files under ``folder`` as rows of relative ``path``, ``modified_at`` and ``body``."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)
        .load(folder)
    )
    return files_df.select(
        F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def file_name(path: Column | str = "path") -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def document_kind(prefix: str = DEFAULT_PREFIX) -> Column:
    """Classify a file by name as ``latest``, ``replay``, ``session`` or ``other``."""
    name = file_name()
    return (
        F.when(name == f"{prefix}.json", "latest")
        .when(full_match(name, rf"\Q{prefix}\E_replay_.*\.json"), "replay")
        .when(full_match(name, rf"\Q{prefix}\E_.*\.json"), "session")
        .otherwise("other")
    )


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Add ``is_json`` and the parsed fields ``now``, ``messages`` and ``aircraft``, each null on a type mismatch."""
    return with_parsed_json(
        files_df, "document", F.col("body"), DOCUMENT_SCHEMA
    ).select(
        *files_df.columns,
        (F.col("document").isNotNull() | is_json(F.col("body"))).alias("is_json"),
        strict_number(F.col("document.now")).alias("now"),
        strict_number(F.col("document.messages")).alias("messages"),
        F.col("document.aircraft").alias("aircraft"),
    )


def verdict() -> Column:
    """Classify a parsed file as ``unreadable`` (invalid JSON), ``bad_shape`` (schema mismatch) or ``ok``."""
    has_required_fields = (
        F.col("now").isNotNull()
        & F.col("messages").isNotNull()
        & F.col("aircraft").isNotNull()
    )
    return (
        F.when(~F.col("is_json"), "unreadable")
        .when(has_required_fields, "ok")
        .otherwise("bad_shape")
    )


def get_entry_field(entry: Column, key: str) -> Column:
    """Extract a field from a parsed entry as its declared type, or null if it is missing or has the wrong JSON type."""
    value = F.try_variant_get(entry, f"$.{key}", "variant")
    declared_type = ENTRY_SCHEMA[key].dataType.simpleString()
    return (
        strict_text(value)
        if declared_type == "string"
        else strict_number(value).try_cast(declared_type)
    )
