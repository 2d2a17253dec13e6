"""Integrity checks that reconcile exported files with the delivery queue."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.json_values import with_parsed_json
from airledger.settings import ExportSettings
from airledger.sinks.documents import DeliveryQueue
from airledger.sinks.files import digest_files
from airledger.workspace import qualify_path

# Serialized document format. JSON escapes quotes inside strings, so _ENTRY_START only matches the start of an entry.
_HEADER_PATTERN = r'\A\{"now":(-?[0-9.]+),"messages":([0-9]+),"aircraft":\[(\]\}\n)?\z'
_ENTRY_START = '{"hex":'
_FOOTER = "]}\n"


def audit_exports(spark: SparkSession, settings: ExportSettings) -> DataFrame:
    """Verify and summarize each queued document without loading whole documents into memory.

    ``finding`` is ``missing``, ``broken`` (truncated or not in the expected format), ``altered``
    (well-formed, but its checksum differs from the queued one) or ``intact``.
    """
    folder = qualify_path(spark, settings.folder)
    queued = DeliveryQueue(spark, settings).read().select("path", "sha256")
    digests = queued.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(
        partial(digest_files, folder), "path string, sha256 string, found_sha256 string"
    )
    finding = (
        F.when(F.col("found_sha256").isNull(), "missing")
        .when(~F.col("is_whole").eqNullSafe(True), "broken")
        .when(F.col("found_sha256") != F.col("sha256"), "altered")
        .otherwise("intact")
    )
    documents = digests.join(_summarize_documents(spark, folder), "path", "left")
    return documents.select(
        "path", finding.alias("finding"), "now", "messages", "aircraft"
    )


def _summarize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document under ``folder``, splitting at entry boundaries to read large files in parallel."""
    text = F.col("value")
    header = F.when(text.startswith("{"), text)
    has_footer = text.endswith(_FOOTER)
    entry_length = F.length(text) - F.when(has_footer, len(_FOOTER)).when(
        text.endswith(","), 1
    )
    fragments = spark.read.text(
        folder, lineSep=_ENTRY_START, pathGlobFilter="*.json", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.regexp_extract(header, _HEADER_PATTERN, 1).try_cast("double").alias("now"),
        F.regexp_extract(header, _HEADER_PATTERN, 2).try_cast("long").alias("messages"),
        F.concat(F.lit(_ENTRY_START), F.left(text, entry_length)).alias("entry"),
        has_footer.alias("closes"),
    )
    is_well_formed = (
        (F.count("now") == 1)
        & (F.count("entry") == F.count("*") - 1)
        & (F.count_if("closes") == 1)
    )
    return (
        with_parsed_json(fragments, "entry", F.col("entry"), "hex: string")
        .groupBy("uri")
        .agg(
            is_well_formed.alias("is_whole"),
            F.max("now").alias("now"),
            F.max("messages").alias("messages"),
            F.count("entry").alias("aircraft"),
        )
        .withColumn("path", _relative_path(folder, F.col("uri")))
    )


def _relative_path(folder: str, uri: Column) -> Column:
    """Convert a file URI to a path relative to ``folder``.

    Spark's URIs percent-encode spaces but not plus signs, and may format the scheme differently.
    """
    scheme_and_host = "^[^/]*(//[^/]*)?"
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    root = F.regexp_replace(F.lit(folder), scheme_and_host, "")
    return F.substr(
        F.regexp_replace(decoded_uri, scheme_and_host, ""), F.length(root) + 2
    )
