"""Predefined corpus queries. Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds Parquet tables.

Each query applies one operator to a whole table using its production settings.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import read_documents, read_table
from airledger.llm.decontamination import find_contamination
from airledger.llm.embeddings import embedding_components
from airledger.llm.language import identify_language, train_language_model
from airledger.llm.lines import remove_repeated_lines
from airledger.llm.packing import pack_documents
from airledger.llm.quality import score_quality, train_quality_model
from airledger.llm.sharding import plan_shards
from airledger.llm.simhash import simhash_components
from airledger.llm.substrings import remove_repeated_substrings
from airledger.llm.token_counts import count_tokens, load_vocabulary

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir) / name


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of the documents out of training."""
    held_out = _in_fold(2, 4)
    model = train_language_model(
        read_table(spark, tables_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(read_documents(spark, tables_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, holding a third of the labels out of training."""
    held_out = _in_fold(1, 3)
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = train_quality_model(read_table(spark, tables_dir, "documents"), labels)
    scores = score_quality(read_documents(spark, tables_dir), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def compute_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    vocab = load_vocabulary(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read_documents(spark, tables_dir), vocab).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def build_shard_plan(
    spark: SparkSession, tables_dir: str, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one would rebalance them all."""
    return plan_shards(
        read_table(spark, tables_dir, "documents"), shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    docs = read_table(spark, tables_dir, "documents")
    return with_checksums(
        pack_documents(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and the items it matches."""
    contamination = find_contamination(
        read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents),
split AS (
  SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
words AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
  SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
  FROM words),
windows AS (SELECT id AS item_id, next AS gram FROM ahead WHERE is_item AND len(next) = least(n, 13)),
grams AS (
  SELECT id, place, next[1:size] AS gram FROM ahead JOIN (SELECT DISTINCT len(gram) AS size FROM windows)
  ON size <= len(next) WHERE NOT is_item),
hits AS (SELECT id, item_id, unnest(range(place, place + len(gram))) AS hit FROM grams JOIN windows USING (gram)),
found AS (
  SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listing FROM hits GROUP BY id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(listing, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM documents JOIN split ON doc_id = split.id AND NOT is_item LEFT JOIN found ON doc_id = found.id
"""


def substring_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 100-byte substrings."""
    return remove_repeated_substrings(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of same-label vectors linked by a cosine similarity of at least 0.93."""
    return embedding_components(read_table(spark, tables_dir, "embeddings"))


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document, keeping short coincidental repeats."""
    cleaned = remove_repeated_lines(read_documents(spark, tables_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed").cast("long").alias("n_runs"),
        "text",
    )


LINE_REMOVAL_SQL = """
WITH split AS (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
filled AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
ahead AS (
  SELECT doc_id, number, list(number) OVER three AS numbers, list(content) OVER three AS upcoming,
    count(*) OVER (PARTITION BY doc_id) AS n_filled FROM filled
  WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
runs AS (
  SELECT doc_id, number, width, n_filled, numbers[width] AS last, upcoming[1:width] AS contents
  FROM ahead, range(1, 4) AS widths(width) WHERE width <= len(numbers)),
counted AS (
  SELECT *, length(array_to_string(contents, '')) AS chars, count(*) OVER (PARTITION BY contents) AS positions,
    row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) AS turn FROM runs),
later AS (
  SELECT * FROM counted WHERE turn > 1 AND (width = 3 OR chars >= 40
    OR ((positions >= 5 OR width = n_filled) AND positions > (SELECT count(*) FROM filled) * pow(0.5, chars)))),
removed AS (SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS gone FROM later),
marked AS (
  SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens
  FROM lines LEFT JOIN removed USING (doc_id, number)),
summed AS (
  SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed, count(*) FILTER (opens) AS n_runs,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS kept FROM marked GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, coalesce(n_runs, 0) AS n_runs,
  coalesce(kept, text) AS text
FROM documents LEFT JOIN summed USING (doc_id)
"""


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking fingerprints within Hamming distance 2."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return simhash_components(read_documents(spark, tables_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )
