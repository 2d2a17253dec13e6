"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. It processes
the full output of the previous stage, and all but the last preserve their input columns. Null, empty, long and
duplicate rows are handled as described in :mod:`airledger.llm`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import apply_text_transform, read_documents, read_table
from airledger.llm.decontamination import drop_contaminated
from airledger.llm.language import LETTER, identify_language, train_language_model
from airledger.llm.lines import remove_repeated_lines
from airledger.llm.packing import pack_documents
from airledger.llm.queries import PACKING_TOKENIZER, tokenizer_file, with_checksums
from airledger.llm.simhash import drop_near_duplicates
from airledger.workspace import new_folder, scratch_tables

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang``, and drop documents with no letters or a low language score.

    If no row has a language label, only documents without letters are dropped. The remaining rows are unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    return apply_text_transform(
        docs,
        lambda df: identify_language(df, model).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines that are unlikely to be coincidental, and drop documents left blank as a result.

    ``n_chars`` is recomputed if the column exists.
    """
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    cleaned_df = apply_text_transform(
        docs, lambda df: remove_repeated_lines(df).filter(should_keep)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates (SimHash Hamming distance of at most 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their token IDs as segments of packed 1,024-token sequences."""
    return with_checksums(pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write the result to the new folder ``output``, and return it.

    Each intermediate result is written to the shared folder as Parquet and read back, so losing an executor only
    reruns its tasks. These tables are deleted at the end. ``output`` defaults to a new path in the shared folder.
    """
    output = output or new_folder(spark, "packed-corpus")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as save:
        docs = read_documents(spark, sf_dir)
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        packed_df = final_stage(spark, docs, sf_dir)
        packed_df.write.parquet(output)
    return spark.read.schema(packed_df.schema).parquet(output)
