"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each window of a benchmark item is a set of shingles with their offsets. Under any fixed ordering, a document span
can reach the required overlap only if it contains one of the window's first few shingles (Chaudhuri, Ganti and
Kaushik, 2006). Ordering by ascending corpus frequency keeps false positives low. Length and positional filters
prune more candidates (Xiao et al., 2008), and the rest are verified word by word.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    total_span_length,
    indices,
    let,
    merge_spans,
    empty_spans,
)
from airledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    keyed_texts,
    apply_text_transform,
    text_or_empty,
    join_document_results,
)
from airledger.operators.joins import broadcast_if_small
from airledger.workspace import materialize, scratch_tables

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_FILTER_CELL_BITS = 22


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching benchmark passages and flagging documents as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches any
    document span of equal length that has at least ``min_containment`` of its shingles at the same offsets; 1
    requires an exact match. A document is contaminated if matches cover at least ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self):
        if (
            not 0 < self.min_containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                "min_containment must lie in (0, 1], and windows and shingles need at least one word."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Find the word spans in ``docs`` that match a window of ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``n_words``, ``hits`` (matched word spans, as zero-based ``[start, end)``), ``n_hit``, ``items`` (the
    sorted ids of the matched items) and ``contaminated``.

    Null and empty texts have no words in either input. An item with a null id produces hits but is not listed, and
    a duplicated item is listed once. Duplicate documents get the same result. Texts are never truncated.
    """
    results = _compute_contamination(docs, benchmark, rules)
    return join_document_results(
        docs,
        results,
        {name: F.col(name) for name in results.columns if name not in DOC_KEY_COLUMNS},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    contaminated = _compute_contamination(docs, benchmark, rules).filter("contaminated")
    return apply_text_transform(
        docs, lambda df: df.join(contaminated, list(DOC_KEY_COLUMNS), "left_anti")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Compute the result columns of :func:`find_contamination` for each distinct document."""
    texts = keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "decontamination") as save:
        item_windows = save(_item_windows(benchmark, rules.window_words))
        windows = save(_windows(item_windows, rules))
        window_stats = windows.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.col("missing") + 1)),
            F.collect_set("width"),
        )
        window_count, prefix_count, widths = window_stats.first()

        window_shingles = _window_shingles(windows, rules.shingle_words)
        doc_shingles = save(
            _bloom_filter_shingles(
                _document_shingles(texts, sorted(widths) or [1]), window_shingles
            )
        )
        candidates = _find_candidates(
            doc_shingles,
            broadcast_if_small(
                _select_prefix_shingles(window_shingles, doc_shingles), prefix_count
            ),
        )
        matches = save(
            _verify(
                texts,
                candidates.join(broadcast_if_small(windows, window_count), "window"),
            )
        )
        item_lookup = broadcast_if_small(
            item_windows.select("window", "item_id"), item_windows.count()
        )
        word_counts = (
            doc_shingles.filter(F.col("place") == 0)
            .select(*DOC_KEY_COLUMNS, "n_words")
            .distinct()
        )
        return materialize(
            _aggregate_hits(
                word_counts, matches.join(item_lookup, "window"), rules.min_hit_percent
            )
        )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows: their ``words``, and a 128-bit digest of those as the ``window`` key."""

    def build_windows(words: Column) -> Column:
        count = F.least(
            F.size(words), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            indices(count), lambda start: F.slice(words, start + 1, window_words)
        )

    exploded = benchmark.select(
        "item_id",
        F.explode(let(split_words(text_or_empty()), build_windows)).alias("words"),
    ).distinct()
    return exploded.withColumn("window", F.unhex(F.md5(F.array_join("words", " "))))


def _windows(item_windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Deduplicate windows, adding their shingle ``width`` and the number of shingles that may be ``missing``."""
    width = F.least(F.size("words"), F.lit(rules.shingle_words))
    n_shingles = F.size("words") - width + 1
    max_missing = n_shingles - F.ceil(
        n_shingles * F.lit(rules.min_containment).cast("decimal(10, 9)")
    ).cast("int")
    return item_windows.select(
        "window", "words", width.alias("width"), max_missing.alias("missing")
    ).distinct()


def _word_ngrams(words: Column, width: int) -> Column:
    """Return a struct of ``width`` words per position. Trailing n-grams are padded with nulls, which hashing skips."""
    return let(
        words,
        lambda arr: F.arrays_zip(
            *[F.slice(arr, i + 1, F.size(arr)) for i in range(width)]
        ),
    )


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into its ``shingle`` hashes, each with its ``offset`` in the window."""
    ngrams = F.posexplode(_word_ngrams(F.col("words"), shingle_words)).alias(
        "offset", "onward"
    )
    shingles = windows.select(
        "window", F.size("words").alias("length"), "width", "missing", ngrams
    )
    is_full_width = F.col("offset") + F.col("width") <= F.col("length")
    return shingles.filter(is_full_width).withColumn("shingle", F.xxhash64("onward"))


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into ``shingle`` hashes of the given widths, with their position (``place``) and ``n_words``.

    Every text has a row at position 0, even if it is empty.
    """
    ngrams = texts.select(
        *DOC_KEY_COLUMNS,
        F.explode(F.array(_word_ngrams(split_words(F.col("text")), widths[-1]))).alias(
            "listed"
        ),
    )
    exploded = ngrams.select(
        *DOC_KEY_COLUMNS,
        F.size("listed").alias("n_words"),
        F.posexplode_outer("listed").alias("at", "onward"),
    )
    hashes = [
        F.xxhash64(*[F.col(f"onward.{i}") for i in range(width)]) for width in widths
    ]
    shingle = F.explode(F.array(hashes)).alias("shingle")
    return exploded.select(
        *DOC_KEY_COLUMNS, "n_words", F.zeroifnull("at").alias("place"), shingle
    )


def _bloom_filter_shingles(
    doc_shingles: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Keep each document's first shingle and any shingle that may be in the benchmark, without a shuffle.

    Uses a blocked Bloom filter with two bits per shingle in one 64-bit cell. The broadcast has at most one row per
    cell regardless of benchmark size; a larger benchmark only lets more false positives through to the join.
    """
    shingle = F.col("shingle")
    one = F.lit(1).cast("long")
    cell = F.shiftrightunsigned(shingle, 64 - _FILTER_CELL_BITS)
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.pmod(shingle, F.lit(modulus)).cast("int"))
        for modulus in (64, 63)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = window_shingles.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    joined = doc_shingles.join(F.broadcast(bloom_filter), cell == F.col("cell"), "left")
    return joined.filter(
        (mask.bitwiseAND(F.col("bits")) == mask) | (F.col("place") == 0)
    ).drop("cell", "bits")


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select each window's prefix: the ``missing + 1`` shingles with the lowest corpus frequency."""
    frequencies = doc_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("frequency"), "offset")
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rarity", rarity_rank
    )
    return ranked.filter(F.col("rarity") <= F.col("missing") + 1).select(
        "shingle", "window", "length", "offset"
    )


def _find_candidates(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect candidate ``starts`` per document and ``window``: prefix matches where the window fits the document."""
    start = F.col("place") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = doc_shingles.join(prefixes, "shingle").filter(
        is_long_enough & is_in_bounds
    )
    return candidates.groupBy(*DOC_KEY_COLUMNS, "window").agg(
        F.collect_set(start).alias("starts")
    )


def _verify(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify candidates word by word. Return the ``start`` and ``end`` of those meeting the containment threshold."""

    def verify_candidate(words: Column, candidate: Column) -> Column:
        offsets = indices(F.size(candidate.words) - candidate.width + 1)

        def is_contained(start: Column) -> Column:
            def is_mismatch(offset: Column) -> Column:
                doc_shingle = F.slice(words, start + offset + 1, candidate.width)
                return doc_shingle != F.slice(
                    candidate.words, offset + 1, candidate.width
                )

            return F.size(F.filter(offsets, is_mismatch)) <= candidate.missing

        return candidate.withField("starts", F.filter(candidate.starts, is_contained))

    candidate_struct = F.struct("window", "starts", "words", "width", "missing")
    doc_candidates = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(candidate_struct).alias("candidates")
    )
    verified_array = let(
        split_words(F.col("text")),
        lambda words: F.transform(
            "candidates", lambda candidate: verify_candidate(words, candidate)
        ),
    )
    verified = texts.join(doc_candidates, list(DOC_KEY_COLUMNS)).select(
        *DOC_KEY_COLUMNS, F.inline(verified_array)
    )
    matches = verified.select(
        *DOC_KEY_COLUMNS, "window", "words", F.explode_outer("starts").alias("start")
    )
    return (
        matches.filter(F.col("start").isNotNull())
        .withColumn("end", F.col("start") + F.size("words"))
        .drop("words")
    )


def _aggregate_hits(
    word_counts: DataFrame, matches: DataFrame, min_hit_percent: int
) -> DataFrame:
    merged_spans = merge_spans(F.collect_set(F.struct("start", "end")))
    doc_hits = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        merged_spans.alias("runs"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    hits = F.coalesce("runs", empty_spans())
    n_words = F.col("n_words").cast("long")
    n_hit = total_span_length(hits)
    return word_counts.join(doc_hits, list(DOC_KEY_COLUMNS), "left").select(
        *DOC_KEY_COLUMNS,
        n_words.alias("n_words"),
        hits.alias("hits"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
