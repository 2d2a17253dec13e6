"""Deduplicate runs of consecutive lines across a corpus, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes line n-grams and selects the minimum hash in each window as
a fingerprint. Two identical runs that span a full window are guaranteed to share one. Positions with a shared
fingerprint are seeds; each is extended in both directions and compared with the earliest position that has the
same extension. No candidate pairs are generated, so even a run shared by a third of the corpus adds no extra cost.

Winnowing cannot detect runs shorter than its window, so those are fingerprinted directly. Their length and
occurrence count are then used to distinguish true duplicates from coincidental matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    total_span_length,
    gaps,
    indices,
    let,
    merge_spans,
    empty_spans,
)
from airledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    keyed_texts,
    text_or_empty,
    join_document_results,
)
from airledger.llm.salting import with_group_aggregates
from airledger.workspace import materialize, scratch_tables

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    seed_lines: int = 2,
    min_chars: int = 40,
    min_count: int = 5
) -> DataFrame:
    """Remove duplicate lines and runs of lines from ``text``, keeping first occurrences and coincidental matches.

    A repeated run of at least ``min_lines`` lines or ``min_chars`` characters is always a duplicate. A shorter run
    is removed if it occurs at least ``min_count`` times or is the entire text, and is also more frequent than
    expected by chance: at one bit per character, ``n`` characters occur once in ``2 ** n`` lines. An occasional
    "Yes." is therefore kept regardless of corpus size.

    Occurrences are ordered by document id, then by position, and are detected on the original input. Lines are
    compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines are ignored when matching
    and are removed only inside a removed run. Adds ``n_lines``, ``n_removed`` and ``removed``, the deleted lines as
    zero-based ``[start, end)`` spans. ``seed_lines``, the number of lines per n-gram, affects only performance.

    Null text stays null and, like empty text, has zero lines. A fully removed text becomes empty. Rows with the same
    id and text count as one document, and null ids sort last. Long texts are not truncated.
    """
    lines = F.when(text_or_empty() == "", F.array()).otherwise(F.split("text", "\n"))
    removed_spans = F.coalesce(F.col("runs"), empty_spans())

    def rebuild_text(doc_lines: Column) -> Column:
        retained_slices = F.transform(
            gaps(removed_spans, F.size(doc_lines)),
            lambda gap: F.slice(doc_lines, gap.start + 1, gap.end - gap.start),
        )
        return F.array_join(F.flatten(retained_slices), "\n")

    output_columns = {
        "text": F.when(F.col("runs").isNull(), F.col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": F.col("line_count"),
        "n_removed": total_span_length(removed_spans),
        "removed": removed_spans,
    }
    runs_df = find_repeated_runs(
        docs,
        min_lines=min_lines,
        seed_lines=seed_lines,
        min_chars=min_chars,
        min_count=min_count,
    )
    return join_document_results(
        docs, runs_df, output_columns, {"line_count": F.size(lines).cast("long")}
    )


def find_repeated_runs(
    docs: DataFrame, *, min_lines: int, seed_lines: int, min_chars: int, min_count: int
) -> DataFrame:
    """Return the line spans to remove as ``runs``, with one row per affected document."""
    if not 1 <= seed_lines <= min_lines:
        raise ValueError("seed_lines must be between 1 and min_lines.")
    position = F.struct(*DOC_KEY_COLUMNS, "place")
    lines = F.col("lines")
    with scratch_tables(docs.sparkSession, "lines") as save:
        hashed_df = save(
            keyed_texts(docs)
            .select(*DOC_KEY_COLUMNS, _hash_lines(F.col("text")).alias("lines"))
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        total_lines = hashed_df.agg(F.sum(F.size(lines))).first()[0] or 0
        fingerprints_df = save(
            hashed_df.select(
                *DOC_KEY_COLUMNS, F.inline(_winnow(lines, min_lines, seed_lines))
            )
        )
        extended_df = save(
            _extend_seeds(
                _filter_repeated_fingerprints(fingerprints_df), min_lines
            ).withColumn("is_copy", F.lit(True))
        )
        short_runs_df = save(
            hashed_df.select(*DOC_KEY_COLUMNS, F.inline(_short_runs(lines, min_lines)))
        )
        candidates_df = extended_df.unionByName(
            save(
                _classify_short_runs(
                    _filter_repeated_fingerprints(short_runs_df),
                    total_lines,
                    min_chars,
                    min_count,
                )
            )
        )
        matched_df = with_group_aggregates(
            candidates_df,
            ["fingerprint", "extension"],
            [*DOC_KEY_COLUMNS, "place"],
            earliest=(F.min, position),
        )
        duplicates_df = matched_df.filter(
            F.col("is_copy") & (position > F.col("earliest"))
        )
        return materialize(
            duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
                merge_spans(F.collect_set(F.struct("start", "end"))).alias("runs")
            )
        )


def _hash_lines(text: Column) -> Column:
    """Return the line ``number``, ``hash`` and length (``chars``) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    return F.filter(F.transform(trimmed, hash_line), lambda line: line["chars"] > 0)


def _filter_repeated_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Keep rows whose fingerprint occurs more than once, adding the occurrence count as ``positions``."""
    counts_df = with_group_aggregates(
        fingerprints_df,
        ["fingerprint"],
        [*DOC_KEY_COLUMNS, "place"],
        positions=(F.sum, F.lit(1)),
    )
    return counts_df.filter(F.col("positions") > 1)


def _short_runs(lines: Column, min_lines: int) -> Column:
    """Return the ``fingerprint``, offset (``place``) and span of every run shorter than ``min_lines`` lines."""

    def build_run_struct(run: Column, offset: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            offset.alias("place"),
            run[0]["number"].alias("start"),
            (F.element_at(run, -1)["number"] + 1).alias("end"),
            F.aggregate(run, F.lit(0), lambda total, line: total + line["chars"]).alias(
                "chars"
            ),
            (F.size(run) == F.size(lines)).alias("is_whole_text"),
        )

    def build_runs(length: Column) -> Column:
        offsets = indices(F.size(lines) - length + 1)
        return F.transform(
            offsets,
            lambda i: let(
                F.slice(lines, i + 1, length), lambda run: build_run_struct(run, i)
            ),
        )

    return F.flatten(
        F.transform(indices(F.lit(min_lines - 1)), lambda i: build_runs(i + 1))
    )


def _classify_short_runs(
    short_runs_df: DataFrame, total_lines: int, min_chars: int, min_count: int
) -> DataFrame:
    """Set ``is_copy`` for repeated short runs unlikely to be coincidental. The fingerprint is used as ``extension``."""
    num_chars = F.col("chars")
    occurrences = F.col("positions")
    is_candidate = (occurrences >= min_count) | F.col("is_whole_text")
    is_copy = (num_chars >= min_chars) | (
        is_candidate & (occurrences > total_lines * F.pow(0.5, num_chars))
    )
    extension = F.col("fingerprint").alias("extension")
    return short_runs_df.select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "place",
        extension,
        "start",
        "end",
        is_copy.alias("is_copy"),
    )


def _winnow(lines: Column, min_lines: int, seed_lines: int) -> Column:
    """Return each window minimum's ``fingerprint`` and ``place``, with the lines of all windows that selected it."""
    window_size = min_lines - seed_lines + 1

    def hash_ngram(offset: Column) -> Column:
        fingerprint = F.xxhash64(
            *[lines[offset + i]["hash"] for i in range(seed_lines)]
        )
        return F.struct(fingerprint.alias("fingerprint"), offset.alias("place"))

    def find_window_minima(ngrams: Column) -> Column:
        return F.transform(
            indices(F.size(ngrams) - window_size + 1),
            lambda i: F.array_min(F.slice(ngrams, i + 1, window_size)),
        )

    def deduplicate_minima(minima: Column) -> Column:
        def attach_context(first_window: Column) -> Column:
            minimum = minima[first_window]
            num_windows = F.size(
                F.filter(
                    F.slice(minima, first_window + 1, window_size),
                    lambda other: other == minimum,
                )
            )
            context = F.slice(lines, first_window + 1, num_windows + min_lines - 1)
            return minimum.withField("context", context)

        change_points = F.filter(
            indices(F.size(minima)),
            lambda i: ~minima[i].eqNullSafe(F.get(minima, i - 1)),
        )
        return F.transform(change_points, attach_context)

    ngrams = F.transform(indices(F.size(lines) - seed_lines + 1), hash_ngram)
    return let(let(ngrams, find_window_minima), deduplicate_minima)


def _extend_seeds(seeds_df: DataFrame, min_lines: int) -> DataFrame:
    """Extend each seed to every run of ``min_lines`` lines within its context.

    Matching extensions of adjacent seeds overlap, so together they cover longer duplicate runs in full.
    """
    context = F.col("context")
    runs = F.transform(
        indices(F.size(context) - min_lines + 1),
        lambda i: F.slice(context, i + 1, min_lines),
    )
    run = F.col("run")
    return seeds_df.withColumn("run", F.explode(runs)).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "place",
        F.xxhash64(run["hash"]).alias("extension"),
        run[0]["number"].alias("start"),
        (run[min_lines - 1]["number"] + 1).alias("end"),
    )
