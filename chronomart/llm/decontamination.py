"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

Each benchmark window is a set of word shingles ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so only the rarest one is needed as the join key.
That shingle's position in the document determines the candidate span. Length and position filters
prune out-of-bounds candidates, and the rest are verified by exact word comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.columns import (
    WORD,
    select_evaluated_once,
    covered_length,
    merge_spans,
    empty_spans,
    or_empty,
    span,
    text_hash_key,
    with_lookup_columns,
    words,
)
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise, workspace

SHINGLE_WORDS = 3
# The bitmap filter is the only broadcast. It is capped at this many 64-bit cells, regardless of benchmark size.
SIEVE_CELLS = 1 << 21


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Add columns to `docs` (`text`) describing each document's overlap with `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    Matching ignores ASCII case. A document word is a hit if it falls within a matched window. Adds
    `n_words`, `n_hit`, `hit_spans` (zero-based word positions), `item_ids` (sorted) and `contaminated`,
    which is true if there are hits and they cover at least `min_hit_percent` of the words.

    All rows are preserved, including duplicates, and each is evaluated on its own text. Null text is treated
    as empty in both inputs. Items with a null id produce hits but are omitted from `item_ids`, which is
    deduplicated. An empty benchmark produces no hits. Existing columns with the same names are overwritten.
    """
    with workspace(docs.sparkSession, "benchmark-index") as persist:
        windows = persist(_build_windows(benchmark, window_words))
        shingles = persist(_build_window_shingles(windows))
        widths = [row.width for row in shingles.select("width").distinct().collect()]
        doc_shingles = _build_document_shingles(docs, widths)
        prefixes = persist(_find_rarest_shingles(shingles, doc_shingles))
        hits = materialise(
            _aggregate_hits(
                _find_candidates(doc_shingles, prefixes, window_words), windows
            ),
            "benchmark-hits",
        )

    def build_hit_columns(match: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(covered_length(match["hit_spans"]), F.lit(0)),
            "hit_spans": F.coalesce(match["hit_spans"], empty_spans()),
            "item_ids": F.coalesce(match["item_ids"], F.array()),
        }

    with_counts = docs.withColumn(
        "n_words", F.regexp_count(or_empty("text"), F.lit(WORD)).cast("long")
    )
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return with_lookup_columns(
        with_counts, text_hash_key("text"), hits, build_hit_columns
    ).withColumn("contaminated", contaminated)


def _shingle_at(position: Column) -> Column:
    """Hash the `width` elements of `words` starting at `position`."""
    parts = [
        F.when(F.col("width") > offset, F.get("words", position + offset))
        for offset in range(SHINGLE_WORDS)
    ]
    return F.xxhash64("width", *parts)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window as a space-separated string of words."""
    items = benchmark.select("item_id", words("text").alias("words")).filter(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return starts.select("item_id", window.alias("window")).distinct()


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode distinct windows into (`shingle`, `offset`) rows. A window shorter than a shingle yields one row."""
    tokenised = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    with_widths = tokenised.withColumns(
        {
            "length": F.size("words"),
            "width": F.least(F.size("words"), F.lit(SHINGLE_WORDS)),
        }
    )
    with_offsets = with_widths.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    return with_offsets.withColumn("shingle", _shingle_at(F.col("offset"))).drop(
        "words"
    )


def _build_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode documents into (`shingle`, `position`) rows. Callers apply the bitmap filter before any shuffle."""
    tokenised = select_evaluated_once(
        docs, text_hash_key("text").alias("key"), words("text").alias("words")
    )
    # An inner explode would make Spark tokenise every text again to filter out empty arrays.
    positions = tokenised.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    with_widths = positions.withColumn(
        "width", F.explode(F.lit(list(widths)).cast("array<int>"))
    )
    return with_widths.select(
        "key", "words", "position", _shingle_at(F.col("position")).alias("shingle")
    )


def _filter_by_bitmap(doc_shingles: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Filter `doc_shingles` to those in `target_shingles`. Bitmap collisions allow a few false positives."""
    cell = F.shiftrightunsigned("shingle", 6).bitwiseAND(SIEVE_CELLS - 1).alias("cell")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("shingle").bitwiseAND(63).cast("int")
    )
    bitmap = target_shingles.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    return (
        doc_shingles.select("*", cell)
        .join(F.broadcast(bitmap), "cell")
        .filter(F.col("bits").bitwiseAND(bit) != 0)
    )


def _find_rarest_shingles(shingles: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select the rarest `shingle` of each window and collect its distinct `placements` across those windows.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    counts = (
        _filter_by_bitmap(doc_shingles, shingles)
        .groupBy("shingle")
        .agg(F.count("*").alias("occurrences"))
    )
    sort_key = F.struct(
        F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
        "shingle",
        "offset",
        "length",
    )
    rarest = (
        join_dimension(shingles, counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
    )
    in_corpus = rarest.select("rarest.*").filter(F.col("occurrences") > 0)
    return in_corpus.groupBy("shingle").agg(
        F.collect_set(F.struct("offset", "length")).alias("placements")
    )


def _find_candidates(
    doc_shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the `span` and text of each candidate window, aligned on a matching prefix shingle."""
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    probes = _filter_by_bitmap(doc_shingles, prefixes).select(
        "key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("first"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )
    candidates = join_dimension(probes, prefixes, "shingle").select(
        "*", F.inline("placements")
    )
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    in_bounds = candidates.filter(
        (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
    )
    window = F.array_join(F.slice("context", start - F.col("first") + 1, length), " ")
    return in_bounds.select(
        "key", span(start, start + length).alias("span"), window.alias("window")
    )


def _aggregate_hits(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Match candidates exactly against benchmark windows, then merge the spans and collect the item ids per text."""
    return (
        join_dimension(candidates, windows, "window")
        .groupBy("key")
        .agg(
            F.collect_set("span").alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("key", merge_spans(F.col("spans")).alias("hit_spans"), "item_ids")
    )
