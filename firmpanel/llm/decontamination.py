"""Detect benchmark contamination in training documents, using spaced seeds to allow substitutions.

Document seeds are joined with benchmark item seeds. Each hit gives a candidate alignment of a
document and an item, which is then verified word by word. Documents without a hit are skipped.

A hit inside a passage shared by several items is first verified against the passage alone. An
overlap with the passage counts for all of those items; otherwise each item is verified separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.benchmark_index import (
    NO_PASSAGE,
    BenchmarkIndex,
    build_benchmark_index,
)
from firmpanel.llm.spaced_seeds import OverlapRule, match_upper_bound, with_seeds
from firmpanel.llm.tables import (
    doc_id,
    evaluate_once,
    join_salted,
    row_key,
    row_struct,
    text_or_empty,
)
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.sources.scratch import materialize


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document-item alignment that contains an overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of
    letters and digits; in scripts without spaces, each character is a word.

    The result has the document's ``row_key`` and ``doc_id``, the ``item_id``, ``item_words``,
    ``matched_words``, and the ``start`` and ``end`` word offsets of the match in the document. An
    overlap with a ``passage`` shared by four or more items is reported as a single row, with the
    passage's key and word count and the lowest of the item ids.
    """
    return _find_overlaps(docs, build_benchmark_index(benchmark, rule), rule)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a contamination summary for each input row.

    The result has ``doc_id``, ``contaminated``, the number of items found (``n_items``), and the
    ``item_id`` and ``matched_words`` of the largest overlap from :func:`find_benchmark_overlaps`.

    Null and empty texts never match, on either side. An empty benchmark flags no documents, and
    empty input returns no rows. Each text is loaded into memory in full, with working arrays of
    about 12 times its size. Rows are evaluated on their own text, so ids may be null or duplicated.
    Duplicate items count once, and ties are broken by the lowest item id, compared as a string.
    Other columns are ignored.
    """
    index = build_benchmark_index(benchmark, rule)
    return (
        docs.select(doc_id(), row_key())
        .join(
            _aggregate_by_document(_find_overlaps(docs, index, rule), index.passages),
            "row_key",
            "left",
        )
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            coalesce_zero("n_items").alias("n_items"),
            "item_id",
            coalesce_zero("matched_words").alias("matched_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags, preserving all columns."""
    overlaps = find_benchmark_overlaps(docs, benchmark, rule)
    contaminated_keys = broadcast_if_small(overlaps.select("row_key").distinct())
    return (
        docs.select(row_struct(), row_key())
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _find_overlaps(
    docs: DataFrame, index: BenchmarkIndex, rule: OverlapRule
) -> DataFrame:
    texts = docs.select(row_key(), doc_id(), text_or_empty())
    candidate_docs = materialize(with_seeds(texts, rule, index.wanted))
    hits = candidate_docs.select("row_key", F.inline("seeds"))
    passage_overlaps = None
    join_keys = ["seed"]
    if not index.passages.isEmpty():
        join_keys += ["passage", "passage_start"]
        hits = join_salted(
            hits, index.seeds.select(*join_keys).distinct(), ["seed"], "row_key"
        )
        hits = hits.withColumn("shift", F.col("start") - F.col("passage_start"))
        passage_hits = hits.filter(F.col("passage") != NO_PASSAGE).withColumnRenamed(
            "passage", "item"
        )
        passages = index.passages.groupBy("item", "words").agg(
            F.min(F.struct("item_id"))["item_id"].alias("item_id")
        )
        passage_overlaps = materialize(
            _verify_hits(passage_hits, candidate_docs, passages, rule)
        )
        passage_overlaps = passage_overlaps.withColumnRenamed("item", "passage")
        hits = hits.join(passage_overlaps, ["row_key", "passage", "shift"], "left_anti")
    candidate_hits = (
        join_salted(hits, index.seeds, join_keys, "row_key")
        .filter(
            match_upper_bound(F.col("around"), F.col("near")) >= _required_matches(rule)
        )
        .withColumn("shift", F.col("start") - F.col("item_start"))
    )
    item_overlaps = _verify_hits(
        candidate_hits, candidate_docs, index.items.drop("seeds"), rule
    )
    item_overlaps = item_overlaps.drop("item").withColumn(
        "passage", F.lit(None).cast("string")
    )
    return (
        item_overlaps
        if passage_overlaps is None
        else item_overlaps.unionByName(passage_overlaps)
    ).drop("shift")


def _required_matches(rule: OverlapRule) -> Column:
    return F.least("item_words", F.lit(rule.min_matches))


def _verify_hits(
    hits: DataFrame, candidate_docs: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the alignments in ``hits`` that contain an overlap.

    ``shift`` is the word offset in the document at which the item starts.
    """
    shift = F.col("shift").cast("int")
    matches = F.col("matches")
    min_matches = _required_matches(rule)
    doc_offset = F.greatest(shift, F.lit(0))
    item_offset = F.greatest(-shift, F.lit(0))
    match_mask = F.zip_with(
        "doc_part", "item_part", lambda doc_word, item_word: doc_word == item_word
    )
    positions = F.array_compact(
        F.transform(match_mask, lambda is_match, index: F.when(is_match, index))
    )
    window_starts = F.filter(
        matches, lambda pos, i: F.get(matches, i + min_matches - 1) - pos < rule.window
    )
    return (
        join_lookup(hits.select("row_key", "item", "shift").distinct(), items, ["item"])
        .withColumn("item_words", F.size("words"))
        .withColumn("item_part", F.slice("words", item_offset + 1, "item_words"))
        .drop("words")
        .join(candidate_docs.drop("seeds").dropDuplicates(["row_key"]), "row_key")
        .withColumn("doc_part", F.slice("words", doc_offset + 1, F.size("item_part")))
        .withColumn("matches", evaluate_once(positions))
        .filter(F.size(window_starts) > 0)
        .select(
            "row_key",
            "item",
            "shift",
            "doc_id",
            "item_id",
            "item_words",
            F.size(matches).cast("long").alias("matched_words"),
            (doc_offset + F.array_min(matches)).alias("start"),
            (doc_offset + F.array_max(matches) + 1).alias("end"),
        )
    )


def _aggregate_by_document(overlaps: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's largest overlap and its number of matched items (``n_items``).

    Items matched through shared passages are counted once per distinct set of ``quoted`` passages.
    Directly matched items are added to that count only if they contain none of those passages.
    """
    passage_items = passages.select(F.col("item").alias("passage"), "item_id")
    passages_by_item = passage_items.groupBy("item_id").agg(
        F.collect_set("passage").alias("of_item")
    )
    quoted_passages = F.sort_array(
        F.collect_set("passage").over(Window.partitionBy("row_key"))
    )
    direct_item_id = F.when(
        ~F.coalesce(F.arrays_overlap("of_item", "quoted"), F.lit(False)),
        _null_safe_id(),
    )
    doc_summaries = materialize(
        join_lookup(overlaps, passages_by_item, ["item_id"], "left")
        .withColumn("quoted", quoted_passages)
        .groupBy("row_key", "quoted")
        .agg(
            F.count_distinct(direct_item_id).alias("n_further"),
            F.min(F.struct(-F.col("matched_words"), "item_id"))["item_id"].alias(
                "item_id"
            ),
            F.max("matched_words").alias("matched_words"),
        )
    )
    passage_sets = (
        doc_summaries.select("quoted")
        .distinct()
        .withColumn("passage", F.explode("quoted"))
    )
    items_by_passage_set = join_salted(
        passage_items, passage_sets, ["passage"], "item_id"
    ).groupBy("quoted")
    item_counts = items_by_passage_set.agg(
        F.count_distinct(_null_safe_id()).alias("n_sharing")
    )
    return join_lookup(doc_summaries, item_counts, ["quoted"], "left").withColumn(
        "n_items", F.col("n_further") + coalesce_zero("n_sharing")
    )


def _null_safe_id() -> Column:
    """Wrap ``item_id`` in a struct so that ``count_distinct`` also counts a null id."""
    return F.struct("item_id")
