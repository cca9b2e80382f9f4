"""Top-N per group and per sliding window, and text formatting of rankings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    lit,
    nth_value,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopsignals.functions.times import format_utc
from shopsignals.operators.windows import (
    SlidingWindow,
    aggregate_spans_to_steps,
    explode_steps,
)

# Up to this window overlap, exploding a step is cheaper than checking whether it can be pruned.
_PRUNING_WINDOW_THRESHOLD = 16
_WINDOWS_PER_BUCKET = 256
_PRERANK_BUCKETS = 256
_REPORT_SEPARATOR = "=" * 24


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return each group's ``n`` highest-scoring rows with a 1-based ``rank``; the lower ``tiebreak_col`` wins ties.

    Spark applies the limit in every task before the shuffle, so a skewed group is never sent whole to one
    task. It only does so for a small ``n``; above that threshold, groups are first pre-ranked in salted buckets.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(score_col), tiebreak_col)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *group_cols, pmod(xxhash64(tiebreak_col), lit(_PRERANK_BUCKETS))
        )
    return rank_and_limit(df, *group_cols)


def sliding_top_n(
    spans: DataFrame, key: str, window: SlidingWindow, n: int
) -> DataFrame:
    """Return ``window_end``, ``rank``, ``key`` and ``cnt`` for the ``n`` keys with the highest count in each window.

    Steps that cannot reach the top ``n`` are pruned before being exploded to one row per window. Among
    steps covering exactly the same windows only the top ``n`` can rank, so the exploded row count depends
    on the time range and not on key cardinality.
    """
    steps = aggregate_spans_to_steps(spans, [key], window)
    if window.overlap <= _PRUNING_WINDOW_THRESHOLD:
        steps = top_n(steps, ["first", "last"], "cnt", key, n)
    else:
        # Keep extra candidates, because a key can only set a pruning threshold if none of its steps is missing.
        steps = _prune_unrankable_steps(
            top_n(steps, ["first", "last"], "cnt", key, 3 * n), key, window, n
        )
    counts = explode_steps(steps, ["block", key, "cnt"], window)
    return top_n(counts, ["window_end", "block"], "cnt", key, n).select(
        "window_end", "rank", key, "cnt"
    )


def _prune_unrankable_steps(
    steps: DataFrame, key: str, window: SlidingWindow, n: int
) -> DataFrame:
    """Drop steps whose count is below a threshold that ``n`` keys meet in every window of the block.

    The number of steps left in a block is bounded by the square of its length. Any ``n`` keys give a valid
    threshold, so a long block is split into enough hash buckets to keep each partition small.
    """
    num_buckets = math.ceil((window.overlap / _WINDOWS_PER_BUCKET) ** 2)
    partition_cols = ["block"] if num_buckets == 1 else ["block", "heat"]
    key_window = Window.partitionBy(key, *partition_cols)
    covers_block = (
        F.sum(col("last") - col("first") + 1).over(key_window) == window.overlap
    )
    is_first_step = col("first") == col("block") * window.overlap
    bucket_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        steps.withColumn("heat", pmod(xxhash64(key), lit(num_buckets)))
        .repartition(*partition_cols)
        .withColumn(
            "low", when(is_first_step & covers_block, F.min("cnt").over(key_window))
        )
        .withColumn("bar", nth_value("low", n).over(bucket_window.orderBy(desc("low"))))
        .filter(col("cnt") >= coalesce("bar", lit(0)))
    )


def compute_revised_rankings(
    rankings: DataFrame, revisions: DataFrame, key: str, n: int
) -> DataFrame:
    """Return a window's top ``n`` after each revision (``seq``, ``window_end``, ``key``, new ``cnt``) that changes it.

    Counts only increase, so a revision that sorts below rank ``n`` of ``rankings`` can be ignored. The only
    candidates are keys that are already ranked or have a revision that reaches that cutoff.
    """
    sort_key = struct((-col("cnt")).alias("behind"), key)
    cutoffs = rankings.filter(col("rank") == n).select(
        "window_end", sort_key.alias("bar")
    )
    qualifying_revisions = revisions.join(cutoffs, "window_end", "left").filter(
        col("bar").isNull() | (sort_key <= col("bar"))
    )
    initial_counts = rankings.select("window_end", key, "cnt").union(
        qualifying_revisions.select("window_end", key, lit(0))
    )
    candidates = initial_counts.groupBy("window_end", key).agg(
        F.max("cnt").alias("at_first")
    )

    updates = qualifying_revisions.select(
        "window_end", "seq", col(key).alias("revised"), "cnt"
    )
    is_revised_key = col("revised") == col(key)
    latest_count = F.max(when(is_revised_key, col("cnt"))).over(
        Window.partitionBy("window_end", key).orderBy("seq")
    )
    counts = updates.join(candidates, "window_end").withColumn(
        "cnt", greatest("at_first", latest_count)
    )
    ranked = top_n(counts.filter(col("cnt") > 0), ["window_end", "seq"], "cnt", key, n)
    with_change_flag = ranked.withColumn(
        "changed", bool_or(is_revised_key).over(Window.partitionBy("window_end", "seq"))
    )
    return with_change_flag.filter("changed").select(
        "window_end", "seq", "rank", key, "cnt"
    )


def format_ranking_reports(
    rankings: DataFrame,
    key: str,
    key_label: str,
    group_cols: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Format each window's ranking as one ``report``: a header, one line per rank, a separator and a blank line."""
    line = concat(
        lit("NO"),
        "rank",
        lit(f":{key_label} = "),
        key,
        lit("\tviews = "),
        "cnt",
        lit("\n"),
    )
    lines = array_join(sort_array(collect_list(struct("rank", "line")))["line"], "")
    report = concat(
        lit("Window end: "),
        format_utc("window_end"),
        lit(".0\n"),
        lines,
        lit(f"{_REPORT_SEPARATOR}\n\n"),
    )
    return (
        rankings.withColumn("line", line)
        .groupBy(*group_cols)
        .agg(report.alias("report"))
    )
