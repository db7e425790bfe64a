"""Curriculum data mixing with source weights that vary during training.

A source's schedule lists its weights at evenly spaced points from the start of training to the
end, with linear interpolation between them. The integral of the schedule determines the source's
share of the budget. The cumulative integral gives the number of words required from the source at
any point, and its inverse maps each document to a position in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from liftwise.llm.corpus import deduplicate_by_key, materialise, text_or_empty
from liftwise.llm.lanes import (
    salted_lookup_join,
    with_shuffled_offset,
    with_sorted_offsets,
)
from liftwise.operators.ordering import value_band, with_running_aggregate


@dataclass(frozen=True)
class MixPlan:
    """The document selection and ordering for a training run, without the document text.

    `documents` has `doc_id`, `source`, `size`, `source_size` and the source's `target`.
    `order` has one row per document occurrence: `doc_id`, `size`, the source's `epoch`, the
    scheduled `position` from 0 to 1, the zero-based `step` and the `words_before` offset.
    """

    documents: DataFrame
    order: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its total words `taken` across epochs and its `steps`."""
        usage_df = self.order.groupBy("doc_id").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("step")).alias("steps"),
        )
        return self.documents.join(usage_df, "doc_id", "left").withColumns(
            {"taken": coalesce("taken", lit(0)), "steps": coalesce("steps", array())}
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the original rows, one per planned occurrence, range-sorted in training order."""
        packed_df = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
        steps_df = self.order.select("doc_id", "step")
        return packed_df.join(steps_df, "doc_id").orderBy("step").select("row.*")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to sources sorted in code point order, nulls last."""
    schedules = array(
        *(lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    sources = docs.select("source").distinct()
    ranked_df = with_sorted_offsets(sources, [asc_nulls_last("source")], rank=lit(1))
    schedule_index = (col("rank") % len(cycle)).cast("int")
    return ranked_df.select("source", schedules[schedule_index].alias("schedule"))


def _integrate_schedules(source_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, schedule, mean `weight` and cumulative integral (`areas`)."""
    schedules_df = schedules.select("source", col("schedule").cast("array<double>"))
    clamped = transform("schedule", lambda w: greatest(nanvl(w, lit(0.0)), lit(0.0)))
    constant = array_repeat(coalesce(get(clamped, 0), lit(0.0)), 2)
    schedule = col("schedule")
    areas = aggregate(
        sequence(lit(1), F.size(schedule) - 1),
        array(lit(0.0)),
        lambda acc, k: array_append(
            acc, acc[k - 1] + (schedule[k - 1] + schedule[k]) / 2
        ),
    )
    return (
        source_sizes.unionByName(schedules_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.max("schedule").alias("schedule"))
        .filter(col("source_size").isNotNull())
        .withColumn("schedule", when(F.size(schedule) > 1, clamped).otherwise(constant))
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / (F.size(schedule) - 1))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, capping sources at `max_epochs` and redistributing the excess.

    Sources are exhausted in order of capacity per unit weight. For any assumed set of exhausted
    sources, allocating the remaining budget to the others gives a lower bound on the words per
    unit weight, and the bound is exact for the correct set. A single cumulative sum therefore
    replaces iterative redistribution.
    """
    capacity = col("source_size") * float(max_epochs)
    weighted_df = sources.filter(col("weight") > 0).withColumn(
        "lasts", capacity / col("weight")
    )
    cumulative_df = with_running_aggregate(
        weighted_df,
        F.sum,
        {"spent": capacity, "gone": col("weight")},
        by=[],
        band=value_band("lasts"),
        order=["lasts"],
    )
    budget = lit(
        float(budget_share) * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    remaining_weight = col("gone_overall") - col("gone")
    lower_bound = greatest(
        budget / col("gone_overall"),
        when(remaining_weight > 0, (budget - col("spent")) / remaining_weight),
    )
    words_per_weight = cumulative_df.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(capacity, col("weight") * words_per_weight)
    )


def _schedule_quantile(fraction: Column) -> Column:
    """Return the training position (0 to 1) at which a source reaches `fraction` of its target."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = F.size(schedule) - 1
    target_area = fraction * areas[num_segments]
    k = (
        least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    residual = target_area - areas[k]
    start = schedule[k]
    slope = schedule[k + 1] - schedule[k]
    # Solve start * x + slope * x^2 / 2 = residual, in a form that is also valid when slope is 0.
    root = sqrt(greatest(start * start + 2 * slope * residual, lit(0.0)))
    return (
        k + coalesce(try_divide(2 * residual, start + root), lit(0.0))
    ) / num_segments


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Select and order documents so that each `source` follows its schedule.

    `schedules` maps each `source` to its `schedule`, an array of weights. The budget is
    `budget_share` times the total document `size`, which defaults to the word count. Each source is
    shuffled using `seed` and read up to `max_epochs` times. A document is included in full if its
    midpoint falls within the source's target, so a source deviates from its target by at most half
    a document.

    Null is treated as a separate source. Sources without a schedule and null or blank texts are
    never selected. Null and negative weights count as 0, and if a source has several schedules, the
    greatest is used. Rows are deduplicated by `doc_id`, rows with a null id are dropped, and ties
    in position are broken by id. Other columns are ignored.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = materialise(
        deduplicate_by_key(docs).select("doc_id", "source", size.alias("size")), "sizes"
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = materialise(_integrate_schedules(source_sizes, schedules), "sources")
    sources = _with_targets(sources, budget_share, max_epochs)
    documents = materialise(salted_lookup_join(doc_sizes, sources, "source"), "targets")

    eligible_df = documents.filter((col("size") > 0) & (col("target") > 0))
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
    occurrences_df = (
        with_shuffled_offset(eligible_df, "before", col("size"), seed, by=["source"])
        .withColumn("epoch", explode(epochs))
        .filter(midpoint < col("target"))
        .withColumn("position", _schedule_quantile(midpoint / col("target")))
        .select("doc_id", "size", "epoch", "position")
    )
    order_df = with_sorted_offsets(
        occurrences_df,
        ["position", "doc_id", "epoch"],
        step=lit(1),
        words_before=col("size"),
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"), order_df
    )
