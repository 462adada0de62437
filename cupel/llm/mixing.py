"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue, including the document, divided by the source's target.
Sorting all documents by that time interleaves the sources so that every prefix of the stream has
the target proportions. The stream is truncated at the total budget.

Only sizes and keys are sorted, using range partitioning, so no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null, total
from cupel.llm.corpus import deduplicate_by_key, document_key
from cupel.llm.text import split_on_whitespace
from cupel.operators.ordering import add_running_totals, add_surrogate_key
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``. ``schedule`` has
    one row each time a document is sampled, with its ``epoch``, ``finish_time`` and ``start`` offset in the stream.
    """

    docs: DataFrame
    sized: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per input row."""
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("size").alias("taken")
        )
        rows = skew_join(
            self.sized, self.sources, "queue", right_may_be_hot=False
        ).join(sampled_words, "row_id", "left")
        return rows.select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
        )

    def documents(self, start_column: str | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per occurrence in the stream.

        Pass ``start_column`` to add each row's offset in the stream, for use as a sort key.
        """
        rows = deduplicate_by_key(self.docs, document_key("source")).join(
            self.schedule.select("doc", "start"), "doc"
        )
        row = (
            F.col("row").withField(start_column, F.col("start"))
            if start_column
            else F.col("row")
        )
        return rows.select(row.alias("row")).select("row.*")


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a null weight."""
    return F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("source_rank") % len(weights)).cast("int")
    ]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents with ``budget_share`` of the corpus's words, allocated by ``source``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code
    point order, nulls last). Each target is capped at ``max_epochs`` times the source's size, and the excess
    is redistributed to the other sources by weight. A source falls short of its target by less than one
    document. The mix is deterministic for a given input and ``seed``, regardless of partitioning.

    Size is the number of whitespace-separated words in the full text. Null and empty texts have size 0
    and are never sampled. A null source is treated as its own source, and null or negative weights as 0.
    Duplicate rows and rows with null or duplicate ids are separate documents. Ties in finish time are
    broken by source name. Other columns are ignored, and empty input produces an empty mix.
    """
    source = F.col("source").cast("string")
    doc_sizes, corpus_words = materialize_with_metric(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            document_key("source").alias("doc"),
            # A non-null key that sorts by source name, with nulls last.
            F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("queue"),
            F.size(split_on_whitespace(F.col("text"))).cast("bigint").alias("size"),
        ),
        total(F.col("size")),
    )
    budget = int(budget_share * corpus_words)
    sources = _with_targets(
        _compute_source_weights(doc_sizes, weight), budget, max_epochs
    )
    return MixPlan(
        docs, doc_sizes, sources, _build_schedule(doc_sizes, sources, budget, seed)
    )


def _compute_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    source_sizes = doc_sizes.groupBy("queue", "doc.source").agg(
        F.sum("size").alias("source_size")
    )
    ranked = add_surrogate_key(source_sizes, ["queue"], "source_rank", first=0)
    return ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, required ``epochs`` and ``queued_before`` (total words in preceding queues)."""
    max_words = F.col("source_size") * max_epochs
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            total(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count

    target = F.least(max_words.cast("double"), F.col("weight") * words_per_weight)
    epochs = F.least(F.ceil(F.try_divide("target", "source_size")), F.lit(max_epochs))
    queued_words = F.col("epochs") * F.col("source_size")
    targets = sources.withColumn("target", target).withColumn("epochs", epochs)
    with_totals = add_running_totals(
        targets, ["queue"], {"queued_before": queued_words}
    )
    return materialize(
        with_totals.withColumn("queued_before", F.col("queued_before") - queued_words)
    )


def _build_schedule(
    doc_sizes: DataFrame, sources: DataFrame, budget: int, seed: int
) -> DataFrame:
    active_sources = sources.filter("target > 0").select(
        "queue", "target", "epochs", "queued_before"
    )
    entries = skew_join(
        doc_sizes.filter("size > 0"), active_sources, "queue", right_may_be_hot=False
    )
    entries = entries.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    sort_keys = [
        "queue",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc"),
        "doc",
        "row_id",
    ]
    with_totals = add_running_totals(entries, sort_keys, {"queued": F.col("size")})

    finish_time = (F.col("queued") - F.col("queued_before")) / F.col("target")
    finish_times = with_totals.select(
        "row_id", "doc", "queue", "size", "epoch", finish_time.alias("finish_time")
    )
    stream = add_running_totals(
        finish_times, ["finish_time", "queue"], {"end": F.col("size")}
    ).filter(F.col("end") <= budget)
    return stream.withColumn("start", F.col("end") - F.col("size")).drop("queue", "end")
