"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Each rule's cost and rejection rate are estimated on a sample, and rules run in descending order of rejections per
second. The order affects only the compute cost and which rule is reported, never whether a document is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallymill.llm.batches import split_batches_by_bytes, apply_text_udf, sanitized_text
from tallymill.llm.measures import Measures
from tallymill.llm.tables import with_struct_fields

SAMPLE_DOCUMENTS = 2_000
_DOCUMENTS_PER_TRIAL = 500


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` returns a mask of a batch's failing texts; only the metrics it reads are computed."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost in CPU seconds per document, measured on a sample."""

    rule: Rule
    rejection: float
    cost: float


TOO_SHORT = Rule("too_short", lambda metrics: metrics.n_words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "word_length",
        lambda metrics: (metrics.word_chars < 2 * metrics.n_words)
        | (metrics.word_chars > 15 * metrics.n_words),
    ),
    Rule("symbols", lambda metrics: 4 * metrics.n_symbols > metrics.n_words),
    Rule(
        "repeated_lines", lambda metrics: 2 * metrics.dup_line_bytes > metrics.n_bytes
    ),
    Rule(
        "few_letters", lambda metrics: 10 * metrics.n_letter_words < 7 * metrics.n_words
    ),
    Rule("shouting", lambda metrics: 2 * metrics.n_upper_words > metrics.n_words),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `Measures` metrics named in `report` to every document.

    Rules are evaluated on the full text, and only the sample is shuffled. If several rules fail, `rejected_by` names
    the first in this run's order. Null or empty text has no words and counts as too short. Duplicate rows are evaluated
    independently, other columns may be null, existing output columns are overwritten, and empty input yields no rows.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_size)
    ]

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        metrics = Measures(texts)
        reported_metrics = {name: getattr(metrics, name) for name in report}
        rejected_by = run_cascade(metrics, ordered_rules)
        return reported_metrics | {
            "kept": rejected_by.is_null(),
            "rejected_by": rejected_by,
        }

    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_struct_fields(docs, apply_text_udf(lambda: evaluate_batch, schema))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass every rule, with their columns unchanged."""
    return (
        apply_quality_rules(docs.select(struct("*").alias("row"), "text"), rules)
        .where("kept")
        .select("row.*")
    )


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_size` documents from the whole table, most rejections per second first."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            for rule_index, rule in enumerate(rules):
                start_time = time.process_time()
                num_rejected = int(rule.rejects(Measures(batch["text"])).sum())
                trial = {
                    "rule": rule_index,
                    "tried": len(batch),
                    "rejected": num_rejected,
                    "cost": time.process_time() - start_time,
                }
                yield pa.RecordBatch.from_pylist([trial])

    sample = docs.select(sanitized_text()).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    # Consolidate the sample: with only a document or two per input file, timings would measure just the call overhead.
    repartitioned = sample.repartition(-(-sample_size // _DOCUMENTS_PER_TRIAL))
    trials_by_rule = repartitioned.mapInArrow(
        profile_batches, "rule long, tried long, rejected long, cost double"
    ).groupBy("rule")
    rates = trials_by_rule.agg(
        F.sum("rejected") / F.sum("tried"), F.sum("cost") / F.sum("tried")
    ).collect()
    rates_by_rule = {
        rule_index: (rejection_rate, cost) for rule_index, rejection_rate, cost in rates
    }
    estimates = [
        RuleEstimate(rule, *rates_by_rule.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejection / max(estimate.cost, 1e-12),
            estimate.cost,
        ),
    )


def run_cascade(metrics: Measures, ordered_rules: Sequence[Rule]) -> pa.Array:
    """Return the name of each text's first failing rule, or null. Rejected texts skip all later rules."""
    rejected_by = np.full(len(metrics.texts), None, object)
    remaining = np.arange(len(rejected_by))
    for rule in ordered_rules:
        is_rejected = rule.rejects(metrics)
        rejected_by[remaining[is_rejected]] = rule.name
        if is_rejected.all():
            break
        if is_rejected.any():
            remaining = remaining[~is_rejected]
            metrics = metrics.take(np.flatnonzero(~is_rejected))
    return pa.array(rejected_by, pa.string())
