"""Join delayed, correctable ground-truth labels to audited transactions and evaluate past decisions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from paysieve.functions.confusion import OUTCOMES, RATES, confusion_counts, sum_if
from paysieve.functions.decisions import (
    DECISIONS,
    decision,
    decision_counts,
    combine_risk_scores,
)
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    double_array,
    create_literal_df,
    to_named_columns,
    text,
)
from paysieve.functions.numeric import (
    is_finite,
    finite_or,
    is_label,
    is_probability,
    round_exact,
)
from paysieve.operators.keyed import latest_per_key, salted_join
from paysieve.operators.metrics import evaluate
from paysieve.operators.splits import with_later_flag
from paysieve.operators.thresholds import rates_by_threshold, recommend_thresholds
from paysieve.settings import Costs, Policy

REPORT_ORDER = ("reported_at", "feedback_id")
SCENARIOS_PER_PASS = 1000
COHORT_METRICS = (
    *("n_audited", "n_cohort", "threshold", *OUTCOMES, *RATES),
    *("pr_auc", "roc_auc", "brier_score", "total_cost", "cost_per_transaction"),
)


def filter_conclusive_reports(feedback: DataFrame) -> DataFrame:
    """Return reports with a non-null transaction ID and a fraud or legitimate label."""
    return feedback.filter(
        f"transaction_id IS NOT NULL AND {is_label('ground_truth_label')}"
    )


def with_labels(df: DataFrame, feedback: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``is_fraud`` from each transaction's latest conclusive report.

    Reports are deduplicated by transaction ID before the join; deduplicate ``df`` too if its IDs repeat.
    """
    labels = latest_per_key(
        filter_conclusive_reports(feedback), ["transaction_id"], REPORT_ORDER
    )
    labels = labels.selectExpr("transaction_id", "ground_truth_label AS is_fraud")
    return df.join(labels, "transaction_id", how)


def labelled_cohort(current_audit: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the audited transactions that have both a label and a valid risk score."""
    return with_labels(current_audit.filter(is_probability("risk_score")), feedback)


def compute_cohort_metrics(
    cohort: DataFrame,
    n_audited: int,
    threshold: float = Policy().decline_threshold,
    costs: Costs = Costs(),
) -> DataFrame:
    """Evaluate the cohort's logged risk scores against its labels and return one row of metrics."""
    metrics = evaluate(
        with_sql_columns(cohort, score="risk_score"), threshold=threshold, costs=costs
    )
    return with_sql_columns(
        metrics, n_audited=f"{n_audited}L", n_cohort="n_cases"
    ).select(*COHORT_METRICS)


def metrics_by_label_delay(
    current_audit: DataFrame,
    feedback: DataFrame,
    wait_days: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Compute label coverage, precision and recall as of each ``wait_days`` delay after scoring."""
    audited = current_audit.filter(is_probability("risk_score")).select(
        "transaction_id",
        "logged_at",
        *to_named_columns(flagged=f"risk_score >= {double(threshold)}"),
    )
    reports = salted_join(
        filter_conclusive_reports(feedback), audited, ["transaction_id"], "feedback_id"
    )
    report_struct = f"struct({', '.join(REPORT_ORDER)}, ground_truth_label)"
    label_aggs = {
        f"label_{days}": f"""max(IF(reported_at <= logged_at + INTERVAL {24 * days} HOURS, {report_struct}, NULL))
            .ground_truth_label"""
        for days in wait_days
    }
    labels_as_of = (
        reports.unionByName(audited, allowMissingColumns=True)
        .groupBy("transaction_id", "flagged")
        .agg(*to_named_columns(**label_aggs))
    )

    def build_counts_struct(days: int) -> str:
        counts = confusion_counts("flagged", f"label_{days}", f"1 - label_{days}")
        count_fields = ", ".join(f"{sql} AS {name}" for name, sql in counts.items())
        return f"struct({days} AS wait_days, count(*) AS n_audited, {count_fields})"

    counts_by_delay = labels_as_of.agg(
        *to_named_columns(waits=array(map(build_counts_struct, wait_days)))
    ).selectExpr("inline(waits)")
    return counts_by_delay.select(
        "wait_days",
        "n_audited",
        *to_named_columns(
            n_labelled="tp + fp + fn + tn",
            n_frauds="tp + fn",
            precision=RATES["precision"],
            recall=RATES["recall"],
        ),
    )


@dataclass(frozen=True)
class Scenario:
    """A candidate decision policy and its misclassification costs."""

    policy: Policy = Policy()
    costs: Costs = Costs()


def scenario_chunks(
    table: DataFrame, size: int = SCENARIOS_PER_PASS
) -> Iterator[dict[str, Scenario]]:
    """Yield scenarios keyed by name, in chunks of about ``size``. Null or non-finite settings use defaults."""

    def parse_settings(settings_cls: type, row: Mapping[str, float | None]):
        values = {field.name: row[field.name] for field in fields(settings_cls)}
        return settings_cls(
            **{k: v for k, v in values.items() if v is not None and math.isfinite(v)}
        )

    n_chunks = max(1, math.ceil(table.count() / size))
    for chunk in range(n_chunks):
        rows = table.filter(f"pmod(xxhash64(scenario), {n_chunks}) = {chunk}").collect()
        yield {
            row["scenario"]: Scenario(
                parse_settings(Policy, row), parse_settings(Costs, row)
            )
            for row in rows
        }


def filter_replayable(current_audit: DataFrame) -> DataFrame:
    """Return rows whose risk score can be recomputed; a null or non-finite anomaly score defaults to 0."""
    scored = current_audit.filter(is_finite("supervised_prob"))
    return with_sql_columns(scored, anomaly_score=finite_or("anomaly_score", 0.0))


def replay_scenarios(
    df: DataFrame, scenarios: Mapping[str, Scenario], risk: str | None = None
) -> DataFrame:
    """Apply every scenario to every row in one pass, and count decisions and errors per scenario.

    Uses the ``risk`` column if given, otherwise fuses the scores with each scenario's weights. A declined
    legitimate transaction is a false positive, and a fraud that is not declined is a false negative.
    """
    policies = [scenario.policy for scenario in scenarios.values()]
    costs = [scenario.costs for scenario in scenarios.values()]

    def lookup_by_scenario(values: Sequence[float]) -> str:
        return f"{double_array(values)}[place]"

    scenario_index_expr = f"explode(CAST({array(map(str, range(len(scenarios))))} AS array<int>)) AS place"
    weights = (
        lookup_by_scenario([policy.weights[i] for policy in policies]) for i in range(2)
    )
    scored = with_sql_columns(
        df.selectExpr("*", scenario_index_expr),
        risk=risk or combine_risk_scores("supervised_prob", "anomaly_score", *weights),
    )
    review_threshold = lookup_by_scenario(
        [policy.review_threshold for policy in policies]
    )
    decline_threshold = lookup_by_scenario(
        [policy.decline_threshold for policy in policies]
    )
    decisions = scored.select(
        "place",
        "is_fraud",
        *to_named_columns(
            decision=decision("risk", review_threshold, decline_threshold)
        ),
    )
    all_scenarios = df.sparkSession.sql(f"SELECT {scenario_index_expr}")
    counts = (
        decisions.unionByName(all_scenarios, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            *to_named_columns(
                scenario=f"CAST({array(map(text, scenarios))} AS array<string>)[place]",
                **decision_counts(),
                frauds_reviewed="count_if(is_fraud = 1 AND decision = 'REVIEW')",
                fp="count_if(is_fraud = 0 AND decision = 'DECLINE')",
                fn="count_if(is_fraud = 1 AND decision != 'DECLINE')",
            )
        )
    )
    fp_cost = lookup_by_scenario([c.fp_cost for c in costs])
    fn_cost = lookup_by_scenario([c.fn_cost for c in costs])
    return with_sql_columns(
        counts,
        total_cost=f"{fp_cost} * fp + {fn_cost} * fn",
        review_threshold=review_threshold,
        decline_threshold=decline_threshold,
    ).drop("place")


def backtest_thresholds(
    cohort: DataFrame, tuning_fraction: float = 0.7, costs: Costs = Costs()
) -> DataFrame:
    """Tune thresholds on the earlier rows, then evaluate tuned and default thresholds on the later holdout.

    ``cohort`` is read several times and should be materialized.
    """
    split_df = with_later_flag(cohort, "logged_at", "write_id", tuning_fraction)
    tuning_df = split_df.filter("NOT is_later").select(
        *to_named_columns(scenario="'tuned'", score="risk_score"), "is_fraud"
    )
    rates = rates_by_threshold(
        tuning_df, create_literal_df(cohort.sparkSession, scenario=["tuned"]), costs
    )
    recommended = recommend_thresholds(rates, ["scenario"]).first()
    tuned_policy = Policy(
        recommended["review_threshold"], recommended["decline_threshold"]
    )
    scenarios = {
        "default": Scenario(Policy(), costs),
        "tuned": Scenario(tuned_policy, costs),
    }
    return replay_scenarios(split_df.filter("is_later"), scenarios, risk="risk_score")


def sweep_fusion_weights(
    labelled: DataFrame,
    anomaly_pcts: Sequence[int],
    threshold: float,
    costs: Costs = Costs(),
) -> DataFrame:
    """Evaluate the fused risk score for each anomaly weight, given as a percentage."""
    exploded = labelled.selectExpr(
        "*", f"explode({array(map(str, anomaly_pcts))}) AS anomaly_pct"
    )
    weight = "(anomaly_pct / 100D)"
    fused = with_sql_columns(
        exploded,
        risk=combine_risk_scores(
            "supervised_prob", "anomaly_score", f"(1D - {weight})", weight
        ),
    )
    # Round so that scores differing only by floating-point operation order are treated as ties.
    cases = with_sql_columns(fused, score=round_exact("risk", 9))
    expected_groups = create_literal_df(labelled.sparkSession, anomaly_pct=anomaly_pcts)
    return evaluate(cases, ["anomaly_pct"], threshold, costs, expected_groups)


def confusion_counts_by_rule(
    labelled: DataFrame, flag_rules: Mapping[str, str]
) -> DataFrame:
    """Compute confusion counts for each rule, given as a named SQL predicate that flags rows."""

    def build_counts_struct(rule: str) -> str:
        counts = confusion_counts(flag_rules[rule], "is_fraud", "1 - is_fraud")
        count_fields = ", ".join(f"{sql} AS {name}" for name, sql in counts.items())
        return f"struct({text(rule)} AS flag_rule, {count_fields})"

    return labelled.agg(
        *to_named_columns(rules=array(map(build_counts_struct, flag_rules)))
    ).select(inline("rules"))


def decision_agreement(decisions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Count messages, in total and by label, for all nine pairs of ``live_decision`` and ``shadow_decision``."""
    decision_cols = ("live_decision", "shadow_decision")
    message_counts = decisions.groupBy("transaction_id", *decision_cols).agg(
        *to_named_columns(messages="count(*)")
    )
    all_pairs = create_literal_df(
        decisions.sparkSession,
        live_decision=[live for live in DECISIONS for _ in DECISIONS],
        shadow_decision=DECISIONS * len(DECISIONS),
    )
    labelled = with_labels(message_counts, feedback, "left").unionByName(
        all_pairs, allowMissingColumns=True
    )
    return labelled.groupBy(*decision_cols).agg(
        *to_named_columns(
            n_messages="coalesce(sum(messages), 0L)",
            n_frauds=sum_if("is_fraud = 1", "messages"),
            n_legitimate=sum_if("is_fraud = 0", "messages"),
        )
    )
