"""Apply fitted models to a ``features`` column. No shuffle is needed, so this works for both batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paysieve.functions.literals import with_sql_columns, double, double_array
from paysieve.functions.numeric import snap_to_zero
from paysieve.models.classifiers import Classifier
from paysieve.models.detector import AnomalyDetector
from paysieve.models.trees import Tree, ensemble_sums, shapley_values


def with_scores(
    df: DataFrame,
    models: Mapping[str, Sequence[Classifier]],
    detector: AnomalyDetector | None = None,
) -> DataFrame:
    """Add a column named after each model, holding the mean fraud probability of its classifiers.

    ``<name>_margin`` is the margin of the model's first classifier. Passing a detector adds ``raw_score`` and
    ``anomaly_score``. All trees are evaluated in a single Python UDF call, which is skipped if there are no trees.
    """
    ensembles: list[Sequence[Tree]] = []

    def register_ensemble(trees: Sequence[Tree]) -> str:
        ensembles.append(trees)
        return f"_tree_sums[{len(ensembles) - 1}]"

    margin_exprs, score_exprs = {}, {}
    for name, classifiers in models.items():
        probability_exprs = []
        for fold_index, classifier in enumerate(classifiers):
            margin_col = f"_{name}_{fold_index}"
            margin_exprs[margin_col] = classifier.linear_margin("features")
            if classifier.trees:
                margin_exprs[margin_col] += f" + {register_ensemble(classifier.trees)}"
            probability_exprs.append(classifier.calibrator.apply(margin_col))
        score_exprs[name] = (
            f"({' + '.join(probability_exprs)}) / {len(probability_exprs)}"
        )
        score_exprs[f"{name}_margin"] = snap_to_zero(f"_{name}_0")
    if detector is not None:
        margin_exprs["_raw"] = detector.raw_score(register_ensemble(detector.trees))
        score_exprs.update(
            raw_score="_raw", anomaly_score=detector.anomaly_score("_raw")
        )
    if ensembles:
        df = df.withColumn("_tree_sums", ensemble_sums(ensembles))
    return with_sql_columns(with_sql_columns(df, **margin_exprs), **score_exprs).drop(
        "_tree_sums", *margin_exprs
    )


def with_contributions(
    df: DataFrame, classifier: Classifier, background: Sequence[float] | None = None
) -> DataFrame:
    """Add ``contributions``: each feature's exact Shapley value for the classifier's margin.

    Tree models use their training data as the baseline. Linear models use
    ``background``, the feature means of typical traffic.
    """
    if classifier.trees:
        return df.withColumn("contributions", shapley_values(classifier.trees))
    if background is None:
        raise ValueError(
            "explaining a linear model needs the mean features of typical traffic"
        )
    weights, means, scales = map(
        double_array, (classifier.weights, background, classifier.spreads)
    )
    contribution_expr = f"{weights}[i] * (x - {means}[i]) / {scales}[i]"
    return with_sql_columns(
        df, contributions=f"transform(features, (x, i) -> {contribution_expr})"
    )


def with_margin_breakdown(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a tree model's ``base_value`` and ``contributions``, and the ``margin`` they sum to."""
    base_value = classifier.intercept + sum(
        tree.mean_output for tree in classifier.trees
    )
    explained_df = with_scores(
        with_contributions(df, classifier), {"_model": [classifier]}
    )
    explained_df = with_sql_columns(
        explained_df,
        base_value=snap_to_zero(double(base_value)),
        margin="_model_margin",
    )
    return explained_df.drop("_model", "_model_margin")
