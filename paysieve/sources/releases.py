"""Load model releases from the model tables, or save and load them as a directory of JSON documents.

A release's size depends on its hyperparameters, such as tree count and depth, not on the data volume.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from paysieve.functions.literals import text
from paysieve.models.calibrators import IsotonicCalibrator
from paysieve.models.classifiers import Classifier
from paysieve.models.detector import AnomalyDetector
from paysieve.models.release import ModelRelease
from paysieve.models.trees import Tree
from paysieve.operators.features import FEATURES, AmountStats
from paysieve.runtime import run_concurrently, map_concurrently
from paysieve.settings import Policy
from paysieve.sources import files
from paysieve.sources.outputs import publish_documents, read_documents
from paysieve.sources.tables import read_table, table_path

LIVE_RELEASE = "linear_r3"
SHADOW_RELEASE = "boosted_r4"


def _parse_amount_stats(release_record: Mapping) -> AmountStats | None:
    stats = [release_record[f"amount_{name}"] for name in ("mean", "median", "iqr")]
    return None if None in stats else AmountStats(*stats)


def _build_release(
    release_record: Mapping, folds: Sequence[Mapping], trees: Sequence[Mapping]
) -> ModelRelease:
    version = release_record["model_version"]
    ensembles = defaultdict(list)
    for tree in sorted(trees, key=lambda tree: tree["tree_no"]):
        if tree["model_version"] == version:
            ensembles[tree["tree_kind"], tree["fold_no"]].append(Tree.from_record(tree))
    classifiers = [
        Classifier(
            fold["intercept"],
            fold["centers"],
            fold["spreads"],
            fold["weights"],
            ensembles["classifier", fold["fold_no"]],
            IsotonicCalibrator(fold["knot_margins"], fold["knot_probs"]),
        )
        for fold in sorted(folds, key=lambda fold: fold["fold_no"])
        if fold["model_version"] == version
    ]
    if not all(classifier.weights or classifier.trees for classifier in classifiers):
        raise LookupError(
            f"a classifier of release {version} has neither weights nor trees"
        )
    detector = None
    if isolation_trees := ensembles["detector", 0]:
        detector = AnomalyDetector(
            isolation_trees,
            release_record["path_norm"],
            release_record["anomaly_low"],
            release_record["anomaly_high"],
        )
    return ModelRelease(
        _parse_amount_stats(release_record),
        classifiers,
        detector,
        metadata={"model_name": version},
    )


def read_releases(
    spark: SparkSession, data_dir: str, *versions: str
) -> list[ModelRelease]:
    """Read the given releases from the model tables, in order, or all releases if none are specified."""

    def read_records(table_name: str) -> list[dict]:
        if table_name == "model_trees" and not files.exists(
            spark, table_path(data_dir, table_name)
        ):
            return []
        version_filter = (
            f"model_version IN ({', '.join(map(text, versions))})"
            if versions
            else "true"
        )
        return (
            read_table(spark, data_dir, table_name)
            .filter(version_filter)
            .toArrow()
            .to_pylist()
        )

    release_records, folds, trees = map_concurrently(
        read_records, ("model_releases", "model_folds", "model_trees")
    )
    records_by_version = {record["model_version"]: record for record in release_records}
    if missing := [
        version for version in versions if version not in records_by_version
    ]:
        raise LookupError(f"there is no release {', '.join(missing)}")
    return [
        _build_release(records_by_version[version], folds, trees)
        for version in versions or sorted(records_by_version)
    ]


def read_amount_stats(
    spark: SparkSession, data_dir: str, version: str
) -> AmountStats | None:
    """Read a release's amount statistics from the model tables, or return ``None`` if they are unavailable."""
    release_record = (
        read_table(spark, data_dir, "model_releases")
        .filter(f"model_version = {text(version)}")
        .first()
    )
    return release_record and _parse_amount_stats(release_record)


def read_descriptions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the non-null feature descriptions used as reason text, or an empty dict if there is no catalog."""
    if not files.exists(spark, table_path(data_dir, "feature_catalog")):
        return {}
    catalog_df = read_table(spark, data_dir, "feature_catalog").filter(
        "description IS NOT NULL"
    )
    return dict(catalog_df.select("feature", "description").collect())


def _serialize_release(release: ModelRelease) -> dict:
    """Serialize everything that determines a release's scores and decisions."""
    return {
        "classifiers": [classifier.to_record() for classifier in release.classifiers],
        "detector": release.detector and release.detector.to_record(),
        "amount_figures": asdict(release.amount_figures),
        "feature_names": release.feature_names,
        "policy": release.policy and asdict(release.policy),
    }


def save_release(
    spark: SparkSession,
    release: ModelRelease,
    path: str,
    uncalibrated: Classifier | None = None,
) -> None:
    """Publish a release at ``path`` and verify that it round-trips exactly.

    Previous releases at that path are retained but no longer loaded.
    """
    documents = _serialize_release(release)
    uncalibrated_record = uncalibrated and uncalibrated.to_record()
    publish_documents(
        spark,
        path,
        **documents,
        uncalibrated=uncalibrated_record,
        metadata=release.metadata or None,
    )
    if json.dumps(_serialize_release(load_release(spark, path))) != json.dumps(
        documents
    ):
        raise OSError(f"the release at {path} does not load as it was saved")


def load_release(spark: SparkSession, path: str) -> ModelRelease:
    """Load the latest release published at ``path``. Only classifiers and amount statistics are required."""
    documents = read_documents(spark, path)
    stats_record = documents.get("amount_figures")
    detector_record = documents.get("detector")
    return ModelRelease(
        stats_record and AmountStats(**stats_record),
        [Classifier.from_record(record) for record in documents.get("classifiers", ())],
        detector_record and AnomalyDetector.from_record(detector_record),
        tuple(documents.get("feature_names", FEATURES)),
        documents.get("metadata", {}),
        Policy(**documents["policy"]) if "policy" in documents else None,
    )


def resolve_release(
    spark: SparkSession, data_dir: str, name_or_path: str
) -> ModelRelease:
    """Load a published release if ``name_or_path`` contains a slash; otherwise read it from the model tables."""
    return (
        load_release(spark, name_or_path)
        if "/" in name_or_path
        else read_releases(spark, data_dir, name_or_path)[0]
    )


def resolve_release_with_descriptions(
    spark: SparkSession, data_dir: str, name_or_path: str
) -> tuple[ModelRelease, dict[str, str]]:
    """Return the release from ``resolve_release`` and the feature descriptions used to explain its decisions."""
    release, descriptions = run_concurrently(
        lambda: resolve_release(spark, data_dir, name_or_path),
        lambda: read_descriptions(spark, data_dir),
    )
    return release, descriptions
