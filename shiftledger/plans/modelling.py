"""Jobs that persist models and summaries for later use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.analytics.sketches import (
    estimate_headcount_by_period,
    build_headcount_sketches,
)
from shiftledger.learning.overtime_risk import predict_overtime
from shiftledger.learning.shift_patterns import cluster_employees, describe_clusters
from shiftledger.plans import derived
from shiftledger.plans.outputs import resolve_output_path, overwrite_table
from shiftledger.sources.inputs import Inputs


def estimate_headcount(inputs: Inputs, output: str) -> DataFrame:
    """Write sketches per station and month to ``headcount_summaries`` and use them to estimate headcount per period."""
    sketches = build_headcount_sketches(derived.build_classified_lines(inputs))
    return estimate_headcount_by_period(
        overwrite_table(
            sketches, resolve_output_path(inputs, output, "headcount_summaries")
        )
    )


def find_shift_patterns(inputs: Inputs, output: str) -> DataFrame:
    """Write each cluster's mean profile and size to ``shift_patterns`` and return the employees' cluster assignments."""
    cluster_assignments = cluster_employees(inputs.history)
    overwrite_table(
        describe_clusters(cluster_assignments),
        resolve_output_path(inputs, output, "shift_patterns"),
    )
    return cluster_assignments.drop("profile")


def score_overtime_risk(inputs: Inputs, output: str, cutoff: date) -> DataFrame:
    """Train a model on the days before ``cutoff``, save it as ``overtime_model`` and score the remaining days."""
    return predict_overtime(
        derived.build_classified_lines(inputs),
        cutoff,
        resolve_output_path(inputs, output, "overtime_model"),
    )
