"""Department suggestions for job titles that match no rule.

A naive Bayes model is trained on the lines that the rules do classify. Its features are the title's
character trigrams, which are robust to typos, and the department distribution of the cost centre.
The model is a pair of count tables that are joined to the titles, so it scales with the data. Its
statistics are arrays with one entry per department, and a line's ``label`` is its department's index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.text import squish
from shiftledger.operators.classification import map_title_to_department
from shiftledger.operators.relational import filter_not_null, null_safe_join
from shiftledger.rules import TitleRule
from shiftledger.storage.scratch import materialize

# A title's trigrams overlap, so together they count as only this many independent features.
_EFFECTIVE_FEATURES_PER_TITLE = 8
# Probability that an employee's department is independent of their cost centre.
_SMOOTHING_WEIGHT = 0.1


def _explode_title_features(titles: DataFrame) -> DataFrame:
    trigrams = F.regexp_extract_all(
        F.concat(F.lit(" "), "title", F.lit(" ")), F.lit("(?s)(?=(...))")
    )
    return titles.withColumn("piece", F.explode(F.array_distinct(trigrams)))


def _count_lines_with_label(label: int) -> Column:
    return F.expr(f"sum(if(label = {label}, line_count, 0))")


def _label_shares(labels: range) -> Column:
    """Return the fraction of a group's lines that belong to each department."""
    return F.array(
        *[_count_lines_with_label(label) / F.sum("line_count") for label in labels]
    )


def _compute_title_log_likelihoods(
    labelled: DataFrame, titles: DataFrame, prior: Column, labels: range
) -> DataFrame:
    """Compute each title's mean trigram log likelihood per department, up to a constant."""
    examples = labelled.groupBy("title", "label").agg(
        F.sum("line_count").alias("line_count")
    )
    trigram_counts = (
        _explode_title_features(examples)
        .groupBy("piece")
        .agg(F.array(*map(_count_lines_with_label, labels)).alias("lines"))
    )
    matched_trigrams = null_safe_join(
        _explode_title_features(titles),
        trigram_counts.withColumn("prior", prior),
        ["piece"],
    )
    log_likelihoods = [
        F.expr(f"avg(ln(lines[{label}] / prior[{label}] + 1))") for label in labels
    ]
    return matched_trigrams.groupBy("title").agg(
        F.array(*log_likelihoods).alias("evidence")
    )


def _log_score(label: int) -> Column:
    """Return a department's unnormalised log posterior given the title and cost centre. Either may be missing."""
    prior, cost_centre_share, log_likelihood = (
        F.get(name, label) for name in ("prior", "colleagues", "evidence")
    )
    smoothed_share = _SMOOTHING_WEIGHT * prior + (1 - _SMOOTHING_WEIGHT) * F.coalesce(
        cost_centre_share, prior
    )
    return _EFFECTIVE_FEATURES_PER_TITLE * F.coalesce(
        log_likelihood, F.lit(0.0)
    ) + F.log(smoothed_share)


def suggest_departments(
    lines: DataFrame, title_rules: Sequence[TitleRule] = rules.TIMECARD_TITLE_RULES
) -> DataFrame:
    """Return the most likely department and its probability for each unclassified title and cost centre."""
    departments = list(dict.fromkeys(rule.department for rule in title_rules))
    labels = range(len(departments))
    label = (
        F.array_position(
            F.lit(departments), map_title_to_department(F.col("job_desc"), title_rules)
        )
        - 1
    )
    title_counts = (
        filter_not_null(lines, "job_desc")
        .groupBy("job_desc", "dept")
        .agg(F.count("*").alias("line_count"))
    )
    title_counts = materialize(
        title_counts.withColumns(
            {"label": label, "title": F.upper(squish("job_desc"))}
        ),
        "titles",
    )
    labelled = title_counts.filter("label IS NOT NULL")
    unlabelled = title_counts.filter("label IS NULL")

    # Departments with no labelled lines get a null prior, and therefore a null score.
    prior = labelled.agg(F.transform(_label_shares(labels), F.nullifzero)).scalar()
    log_likelihoods = _compute_title_log_likelihoods(
        labelled, unlabelled.select("title").distinct(), prior, labels
    )
    cost_centre_shares = labelled.groupBy("dept").agg(
        _label_shares(labels).alias("colleagues")
    )
    features = null_safe_join(
        null_safe_join(unlabelled, log_likelihoods, ["title"], "left"),
        cost_centre_shares,
        ["dept"],
        "left",
    )
    scored = features.withColumn("prior", prior).withColumn(
        "scores", F.array(*map(_log_score, labels))
    )

    max_score = F.array_max("scores")
    suggestion = F.get(
        F.lit(departments), F.array_position("scores", max_score).cast("int") - 1
    )
    softmax_denominator = F.aggregate(
        F.array_compact("scores"),
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - max_score),
    )
    confidence = F.try_divide(F.lit(1.0), softmax_denominator)
    return scored.select(
        "job_desc",
        "dept",
        "line_count",
        suggestion.alias("suggested_department"),
        confidence.alias("confidence"),
    )
