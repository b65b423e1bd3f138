"""Jobs that fit search settings to relevance judgments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double
from termweave.functions.vectors import has_weight_label
from termweave.jobs.corpora import BOOKS_SPEC, get_result_table
from termweave.jobs.relevance import IS_RELEVANT, build_judged_pairs, score_judged_pairs
from termweave.operators.fulltext import TERM_LISTS
from termweave.operators.regression import LogisticFit, fit_logistic, fit_non_negative
from termweave.settings import DEFAULT_SETTINGS
from termweave.sources.workspace import materialize_with_metrics

SCORE_WEIGHT_PENALTY = 0.0005
RANK_WEIGHT_PENALTY = 0.001
N_FOLDS = 5
LEARNED_PROFILE = "learned"


def learn_score_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the two hybrid score weights by logistic regression on binary relevance labels.

    The weights are saved as the 'learned' profile in the ``learned_profiles`` table, which ``load_settings``
    reads. Unless there are both relevant and non-relevant pairs, no model is fitted and the result is empty.
    """
    features = ["text_rank", "similarity"]
    pairs, counts = materialize_with_metrics(
        score_judged_pairs(spark, data_dir).selectExpr(
            *features, f"{IS_RELEVANT} AS relevant"
        ),
        n_pairs="count(*)",
        n_relevant="count_if(relevant)",
    )
    can_fit = 0 < counts["n_relevant"] < counts["n_pairs"]
    fit = (
        fit_logistic(pairs, features, "relevant", SCORE_WEIGHT_PENALTY)
        if can_fit
        else LogisticFit([0, 0, 0], 0)
    )
    fit_values = zip(
        ("intercept", "fts_weight", "trigram_weight", "log_loss"),
        [*fit.coefficients, fit.log_loss],
    )
    model = spark.range(0, int(can_fit), 1, 1).selectExpr(
        f"{counts['n_pairs']}L AS n_pairs",
        f"{counts['n_relevant']}L AS n_relevant",
        *(f"{double(value)} AS {name}" for name, value in fit_values),
    )
    if can_fit:
        profile = model.select(
            F.lit(LEARNED_PROFILE), F.to_json(F.struct("fts_weight", "trigram_weight"))
        )
        get_result_table(spark, "learned_profiles", out_dir).replace(
            profile.toDF("profile", "settings")
        )
    return model


def learn_rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each weight label's contribution to the grade, as a coefficient and as a ratio to the largest one.

    The feature for a label is the fraction of query terms that occur in the book with that label.
    """
    weight_labels = sorted(set(BOOKS_SPEC.weights.values()))
    feature_exprs = (
        f"size(filter(lists, listed -> {has_weight_label('listed', label)})) / greatest(size(terms), 1) AS {label}"
        for label in weight_labels
    )
    pairs = build_judged_pairs(spark, data_dir).selectExpr(
        "grade", "terms", f"{TERM_LISTS} AS lists"
    )
    coefficients = (
        fit_non_negative(
            pairs.selectExpr("grade", *feature_exprs),
            weight_labels,
            "grade",
            RANK_WEIGHT_PENALTY,
        )
        or []
    )
    map_entries = ", ".join(
        f"'{label}', {double(value)}"
        for label, value in zip(weight_labels, coefficients)
    )
    return spark.sql(
        f"""SELECT *, try_divide(coefficient, {double(max(coefficients, default=0))}) AS multiplier
        FROM explode(CAST(map({map_entries}) AS map<string, double>)) AS learned(letter, coefficient)"""
    )


def _f1_score(split: str) -> Sql:
    return (
        f"coalesce(try_divide(2 * {split}_right, {split}_found + {split}_relevant), 0D)"
    )


def learn_trigram_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the trigram threshold: maximize F1 on the training folds and evaluate on the held-out fold.

    Each pair is reduced to the highest integer percentage threshold at which it still matches, so every step
    after the first aggregation runs on a fixed-size histogram.
    """
    max_threshold_expr = "if(by_text, 100, 100 * n_shared div greatest(n_trigrams + size(asked) - n_shared, 1))"
    histogram = (
        build_judged_pairs(spark, data_dir)
        .selectExpr(
            f"int(pmod(book_id, {N_FOLDS})) AS fold",
            f"{max_threshold_expr} AS reach",
            f"{IS_RELEVANT} AS relevant",
        )
        .groupBy("fold", "reach", "relevant")
        .count()
        .union(spark.range(0, N_FOLDS, 1, 1).selectExpr("int(id)", "0L", "false", "0L"))
    )
    count_conditions = {
        "found": "reach >= percent",
        "relevant": "relevant",
        "right": "relevant AND reach >= percent",
    }
    selection_key = "struct(train_f1, percent)"
    return (
        histogram.selectExpr("*", "explode(sequence(1, 100)) AS percent")
        .groupBy("fold", "percent")
        .agg(
            F.expr("sum(count) AS n_test"),
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS test_{name}")
                for name, condition in count_conditions.items()
            ),
        )
        .selectExpr(
            "*",
            *(
                f"sum(test_{n}) OVER (PARTITION BY percent) - test_{n} AS train_{n}"
                for n in count_conditions
            ),
        )
        .selectExpr(
            "fold",
            "percent",
            "n_test",
            f"{_f1_score('train')} AS train_f1",
            f"{_f1_score('test')} AS test_f1",
        )
        .groupBy("fold")
        .agg(
            F.expr(f"max_by(percent, {selection_key}) AS threshold_percent"),
            F.expr("max(train_f1) AS train_f1"),
            F.expr(f"max_by(test_f1, {selection_key}) AS test_f1"),
            F.expr(
                f"max(if(percent = {round(DEFAULT_SETTINGS.trigram_threshold * 100)}, test_f1, NULL)) AS default_f1"
            ),
            F.expr("max(n_test) AS n_test"),
        )
    )


JOBS = (learn_score_weights, learn_rank_weights, learn_trigram_threshold)
