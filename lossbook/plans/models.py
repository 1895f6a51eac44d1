"""Modelling jobs for claim frequency, severity, reporting lag, closure and cause of loss."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import LOSS_RUN_EXTRACTED_AT, VALUATION_DATE
from lossbook.book import Book
from lossbook.job import job
from lossbook.models import (
    cause,
    closure,
    frequency,
    report_lag,
    severity,
    simulation,
    uncertainty,
)
from lossbook.models.holdout import is_held_out
from lossbook.sources.files import join_path
from lossbook.sources.inputs import read_input
from lossbook.sources.workspace import get_job_dir, store

log = logging.getLogger(__name__)

LAST_DAY_OF_LOSS_RUN = LOSS_RUN_EXTRACTED_AT.date() - timedelta(days=1)


@job
def fit_claim_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit claim frequency by line, segment and industry; write the factors and return the fitted cells."""
    book = Book.open(spark, data_dir, valuation_date)
    fit = frequency.fit_frequency(
        book.raw("policies"), book.claims(), book.raw("insureds"), valuation_date
    )
    store(fit.factors, get_job_dir(spark, output_dir, "frequency_model"), "factors")
    return fit.cells


@job
def credibility_frequency(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate credibility weights and blend each customer's claim frequency with the portfolio's."""
    book = Book.open(spark, data_dir, valuation_date)
    return frequency.credibility_frequency(
        book.raw("policies"), book.claims(), valuation_date
    )


@job
def forecast_monthly_claims(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Fit each line's seasonal claim rate, and forecast twelve months of claims on policies already written."""
    book = Book.open(spark, data_dir, valuation_date)
    return frequency.forecast_monthly_claims(
        book.raw("policies"), book.claims(), valuation_date
    )


@job
def fit_claim_severity(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Fit each line's lognormal claim severity and annual inflation, controlling for the mix of causes."""
    return severity.fit_severity(
        Book.open(spark, data_dir, valuation_date).claims(), valuation_date
    )


@job
def fit_report_lag(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Fit each line's reporting lag and estimate its ultimate claim count."""
    return report_lag.fit_report_lag(
        read_input(spark, data_dir, "claims"), valuation_date
    )


@job
def loss_ratio_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    redraws: int = 1_000,
    seed: int = 0,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Estimate a confidence interval for each line's yearly loss ratio, to separate deterioration from noise."""
    portfolio_df = Book.open(spark, data_dir, valuation_date).portfolio_view().rows
    return uncertainty.loss_ratio_interval(
        portfolio_df, ["line_of_business", "underwriting_year"], redraws, seed
    )


@job
def predict_claim_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_DAY_OF_LOSS_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit closure probability by claim age, and score the holdout claims.

    Saves the model along with its holdout error and that of the heuristic baseline.
    """
    job_dir = get_job_dir(spark, output_dir, "closure_model")
    cases_df = closure.prepare_closure_cases(
        read_input(spark, data_dir, "claims"), as_of
    )
    model_df = store(
        closure.fit_closure(cases_df.where(~is_held_out())), job_dir, "model"
    )
    scored_df = closure.predict_closure(cases_df.where(is_held_out()), model_df)
    log.info(
        "Closure on held-out claims: %s",
        store(closure.closure_errors(scored_df), job_dir, "scores").first().asDict(),
    )
    return scored_df.select("claim_id", "age_days", "closed", "closure_probability")


@job
def impute_cause_of_loss(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a cause-of-loss classifier on handlers' notes, and score unlabelled and holdout claims.

    Saves the model, its predictions and its holdout accuracy.
    """
    job_dir = get_job_dir(spark, output_dir, "cause_model")
    role = (
        F.when(F.col("cause_of_loss").isNull(), "missing")
        .when(is_held_out(), "holdout")
        .otherwise("training")
    )
    claims_df = read_input(spark, data_dir, "claims").withColumn("role", role)
    model = cause.fit_cause(claims_df.where(F.col("role") == "training"))
    if model is not None:
        model.write().overwrite().save(join_path(job_dir, "model"))

    predictions_df = cause.predict_cause(
        claims_df.where(F.col("role") != "training"), model
    )
    output_columns = [
        "claim_id",
        "role",
        "cause_of_loss",
        "predicted_cause",
        "confidence",
    ]
    scored_df = store(predictions_df.select(*output_columns), job_dir, "causes")
    log.info(
        "Cause on held-out claims: %s",
        store(cause.cause_accuracy(scored_df), job_dir, "scores").first().asDict(),
    )
    return scored_df


@job
def simulate_loss_run(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a reproducible loss run for the policies, with seasonality, reporting lags and rare catastrophes.

    The output overwrites ``claims.parquet`` in the job directory and can be used as the claims input table.
    """
    simulated_df = simulation.simulate_loss_run(
        read_input(spark, data_dir, "policies"), valuation_date, seed
    )
    stored_df = store(
        simulated_df,
        get_job_dir(spark, output_dir, "simulated_loss_run"),
        "claims.parquet",
    )
    return stored_df.select(
        "policy_id",
        "claim_no",
        "line_of_business",
        "loss_date",
        "report_date",
        "incurred_loss",
    )
