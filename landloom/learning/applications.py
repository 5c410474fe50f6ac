"""Predictive models for permit applications, trained on those received before a cutoff date.

Each saved model includes its feature extraction, so it can score raw permit rows. Features are tokens
such as 'office=North'. The vocabulary keeps every training token, and unseen tokens are ignored at
inference time. If the training set is empty, the model returns a constant prediction.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from landloom.functions import text
from landloom.functions.sqltext import literal
from landloom.learning.models import save_model
from landloom.plans.permits.workload import DECISION_DAYS
from landloom.sources.datasets import read_table

TRAINING_CUTOFF_DATE = date(2023, 1, 1)

# Features available when an application is received. Area is bucketed on a log scale.
FEATURES_AT_RECEIPT = {
    "type": "authorization_type",
    "business": "business_area",
    "property": "property_subclass",
    "office": "organization_unit_name",
    "area": "floor(2 * ln(1 + IF(harvest_area > 0, harvest_area, NULL)))",
    "online": "nrsos_smart_form_id IS NOT NULL",
}

_MAX_VOCAB_SIZE = 2**31 - 1
_L2_PENALTY = 1e-3


def _add_column_stage(column_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")


def _fit_pipeline(
    train_df: DataFrame,
    features: list[tuple[str, str]],
    estimator: Estimator,
    output_expr: str,
    default_expr: str,
) -> PipelineModel:
    if train_df.isEmpty():
        return PipelineModel([_add_column_stage(default_expr)])
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE, binary=True
    )
    model = Pipeline(
        stages=[
            _add_column_stage(f"array({tokens}) AS tokens"),
            vectorizer,
            estimator,
            _add_column_stage(output_expr),
        ]
    ).fit(train_df)
    if isinstance(predictor := model.stages[2], LogisticRegressionModel):
        # Drop the training summary: it references the SparkSession, which can't be sent to executors for scoring.
        predictor._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def train_decision_days(permits: DataFrame) -> PipelineModel:
    """Train a linear model that adds ``predicted_days``. The label is log-transformed, so it targets the median."""
    train_df = permits.selectExpr("*", f"log1p({DECISION_DAYS}) AS label").where(
        "label IS NOT NULL"
    )
    regressor = LinearRegression(solver="l-bfgs", regParam=_L2_PENALTY, tol=1e-4)
    days_expr = "greatest(0D, expm1(prediction)) AS predicted_days"
    return _fit_pipeline(
        train_df,
        list(FEATURES_AT_RECEIPT.items()),
        regressor,
        days_expr,
        "0D AS predicted_days",
    )


def train_rejection(permits: DataFrame) -> PipelineModel:
    """Train a logistic regression model that adds ``risk``, the probability of rejection."""
    train_df = permits.where("app_decision_date IS NOT NULL").selectExpr(
        "*", "double(rejected_date IS NOT NULL) AS label"
    )
    classifier = LogisticRegression(family="binomial", regParam=_L2_PENALTY, tol=1e-4)
    # Spark SQL can't index an ML vector directly, so parse its string representation.
    risk_expr = "from_json(string(probability), 'array<double>')[1] AS risk"
    return _fit_pipeline(
        train_df,
        list(FEATURES_AT_RECEIPT.items()),
        classifier,
        risk_expr,
        "0.5D AS risk",
    )


def _region_index_exprs(regions: list[str]) -> tuple[str, str]:
    """Return SQL expressions for the region array and the 0-based index of a permit's declared region."""
    names = f"CAST(array({', '.join(map(literal, regions))}) AS array<string>)"
    normalized = f"transform({names}, _name -> {text.normalize_label('_name')})"
    return (
        names,
        f"int(nullif(array_position({normalized}, {text.normalize_label('ats_region_name')}), 0) - 1)",
    )


def train_declared_region(permits: DataFrame, regions: list[str]) -> PipelineModel:
    """Train a classifier that adds ``predicted_region`` from the handling office, business area and locations."""
    observed_regions = (
        permits.selectExpr(f"{_region_index_exprs(regions)[1]} AS position")
        .dropna()
        .distinct()
        .collect()
    )
    names, region_index = _region_index_exprs(
        [regions[row.position] for row in sorted(observed_regions)]
    )
    train_df = permits.selectExpr("*", f"double({region_index}) AS label").where(
        "label IS NOT NULL"
    )
    features = [("office", "organization_unit_name"), ("business", "business_area")]
    features += [
        ("place", text.normalize_label(column))
        for column in ("location", "project_location")
    ]
    region_expr = f"{names}[int(prediction)] AS predicted_region"
    return _fit_pipeline(
        train_df,
        features,
        NaiveBayes(smoothing=0.3),
        region_expr,
        "string(NULL) AS predicted_region",
    )


def predict_decision_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train and save the days-to-decision model, then score applications received on or after ``cutoff``."""
    permits = read_table(spark, data_dir, "permits")
    model = train_decision_days(permits.where(f"received_date < DATE'{cutoff}'"))
    save_model(spark, model, output_dir, "decision_days_model")
    return model.transform(
        permits.where(f"received_date >= DATE'{cutoff}'")
    ).selectExpr(
        "permit_id",
        "received_date",
        f"{DECISION_DAYS} AS actual_days",
        "predicted_days",
    )


def predict_rejection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train and save the rejection model, then score applications received on or after ``cutoff``."""
    permits = read_table(spark, data_dir, "permits")
    model = train_rejection(permits.where(f"received_date < DATE'{cutoff}'"))
    save_model(spark, model, output_dir, "rejection_model")
    return model.transform(
        permits.where(f"received_date >= DATE'{cutoff}'")
    ).selectExpr(
        "permit_id",
        "received_date",
        "IF(app_decision_date IS NULL, NULL, rejected_date IS NOT NULL) AS rejected",
        "risk",
    )


def impute_declared_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train on permits received before ``cutoff`` that declare a region, then predict the region for the rest."""
    permits = read_table(spark, data_dir, "permits")
    regions_df = read_table(spark, data_dir, "boundaries").where("layer = 'region'")
    regions = sorted(
        row.region_name for row in regions_df.select("region_name").distinct().collect()
    )
    names, region_index = _region_index_exprs(regions)
    is_training_row = f"(received_date < DATE'{cutoff}' AND {region_index} IS NOT NULL)"
    model = train_declared_region(permits.where(is_training_row), regions)
    save_model(spark, model, output_dir, "declared_region_model")
    return model.transform(permits.where(f"{is_training_row} IS NOT TRUE")).selectExpr(
        "permit_id",
        "received_date",
        f"{names}[{region_index}] AS known_region",
        "predicted_region",
    )
