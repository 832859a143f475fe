"""Customer spend and churn prediction from historical recency, frequency and spend.

Models are trained on one period and tested on the next, so the test error reflects out-of-time performance.
"""

from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    sqrt,
)

from tillroll.errors import SettingsError
from tillroll.functions import clock
from tillroll.operators import history, rfm
from tillroll.runtime.checkpoints import materialize_observing
from tillroll.sources.schemas import LOG_FEATURES, RFM_METRICS

# Spend above exp(_MAX_LOG_SPEND) overflows the money type. Capping here keeps predictions finite.
_MAX_LOG_SPEND = 78.0

# L2 penalty for the churn model, divided by the training row count. It stabilizes small datasets and is
# negligible on large ones.
_RIDGE_PENALTY = 1.5


class TrainTestSplit(NamedTuple):
    """Customer features at two cutoffs, labelled with ``actual_spend`` and ``churned`` for the next period."""

    training: DataFrame
    test: DataFrame
    training_rows: int


class Forecast(NamedTuple):
    """Test set predictions and error metrics. ``model`` is None if the training set is empty."""

    model: PipelineModel | None
    predictions: DataFrame
    error: DataFrame


def build_train_test_split(
    lines_df: DataFrame, horizon_days: int = 90
) -> TrainTestSplit:
    """Split by time: test on the last ``horizon_days`` and train on the preceding period of equal length."""
    if horizon_days < 1:
        raise SettingsError(
            f"The horizon must be at least one day, not {horizon_days}."
        )
    # The cutoffs depend on the latest date. Observing it while aggregating the lines avoids a second scan.
    orders_df, order_stats = materialize_observing(
        rfm.compute_order_totals(lines_df, col("invoice_date").alias("time")),
        latest=F.max("time").cast("string"),
    )
    reference_time = clock.timestamp_ntz_lit(
        order_stats.latest or clock.PLACEHOLDER_TIMESTAMP
    ) + clock.day_interval(1)
    cutoffs = [
        reference_time - clock.day_interval(periods * horizon_days)
        for periods in (2, 1, 0)
    ]
    is_training, is_test = (col("cutoff") == cutoff for cutoff in cutoffs[:2])

    # Labels come from the change in a customer's running totals between one cutoff and the next.
    customer_window = Window.partitionBy("customer_id").orderBy("cutoff")
    label_cols = {
        "actual_spend": lead("monetary").over(customer_window) - col("monetary"),
        "churned": lead("last_purchase").over(customer_window) < col("cutoff"),
    }
    labelled_df = (
        history.build_timeline(orders_df, cutoffs)
        .metrics_at(cutoffs)
        .withColumns(label_cols)
    )
    examples_df, observed = materialize_observing(
        rfm.with_log_features(labelled_df.filter(is_training | is_test)),
        training=count_if(is_training),
    )
    return TrainTestSplit(
        examples_df.filter(is_training), examples_df.filter(is_test), observed.training
    )


def forecast_spend(examples: TrainTestSplit) -> Forecast:
    """Predict log spend by linear regression on the log features and report RMSE on the log scale."""
    label = log1p("actual_spend")
    prediction = expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_SPEND)))
    model, predictions_df = _fit_and_predict(
        examples, LinearRegression(), label, "predicted_spend", prediction
    )
    residual = log1p("predicted_spend") - label
    return Forecast(
        model,
        predictions_df.select(
            "customer_id", *RFM_METRICS, "actual_spend", "predicted_spend"
        ),
        predictions_df.agg(
            count("*").alias("examples"),
            sqrt(avg(residual * residual)).alias("log_rmse"),
        ),
    )


def forecast_churn(examples: TrainTestSplit) -> Forecast:
    """Predict churn (no purchases) by logistic regression on the log features and report the Brier score."""
    label = col("churned").cast("double")
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY / max(1, examples.training_rows)
    )
    prediction = vector_to_array(col("probability"))[1]
    model, predictions_df = _fit_and_predict(
        examples, estimator, label, "churn_probability", prediction
    )
    residual = col("churn_probability") - label
    return Forecast(
        model,
        predictions_df.select(
            "customer_id", *RFM_METRICS, "churned", "churn_probability"
        ),
        predictions_df.agg(
            count("*").alias("examples"), avg(residual * residual).alias("brier_score")
        ),
    )


def _fit_and_predict(
    examples: TrainTestSplit,
    estimator: Estimator,
    label: Column,
    output_col: str,
    prediction: Column,
) -> tuple[PipelineModel | None, DataFrame]:
    if not examples.training_rows:
        return None, examples.test.withColumn(output_col, lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=list(LOG_FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(
        examples.training.withColumn("label", label)
    )
    return model, model.transform(examples.test).withColumn(output_col, prediction)
