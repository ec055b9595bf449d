"""Forecast each pair's next daily move, defined as its absolute daily return.

To capture volatility clustering, the log move is regressed on its trailing weekly, monthly and expanding means for
the pair. The log transform limits the influence of bad ticks. The intercept is then set to the median residual,
because the median minimises absolute error.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.prices.daily import daily_returns, daily_window
from tickweave.session import materialize
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "move_forecast_model"
ERRORS_TABLE = "move_forecast_errors"
MIN_PRIOR_MOVES = 7

# Added to each move before the log transform to avoid log(0) on days with no price change.
MOVE_FLOOR = 0.001

# Start of each feature's window frame, as a row offset from the current row.
LOOKBACKS = {"week": -7, "month": -30, "past": Window.unboundedPreceding}


@dataclass(frozen=True)
class MoveModel:
    """Regression coefficients. The defaults, used without training data, predict the historical mean log move."""

    week: float = 0.0
    month: float = 0.0
    past: float = 1.0
    intercept: float = 0.0

    @classmethod
    def train(cls, train_df: DataFrame) -> "MoveModel":
        """Fit the model, rounding coefficients to six decimals so they do not depend on summation order."""
        if train_df.isEmpty():
            return cls()
        assembled_df = VectorAssembler(
            inputCols=list(LOOKBACKS), outputCol="features"
        ).transform(train_df)
        lr_model = LinearRegression(
            labelCol="log_move", regParam=0.01, solver="normal"
        ).fit(assembled_df)
        weights = dict(
            zip(
                LOOKBACKS,
                lr_model.coefficients.toArray().round(6).tolist(),
                strict=True,
            )
        )
        # Rounding to two decimals reduces the residuals' cardinality, which keeps the exact median cheap.
        residual = F.round(F.col("log_move") - cls(**weights).log_move(), 2)
        return cls(**weights, intercept=train_df.agg(F.median(residual)).first()[0])

    @classmethod
    def load(cls, warehouse: Warehouse) -> "MoveModel":
        """Load the model written by :meth:`save`."""
        return cls(**warehouse.read_result(MODEL_TABLE).first().asDict())

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as a single-row table."""
        coefficients = (
            F.lit(value).alias(name) for name, value in asdict(self).items()
        )
        warehouse.overwrite(
            MODEL_TABLE,
            warehouse.spark.range(0, 1, numPartitions=1).select(*coefficients),
        )

    def log_move(self) -> Column:
        """Return a column expression for the predicted log move."""
        return sum(
            (getattr(self, name) * F.col(name) for name in LOOKBACKS),
            F.lit(self.intercept),
        )

    def predict(self) -> Column:
        """Return a column expression for the predicted move."""
        return F.greatest(F.exp(self.log_move()) - MOVE_FLOOR, F.lit(0.0))


def build_move_features(returns: DataFrame) -> DataFrame:
    """Add ``actual_move``, plus features and a ``naive_move`` baseline computed only from the pair's prior days."""
    features = {
        name: F.avg("log_move").over(daily_window().rowsBetween(start, -1))
        for name, start in LOOKBACKS.items()
    }
    return (
        returns.withColumn("actual_move", F.abs("daily_return"))
        .withColumn("log_move", F.log(F.col("actual_move") + MOVE_FLOOR))
        .withColumns(
            {
                **features,
                "naive_move": F.lag("actual_move").over(daily_window()),
                "earlier_moves": F.row_number().over(daily_window()) - 1,
            }
        )
    )


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    test_days: int = 30,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on all but the last ``test_days``, save the model and its errors, and forecast the held-out moves."""
    warehouse = warehouse or Warehouse.scratch(spark)
    features_df = materialize(
        build_move_features(daily_returns(read_history(spark, data_dir)))
    )
    is_holdout = (
        F.datediff(F.lit(features_df.agg(F.max("day")).first()[0]), "day") < test_days
    )
    eligible_df = features_df.filter(F.col("earlier_moves") >= MIN_PRIOR_MOVES)

    model = MoveModel.train(eligible_df.filter(~is_holdout))
    model.save(warehouse)
    forecasts_df = eligible_df.filter(is_holdout).select(
        "id",
        "day",
        "actual_move",
        "naive_move",
        model.predict().alias("predicted_move"),
    )
    errors_df = forecasts_df.agg(
        F.avg(F.abs(F.col("predicted_move") - F.col("actual_move"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("naive_move") - F.col("actual_move"))).alias("naive_error"),
    )
    model_error, naive_error = warehouse.overwrite(ERRORS_TABLE, errors_df).first()
    log.info(
        "Mean absolute error: %s for the model, %s for the last move",
        model_error,
        naive_error,
    )
    return forecasts_df
