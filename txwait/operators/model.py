"""The waiting-time model: elastic-net linear regression of wait on gas price.

The fit is MLlib's ``LinearRegression`` with regParam 0.3, elasticNetParam 0.8,
intercept and standardisation on and at most 1000 iterations. With one feature
MLlib's weighted-least-squares solver needs a single pass over the data. The
fitted line is kept as two numbers, so scoring is one native column expression
(``intercept + slope * gas_price``) that stays inside code generation, on batch
and stream alike.

For many small fits at once (one per snapshot) the same optimum is computed in
closed form from grouped population statistics, in one aggregation:

    z         = covar_pop(x, y) / stddev_pop(x)
    slope     = sign(z) * max(|z| - regParam*alpha, 0)
                / (stddev_pop(x) * (1 + regParam*(1 - alpha) / stddev_pop(y)))
    intercept = avg(y) - slope * avg(x)        (slope 0 when x or y is constant)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The regression settings of the wait model.
MAX_ITER = 1000
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8


class EmptyTrainingSetError(ValueError):
    """The training table has no rows, so no model can be fitted."""


@dataclass(frozen=True)
class WaitModel:
    """A fitted line ``expected_time = intercept + slope * gas_price``."""

    slope: float
    intercept: float
    n_rows: int

    def predict(self, gas_price: Column) -> Column:
        """The predicted wait for a gas-price column, unclamped (may be negative)."""
        return F.lit(self.intercept) + F.lit(self.slope) * gas_price

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.slope, self.intercept)], "slope double, intercept double")


def assemble_features(training: DataFrame, input_col: str = "gasprice",
                      output_col: str = "gas_price") -> DataFrame:
    """Wrap the price in the one-element feature vector the regression reads; drop the scalar."""
    return VectorAssembler(inputCols=[input_col], outputCol=output_col).transform(training).drop(input_col)


def features_as_arrays(assembled: DataFrame, col: str = "gas_price") -> DataFrame:
    """The feature vector as a plain array<double> column."""
    return assembled.withColumn(col, vector_to_array(F.col(col)))


def fit_mllib(training: DataFrame, price_col: str = "gasprice",
              label_col: str = "expectedTime") -> tuple[LinearRegressionModel, int]:
    """Fit the MLlib model on a (price, label) table; returns it with the row count.

    Raises EmptyTrainingSetError on an empty table.
    """
    rows = training.select(price_col, label_col)
    n = rows.count()
    if n == 0:
        raise EmptyTrainingSetError("the training table is empty; a model cannot be fitted")
    lr = LinearRegression(
        maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET_PARAM,
        featuresCol="gas_price", labelCol=label_col, predictionCol="expected_time",
    )
    return lr.fit(assemble_features(rows, input_col=price_col)), n


def fit_wait_model(training: DataFrame, price_col: str = "gasprice", label_col: str = "expectedTime",
                   save_to: str | None = None) -> WaitModel:
    """Fit the wait model and optionally save the MLlib model to ``save_to`` (a new path)."""
    m, n = fit_mllib(training, price_col, label_col)
    if save_to:
        m.write().save(save_to)
    return WaitModel(float(m.coefficients[0]), float(m.intercept), n)


def load_wait_model(path: str) -> WaitModel:
    """Load a model saved by ``fit_wait_model``."""
    m = LinearRegressionModel.load(path)
    return WaitModel(float(m.coefficients[0]), float(m.intercept), -1)


def in_sample_metrics(training: DataFrame, model: WaitModel, price_col: str = "gasprice",
                      label_col: str = "expectedTime") -> DataFrame:
    """Explained variance, degrees of freedom, MAE, MSE and RMSE on the training rows."""
    pred = model.predict(F.col(price_col))
    y = F.col(label_col)
    stats = training.select(pred.alias("p"), y.alias("y")).agg(
        F.count("*").alias("n"), F.avg("y").alias("my"), F.avg("p").alias("mp"),
        F.var_pop("p").alias("vp"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
    )
    # mean((p - mean(y))^2) = var_pop(p) + (mean(p) - mean(y))^2
    return stats.select(
        (F.col("vp") + (F.col("mp") - F.col("my")) ** 2).alias("explained_variance"),
        (F.col("n") - 2).cast("bigint").alias("degrees_of_freedom"),
        "mae", "mse", F.sqrt("mse").alias("rmse"),
    )


def closed_form_fit(rows: DataFrame, group_cols: list[str], x: str, y: str) -> DataFrame:
    """Per group: n_rows, slope and intercept of the elastic-net optimum, in one aggregation."""
    la = REG_PARAM * ELASTIC_NET_PARAM
    l2 = REG_PARAM * (1 - ELASTIC_NET_PARAM)
    g = rows.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cxy"),
    )
    z = F.col("cxy") / F.col("sx")
    shrunk = F.signum(z) * F.greatest(F.abs(z) - F.lit(la), F.lit(0.0))
    slope = F.when((F.col("sx") == 0) | (F.col("sy") == 0) | F.col("sx").isNull(), F.lit(0.0)).otherwise(
        shrunk / (F.col("sx") * (1 + F.lit(l2) / F.col("sy"))))
    return g.withColumn("slope", slope).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx")
    ).drop("mx", "my", "sx", "sy", "cxy")
