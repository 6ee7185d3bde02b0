"""Predict order returns with a logistic regression on discount, shipping and order composition features."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillframe.functions.arithmetic import null_to_zero, sum_if
from tillframe.functions.dates import is_before_year
from tillframe.functions.ordering import ascending
from tillframe.operators.ranking import with_prefix_sums
from tillframe.retail.tables import RetailTables, is_returned
from tillframe.sources.scratch import resolve_output_dir, stage
from tillframe.sources.specs import CATEGORIES, PRIORITIES, SHIP_MODES
from tillframe.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)

FIRST_SCORED_YEAR = 2013

# Longer delays are capped, so that one mistyped date doesn't dominate an order's features.
MAX_SHIPPING_DAYS = 30
# A small L2 penalty. The shares of each categorical column sum to one (collinear), so the fit is not unique without it.
REG_PARAM = 0.001


def _feature_aggregates() -> dict[str, Column]:
    """Return the expressions that aggregate an order's lines into features, keyed by feature name."""
    shipping_days = datediff("ship_date", "order_date")
    features = {
        "discount": avg("discount"),
        "shipping_days": avg(
            when(shipping_days >= 0, least(shipping_days, lit(MAX_SHIPPING_DAYS)))
        ),
        "log_lines": log(count("*")),
        "log_sales": log1p(F.abs(F.sum("line_sales"))),
        "margin": avg("margin"),
    }
    for column, values in (
        ("ship_mode", SHIP_MODES),
        ("priority", PRIORITIES),
        ("category", CATEGORIES),
    ):
        for value in values:
            features[f"{column}={value}"] = avg((col(column) == value).cast("int"))
    return features


def build_order_features(tables: RetailTables) -> DataFrame:
    """Return the earliest `order_date`, `returned` and `features` for each order with a header and a dated line."""
    features = array(
        *[
            null_to_zero(feature.cast("double"))
            for feature in _feature_aggregates().values()
        ]
    )
    orders = (
        tables.lines_with_product("left")
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), features.alias("features"))
    )
    headers = tables.order_headers.select("order_id", is_returned().alias("returned"))
    return orders.where(col("order_date").isNotNull()).join(headers, "order_id")


def train_return_model(history: DataFrame) -> Column:
    """Train on labelled order features, and return the model as an expression over `features`.

    If the training data doesn't contain both classes, no weights can be fitted, so use its smoothed return rate instead.
    """
    n_orders, n_returned = history.agg(count("*"), count_if("returned")).first()
    if n_returned in (0, n_orders):
        return lit((n_returned + 1) / (n_orders + 2))
    label = col("returned").cast("double").alias("label")
    training_df = history.select(array_to_vector("features").alias("features"), label)
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-5).fit(training_df)
    # Round the coefficients for reproducible scores: their last digits depend on the order in which tasks finish.
    terms = (
        col("features")[index] * round(float(weight), 6)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))


def score_orders(
    tables: RetailTables, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on the orders before `first_scored_year`, and predict `return_probability` for the remaining orders."""
    orders = stage(build_order_features(tables), "order_features")
    is_history = is_before_year("order_date", first_scored_year)
    probability = train_return_model(orders.where(is_history))
    return orders.where(~is_history).select(
        "order_id", "returned", probability.alias("return_probability")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: calibration, Brier score and ROC AUC.

    The AUC is the probability that a returned order scores above a non-returned one, with ties counting half.
    """
    returned = col("returned")
    probability = col("return_probability")
    cumulative_counts = with_prefix_sums(
        scores, ascending("return_probability"), (~returned).cast("int")
    )
    negatives_below = col("total_ahead") + col("total_tied") / 2
    n_pairs = count_if(returned).cast("double") * count_if(~returned)
    return cumulative_counts.agg(
        count("*").alias("orders"),
        avg(returned.cast("int")).alias("returned_share"),
        avg(probability).alias("mean_probability"),
        avg(F.pow(probability - returned.cast("int"), 2)).alias("brier_score"),
        try_divide(sum_if(returned, negatives_below), n_pairs).alias("roc_area"),
    )


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train a return risk model on earlier orders, score those from `year` on, and write `scores` and `quality`."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "return_risk")
    )
    with output.new_version(first_scored_year=year) as version:
        scores = version.write(
            "scores", score_orders(RetailTables.read(spark, data_dir), year)
        )
        metrics = version.write("quality", evaluate_scores(scores))
    logger.info(
        "return risk on the orders from %d on: %s", year, metrics.first().asDict()
    )
    return scores
