"""Effect of discounts on margin: per-sub-category regression and per-line loss probability."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    to_json,
    when,
)

from tallyhouse.functions.measures import measures
from tallyhouse.schema import CALENDAR, PRODUCT_CATEGORY_COLUMNS, Calendar
from tallyhouse.sources.scratch import keep

# Features are hashed into this many buckets, so the model size doesn't depend on the data.
NUM_HASH_FEATURES = 2**14


def discount_margin_fit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Regress margin on discount per sub-category (OLS) and compute the break-even discount."""
    # Scale to integers, which are exact as doubles, so equal margins produce identical doubles.
    profit, sales = (
        (col(name) * 10_000).cast("double") for name in ("profit", "sales")
    )
    margin = profit / sales
    discount = col("discount").cast("double")
    discount_varies = F.min("discount") < F.max("discount")
    # With a constant margin, rounding error in the slope would give a spurious break-even point.
    is_constant = F.min(margin) == F.max(margin)
    intercept = when(is_constant, F.min(margin)).otherwise(
        regr_intercept(margin, discount)
    )
    slope = when(is_constant, 0.0).otherwise(regr_slope(margin, discount))
    return (
        facts.filter(col("sales") > 0)
        .join(products, "product_id")
        .groupBy(PRODUCT_CATEGORY_COLUMNS)
        .agg(
            *measures("line_count"),
            when(discount_varies, intercept).alias("intercept"),
            when(discount_varies, slope).alias("slope"),
        )
        .withColumn(
            "break_even_discount", expr("if(slope < 0, -intercept / slope, NULL)")
        )
    )


def loss_line_model(
    facts: DataFrame, products: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Predict the loss probability of each order line from the calendar's last year onwards.

    Trains a logistic regression on the earlier lines. Identical examples are aggregated into
    weighted rows, so the optimiser iterates over a small table and the facts are scanned once.
    A return reverses the profit of a sale, so its label is inverted for training and its predicted
    probability is inverted back. This lets the few returns benefit from the much larger sales data.
    """
    is_return = col("quantity") < 0
    discount = col("discount")
    features = {
        "tenths_off": discount.cast("double") * 10,
        "discount_level": discount.cast("string"),
        "units": log1p(F.abs(col("quantity").cast("double"))),
        "is_return": is_return.cast("double"),
        "category_code": to_json(array("category")),
        "sub_category_code": to_json(array(*PRODUCT_CATEGORY_COLUMNS)),
    }
    lines = facts.join(products, "product_id", "left").withColumn(
        "is_loss", col("profit") < 0
    )
    is_training = col("order_date") < calendar.last_day.replace(month=1, day=1)
    training_data = keep(
        lines.filter(is_training)
        .groupBy(*PRODUCT_CATEGORY_COLUMNS, "discount", "quantity", "is_loss")
        .agg(count("*").alias("weight"))
        .withColumns(features | {"label": (col("is_loss") != is_return).cast("double")})
    )
    scoring_data = lines.filter(~is_training).withColumns(features)
    (num_training_lines,) = training_data.agg(F.sum("weight")).first()
    if not num_training_lines:
        return scoring_data.select(
            "row_id", "is_loss", lit(0.5).alias("loss_probability")
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / num_training_lines,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training_data))
    prob = vector_to_array(col("probability"))[1]
    loss_probability = (
        when(is_return, 1 - prob).otherwise(prob).alias("loss_probability")
    )
    return model.transform(hasher.transform(scoring_data)).select(
        "row_id", "is_loss", loss_probability
    )
