"""Imputation of missing CRM product lines using multinomial logistic regression."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.codes import PRODUCT_LINES, UNKNOWN
from starmill.plans.inputs import open_silver
from starmill.plans.star import product_dimension
from starmill.schemas import DOUBLE, INT, TEXT

# Hold out every fifth product with a known line to evaluate the predictions.
HOLDOUT_MODULUS = 5
CATCH_ALL_LINE = "Other Sales"

# Feature hashing keeps every term and avoids collecting a vocabulary.
NUM_FEATURES = 2**16


def suggest_lines(products: DataFrame) -> DataFrame:
    """Return the ``data_split`` and ``predicted_line`` for each row of the product dimension."""
    split = (
        F.when(F.col("product_line") == UNKNOWN, "unknown")
        .when(F.col("product_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    terms_df = products.select(
        "product_key",
        "product_line",
        split.alias("data_split"),
        _extract_terms().alias("terms"),
    )
    train_df = terms_df.filter(F.col("data_split") == "train")
    if train_df.isEmpty():
        return terms_df.drop("terms").withColumn(
            "predicted_line", F.lit(CATCH_ALL_LINE)
        )

    lines = F.lit(list(PRODUCT_LINES))
    # Label metadata makes the model cover all four classes even if some are missing from the training data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(PRODUCT_LINES)}}
    label = (
        (F.array_position(lines, F.col("product_line")) - 1)
        .cast(DOUBLE)
        .alias("label", metadata=metadata)
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial", regParam=0.001, standardization=False, maxIter=30
        ),
    ]
    predictions = (
        Pipeline(stages=stages).fit(train_df.select("terms", label)).transform(terms_df)
    )
    predicted_line = F.get(lines, F.col("prediction").cast(INT)).alias("predicted_line")
    return predictions.select(
        "product_key", "product_line", "data_split", predicted_line
    )


def product_line_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Return each current product's known line and the line predicted from its name, category and cost."""
    return suggest_lines(product_dimension(open_silver(spark, source)))


def _extract_terms() -> Column:
    """Build feature terms from the product name tokens, category id and log2 cost bucket."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    category = F.concat_ws(":", F.lit("category"), "category_id")
    cost_bucket = F.concat_ws(":", F.lit("cost"), F.floor(F.log2("cost")).cast(TEXT))
    return F.concat(words, F.array(category, cost_bucket))
