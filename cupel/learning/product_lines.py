"""Product line classification from product name, category and cost."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import UNKNOWN
from cupel.plans.silver import PRODUCT_LINES

# Terms are hashed into this many features, so the model does not grow with the catalog.
_NUM_FEATURES = 1 << 13
# One in this many labelled products is held out to test the model.
_TEST_EVERY = 5


def infer_product_lines(products: DataFrame) -> DataFrame:
    """Return a ``predicted_line`` and ``row_role`` for every row of the product dimension.

    The role is ``unlabelled`` if the product line is unknown, otherwise ``test`` or ``train``. A
    multinomial logistic regression is fitted on the ``train`` rows only.
    """
    role = (
        F.when(F.col("product_line") == UNKNOWN, "unlabelled")
        .when(F.col("product_key") % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    features_df = hashing_tf.transform(
        products.withColumns({"row_role": role, "terms": _extract_terms()})
    )
    training_df = features_df.filter("row_role = 'train'")
    classes = training_df.agg(F.sort_array(F.collect_set("product_line"))).first()[
        0
    ] or [min(PRODUCT_LINES.values())]
    labels = F.lit(classes)
    if len(classes) == 1:
        predictions = features_df.withColumn("prediction", F.lit(0))
    else:
        labelled = training_df.withColumn(
            "label", F.array_position(labels, F.col("product_line")) - 1
        )
        # Disable standardization to avoid overweighting terms that occur in only one product.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=0.002,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        predictions = estimator.fit(labelled).transform(features_df)
    predicted_line = F.get(labels, F.col("prediction").cast("int")).alias(
        "predicted_line"
    )
    return predictions.select(
        "product_key", "product_number", "product_line", "row_role", predicted_line
    )


def _extract_terms() -> Column:
    """Tokenize the product name and add tagged terms for the first word, category, subcategory and cost bucket."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    tagged = {
        "first": F.get(words, 0),
        "category": F.col("category"),
        "subcategory": F.col("subcategory"),
        "cost": F.floor(F.log2("cost")),
    }
    return F.concat(
        words,
        F.array(
            *(F.concat_ws("=", F.lit(tag), value) for tag, value in tagged.items())
        ),
    )
