"""Cold-start prediction of monthly demand, trained on the attributes of established items."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    upper,
    when,
    zeroifnull,
)

from tillcast.operators.partitioning import join_dimension

# A word or store effect estimated from about this many items is shrunk by half.
SHRINKAGE_ITEMS = 10

_WORD_BUCKETS = 1024
_NUMERIC_FEATURES = ("kcal", "unit_cost")
# Scale up the numeric features so they avoid most of the ridge penalty, which targets rare words.
_NUMERIC_FEATURE_SCALE = 3.0


def predict_from_attributes(
    established_items: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Add ``yhat`` to ``new_items``, using a model trained on the ``target`` of ``established_items``.

    Fits a ridge regression of log demand on calories, cost and the words of the item name. Residuals
    are averaged per store and joined back, so the model's size does not grow with the number of stores.
    ``established_items`` must not be empty, and is scanned several times.
    """
    n_items, *feature_means = established_items.agg(
        count("*"), *(zeroifnull(avg(_log_feature(name))) for name in _NUMERIC_FEATURES)
    ).first()
    train_df = _with_features(established_items, feature_means).withColumn(
        "label", log1p("target")
    )
    # The estimator divides its penalty by the label's standard deviation, which is near 1 for log demand.
    regression = LinearRegression(
        regParam=SHRINKAGE_ITEMS / n_items, standardization=False
    )
    model = regression.fit(train_df)

    shrunk_residual = F.sum(col("label") - col("prediction")) / (
        count("*") + SHRINKAGE_ITEMS
    )
    store_effects = (
        model.transform(train_df)
        .groupBy("store_id")
        .agg(shrunk_residual.alias("store_effect"))
    )
    scored = join_dimension(
        model.transform(_with_features(new_items, feature_means)),
        store_effects,
        "store_id",
        "left",
    )
    log_demand = greatest(col("prediction") + zeroifnull("store_effect"), lit(0.0))
    return scored.select(*new_items.columns, expm1(log_demand).alias("yhat"))


def _log_feature(name: str) -> Column:
    return when(col(name) >= 0, log1p(name))


def _with_features(items: DataFrame, feature_means: list[float]) -> DataFrame:
    """Add ``features``: centred, mean-imputed logs of the numeric columns, and hashed item name tokens."""
    numeric_features = {
        f"log_{name}": _NUMERIC_FEATURE_SCALE * zeroifnull(_log_feature(name) - mean)
        for name, mean in zip(_NUMERIC_FEATURES, feature_means)
    }
    casefolded_name = lower(upper(coalesce("item_name", lit(""))))
    words = regexp_extract_all(casefolded_name, lit(r"[\p{L}\p{N}]+"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_WORD_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "hashed"], outputCol="features"
    )
    preprocessed = items.withColumns({**numeric_features, "words": words})
    return assembler.transform(hashing_tf.transform(preprocessed)).select(
        *items.columns, "features"
    )
