"""Jobs that train models on supplier labels, VAT rates and replies, and score new rows with the saved models.

Every fifth file or document is held out for evaluation. Training jobs write
``model``, ``predictions`` and ``metrics``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billwright.functions.numbers import AMOUNT_TYPE
from billwright.functions.text import not_blank
from billwright.learning import features, item_lines, training
from billwright.learning.classifier import TokenClassifier
from billwright.learning.layouts import cluster_layouts
from billwright.plans.inputs import model_lines, read_typed
from billwright.schemas import UNKNOWN_SUPPLIER
from billwright.sources.outputs import OutputFolder
from billwright.sources.tables import Tables

_PREDICTED_TYPE = f"coalesce(predicted, '{UNKNOWN_SUPPLIER}') AS predicted_type"
_PREDICTED_RATE = f"CAST(predicted AS {AMOUNT_TYPE}) AS predicted_rate"
_IS_ITEM = "predicted <=> 'true' AS is_item"


def _load_classifier(spark: SparkSession, model: str) -> TokenClassifier:
    return TokenClassifier.load(OutputFolder(spark, model).current())


def _non_blank_texts(tables: Tables) -> DataFrame:
    return tables.texts().where(not_blank("text"))


def _read_products_with_vat_rate(spark: SparkSession, source: str) -> DataFrame:
    typed_lines = read_typed(spark, source, "product", "vat_rate_percent").where(
        "product IS NOT NULL"
    )
    return typed_lines.selectExpr(
        "doc_id", "line_no", "product", "string(vat_rate_percent) AS target"
    )


def learn_supplier_classifier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on manual labels to predict the supplier from text alone, even without a letterhead."""
    tables = Tables(spark, source)
    labels = tables.read("supplier_labels").withColumnRenamed("supplier_type", "target")
    labelled = training.with_train_test_split(
        _non_blank_texts(tables).join(labels, "file_id", "left"), "file_id"
    )
    dataset = labelled.select(
        "file_id", "target", "role", features.text_tokens("text").alias("tokens")
    )
    classifier = TokenClassifier.fit(
        dataset.where("role = 'train'").withColumn("weight", lit(1))
    )
    predictions = training.publish_model(
        classifier, classifier.predict(dataset), training.ACCURACY, output
    )
    return predictions.selectExpr("file_id", "role", _PREDICTED_TYPE, "confidence")


def predict_suppliers(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Predict each text's supplier using the model that ``learn_supplier_classifier`` saved at ``model``."""
    dataset = _non_blank_texts(Tables(spark, source)).select(
        "file_id", features.text_tokens("text").alias("tokens")
    )
    return (
        _load_classifier(spark, model)
        .predict(dataset)
        .selectExpr("file_id", _PREDICTED_TYPE, "confidence")
    )


def learn_missing_vat_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a VAT rate classifier on product descriptions, then score held-out lines and lines with no rate."""
    dataset = training.with_train_test_split(
        _read_products_with_vat_rate(spark, source), "doc_id", without_target="missing"
    )
    classifier, scored = training.fit_and_predict(
        dataset, "product", features.product_tokens
    )
    predictions = training.publish_model(
        classifier, scored.where("role != 'train'"), training.ACCURACY, output
    )
    return predictions.selectExpr(
        "doc_id", "line_no", "role", "product", _PREDICTED_RATE
    )


def predict_vat_rates(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Predict missing VAT rates using the model that ``learn_missing_vat_rates`` saved at ``model``."""
    unlabelled = _read_products_with_vat_rate(spark, source).where("target IS NULL")
    predictions = _load_classifier(spark, model).predict(
        unlabelled.withColumn("tokens", features.product_tokens("product"))
    )
    return predictions.selectExpr("doc_id", "line_no", "product", _PREDICTED_RATE)


def learn_item_line_tagger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train an item line tagger on labels derived from reply prices, to cover layouts that the rules miss."""
    tables = Tables(spark, source)
    dataset = training.with_train_test_split(
        item_lines.get_labelled_lines(
            tables.texts(), model_lines(tables, tables.texts())
        ),
        "file_id",
    )
    classifier, scored = training.fit_and_predict(
        dataset, "shape", features.shape_tokens
    )
    predictions = training.publish_model(
        classifier, scored, training.PRECISION_AND_RECALL, output
    )
    return predictions.selectExpr(
        "file_id", "text_line", "role", "boolean(target) AS label", _IS_ITEM
    )


def predict_item_lines(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Tag item lines using the model that ``learn_item_line_tagger`` saved at ``model``."""
    lines = item_lines.get_unlabelled_lines(Tables(spark, source).texts())
    predictions = _load_classifier(spark, model).predict(
        lines.withColumn("tokens", features.shape_tokens("shape"))
    )
    return predictions.selectExpr("file_id", "text_line", _IS_ITEM)


def cluster_invoice_layouts(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the texts into at most 40 layouts and flag a representative sample of each for review.

    The manual ``label`` is included for reference only and is not used for clustering.
    """
    tables = Tables(spark, source)
    clustered = cluster_layouts(_non_blank_texts(tables))
    labelled = clustered.join(tables.read("supplier_labels"), "file_id", "left")
    return labelled.selectExpr(
        "file_id", "supplier_type AS label", "cluster_id", "is_sample"
    )
