"""Classify blocks as headings, paragraphs or list items when a converter does not label them."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.operators.documents.scans import TEXT_KINDS

_DEFAULT_KIND = "paragraph"

# Classifier features. Width per character and line height are proxies for font size.
_FEATURES = {
    "indent": "x0",
    "top": "y0",
    "width": "x1 - x0",
    "height": "y1 - y0",
    "characters": "length(text)",
    "words": r"regexp_count(text, r'\S+')",
    "character_width": "try_divide(x1 - x0, length(trim(text)))",
    "character_area": "try_divide((x1 - x0) * (y1 - y0), length(trim(text)))",
    "sentences": r"regexp_count(text, r'[.!?](\s|\z)')",
    "ends_sentence": r"int(text RLIKE r'[.!?]\s*\z')",
    "starts_with_marker": r"int(text RLIKE r'\A\s*([-*•]|\d+[.)])\s')",
    "digit_share": r"try_divide(regexp_count(text, r'\d'), length(text))",
    "capital_share": r"try_divide(regexp_count(text, r'\p{Lu}'), length(text))",
}


def get_labelled_blocks(elements: DataFrame) -> DataFrame:
    """Return distinct scanned text blocks with their page, `kind` label, text and bounding box."""
    blocks = elements.filter(
        F.col("kind").isin(*TEXT_KINDS) & F.col("text").isNotNull()
    )
    return blocks.select(
        "element_id", "page", "kind", "text", "x0", "y0", "x1", "y1"
    ).distinct()


def train(blocks: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a class-balanced random forest. With no training data, always predict 'paragraph'."""
    class_counts = dict(blocks.groupBy("kind").count().collect())
    if not class_counts:
        fallback_sql = (
            f"SELECT *, {TEXT_KINDS.index(_DEFAULT_KIND)}D AS prediction FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    # Impute null and non-finite features with -1, a sentinel the trees can split on.
    features_sql = ", ".join(
        f"IF(abs({sql}) < double('inf'), double({sql}), -1D) AS {name}"
        for name, sql in _FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=24,
            maxDepth=7,
            featureSubsetStrategy="0.5",
            weightCol="weight",
            seed=seed,
        ),
    ]
    label = (F.array_position(F.lit(list(TEXT_KINDS)), F.col("kind")) - 1).cast("int")
    weights = F.lit(
        [max(class_counts.values()) / class_counts.get(kind, 1) for kind in TEXT_KINDS]
    )
    training_df = blocks.withColumns({"label": label, "weight": weights[label]})
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(TEXT_KINDS)}}
    return Pipeline(stages=stages).fit(
        training_df.withMetadata("label", label_metadata)
    )


def predict(model: PipelineModel, blocks: DataFrame) -> DataFrame:
    """Add `predicted_kind`, using only `text` and the bounding box."""
    kind = F.lit(list(TEXT_KINDS))[F.col("prediction").cast("int")]
    return model.transform(blocks).select(*blocks.columns, kind.alias("predicted_kind"))


def share_correct(predictions: DataFrame) -> DataFrame:
    """Return the block count and recall for each labelled kind."""
    return predictions.groupBy("kind").agg(
        F.count("*").alias("blocks"),
        F.expr("avg(int(predicted_kind = kind)) AS share_correct"),
    )
