"""Jobs that run user-defined functions or models on executors. Jobs that write take a new ``output`` folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size, struct, when

from tablegate.functions.values import prevent_inlining
from tablegate.operators.acceptance import check_delivery_acceptance
from tablegate.operators.neighbours import ModelSettings, NeighbourModel
from tablegate.operators.objects import current_objects, with_folder_and_name
from tablegate.operators.user_code import apply_python, evaluate_groups
from tablegate.plans.compute import examples
from tablegate.sources.datasets import FEED_SCHEMAS, read_feed, read_table, read_watches
from tablegate.sources.delimited import split_fields, cast_fields
from tablegate.sources.storage import Location
from tablegate.sources.workspace import resolve_output_folder

LINE_MODEL = ModelSettings(neighbours=3, feature_count=4, sample_size=1000)
VECTOR_MODEL_SETTINGS = ModelSettings(neighbours=3, feature_count=64, sample_size=256)

FEATURE_COLUMNS = ["f1", "f2", "f3", "f4"]


def apply_user_function(
    spark: SparkSession, data_dir: str, factor: float = 0.5, offset: float = 10.0
) -> DataFrame:
    """Rescale and clean every measurement with a parameterized user-defined function."""
    measurements = read_table(spark, data_dir, "measurements").select(
        "row_id", "value", "name"
    )
    return apply_python(
        measurements,
        examples.rescale_and_clean,
        examples.CLEANED_SCHEMA,
        factor,
        offset=offset,
    )


def check_folders_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each folder for gaps in its part file numbers with a user-defined function."""
    files = with_folder_and_name(
        current_objects(read_table(spark, data_dir, "store_objects"))
    )
    return evaluate_groups(
        files.select("bucket", "folder", "object_key", "size"),
        by=["bucket", "folder"],
        judge=examples.judge_numbering,
        schema=examples.NUMBERING_SCHEMA,
    )


def check_delivery_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each watch's complete delivery with a user-defined function that rejects undersized files."""
    watches = read_watches(spark, data_dir, "keys", "wildcard")
    return check_delivery_acceptance(
        watches, read_table(spark, data_dir, "store_objects"), examples.has_no_runt
    )


def knn_fit_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a k-NN model, and return its uniform sample of the valid training lines."""
    model = _fit_and_save_model(
        _parse_feed(spark, data_dir, "train"),
        LINE_MODEL,
        resolve_output_folder(spark, "model", output),
    )
    features = (
        col("features")[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS)
    )
    return model.sample.select(
        "sample_no", col("id").alias("line_id"), "label", *features
    )


def knn_accuracy_check(
    spark: SparkSession, data_dir: str, min_recall: float = 0.85
) -> DataFrame:
    """Validate a k-NN model before use by checking per-class recall on all labelled lines."""
    train_df = _parse_feed(spark, data_dir, "train")
    return NeighbourModel.fit(train_df, LINE_MODEL).check_recall(train_df, min_recall)


def knn_score_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a k-NN model, predict a label for every embedding, and write the predictions."""
    root = resolve_output_folder(spark, "vector_scores", output)
    vectors = read_table(spark, data_dir, "embeddings").withColumnsRenamed(
        {"vec_id": "id", "embedding": "features"}
    )
    scored = _fit_and_save_model(vectors, VECTOR_MODEL_SETTINGS, root).score(vectors)
    predictions = scored.select(
        col("id").alias("vec_id"), "predicted_label", "votes", "nearest_id"
    )
    return (root / "predictions").save(predictions)


def train_and_score_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the training data, train and save a model, and write a prediction for each line of the ``score`` feed."""
    root = resolve_output_folder(spark, "classifier", output)
    is_clean = LINE_MODEL.is_usable() & col("label").isNotNull()
    train_df = (root / "clean_train").save(
        _parse_feed(spark, data_dir, "train").where(is_clean)
    )
    scored = _fit_and_save_model(train_df, LINE_MODEL, root).score(
        _parse_feed(spark, data_dir, "score")
    )
    is_valid = LINE_MODEL.is_usable().alias("is_valid")
    predictions = scored.select(
        col("id").alias("line_id"), is_valid, "features", "predicted_label"
    )
    return (root / "predictions").save(predictions).drop("features")


def _parse_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Parse a feed into model input rows. ``features`` is null for lines with the wrong number of fields."""
    fields = col("fields")
    columns = cast_fields(fields, FEED_SCHEMAS[feed], padded=True)
    row = struct((size(fields) == len(columns)).alias("fits"), *columns)
    lines = read_feed(spark, data_dir, feed).withColumn(
        "fields", split_fields(col("line"))
    )
    parsed = lines.withColumn("row", prevent_inlining(row)).select(
        col("line_id").alias("id"), "row.*"
    )
    return parsed.withColumn(
        "features", when(col("fits"), array(*FEATURE_COLUMNS))
    ).drop("fits", *FEATURE_COLUMNS)


def _fit_and_save_model(
    train_df: DataFrame, settings: ModelSettings, root: Location
) -> NeighbourModel:
    NeighbourModel.fit(train_df, settings).save(root / "model")
    return NeighbourModel.load(root / "model")
