"""Generate a submission from raw CSV exports in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import EXPORT_THRESHOLD
from cartcast.features.matrix import test_features
from cartcast.functions.baskets import basket_text, products_where
from cartcast.functions.metrics import passes
from cartcast.intake.merging import merge_exports
from cartcast.models.ensemble import CURRENT_MODEL, load_model
from cartcast.models.scoring import score
from cartcast.operators.reshape import union_all
from cartcast.sources.submission import submission_name, write_submission
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, store_table


def predict_from_exports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
    threshold: float = EXPORT_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Merge the raw exports into the history, then export a basket for every 'test' order.

    The merged orders, prior lines and catalogue are written out so that later jobs can use
    ``output_dir`` as their data folder. The result has one row per order, including whether it came
    from an export (``from_export``), its candidate count and its expected number of items.
    """
    tables = InputTables(spark, source)
    model = load_model(spark, tables.model_folder, model_name)
    folder = resolve_job_folder(spark, "predict_from_exports", output_dir)
    test_orders = merge_exports(tables, folder)["basket_orders"].where(
        "eval_set = 'test'"
    )
    scored_df = score(test_features(spark, folder, model.features), model)
    predictions = (
        union_all([scored_df, test_orders.select("order_id", "user_id", "from_export")])
        .groupBy("order_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("from_export").alias("from_export"),
            F.count("product_id").alias("n_candidates"),
            F.coalesce(F.sum("pred"), F.lit(0.0)).alias("expected_items"),
            basket_text(products_where(passes("pred", threshold))).alias("products"),
        )
    )
    predictions = store_table(predictions, folder, "predictions")
    write_submission(
        predictions, folder, submission_name(len(model.tree_numbers)), single_file
    )
    return predictions
