"""Score rentals as investments.

Pass ``warehouse_dir`` to score with the best models saved there during training. Otherwise, ``ModelContext``
determines which models are loaded or fitted.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import run_concurrently
from flatlens.frames import round_doubles
from flatlens.markets import MONTH_KEYS, RENTALS
from flatlens.models.learners import Learner
from flatlens.models.tasks import PRICE, RENT, with_split_column
from flatlens.operators import investment
from flatlens.plans.inputs import load_clean_sales, load_sales_and_rentals
from flatlens.plans.outputs import materialize_and_publish_summary
from flatlens.plans.workbench import ModelContext
from flatlens.sources.scratch import staged
from flatlens.sources.warehouse import Warehouse


def mortgage_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median mortgage rate of clean sales per month."""
    return investment.mortgage_rates(
        load_clean_sales(spark, data_dir, *MONTH_KEYS, investment.RATE)
    ).by_month


def rentals_with_mortgage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean rental with the mortgage rate and market type that the price model uses to value it."""
    sales_df, rentals_df = load_sales_and_rentals(
        spark, data_dir, "id", "date_posted", *MONTH_KEYS, investment.RATE
    )
    model_input_df = investment.as_resales(
        rentals_df, investment.mortgage_rates(sales_df)
    )
    return model_input_df.select(
        "id",
        "date_posted",
        RENTALS.price,
        "market_type",
        investment.RATE,
        "used_overall_rate",
    )


def investment_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict price, rent, gross yield and score for every clean rental. Only the published copy is rounded."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    predictions_df = staged(
        _build_predictions(context, lambda: context.saved_models(warehouse.folder))
    )
    warehouse.dashboard.write("investment_predictions", round_doubles(predictions_df))
    return predictions_df


def _build_predictions(
    context: ModelContext, get_models: Callable[[], Iterable[investment.Predictor]]
) -> DataFrame:
    sales_df, rentals_df = run_concurrently(
        context.spark,
        lambda: context.listings(PRICE),
        lambda: context.clean(RENT.table),
    )
    rates, models = run_concurrently(
        context.spark, lambda: investment.mortgage_rates(sales_df), get_models
    )
    return investment.investment_predictions(
        investment.score_rentals(rentals_df, rates, *models)
    )


def _stage_predictions(context: ModelContext) -> DataFrame:
    return staged(
        _build_predictions(context, context.models).select(*investment.SUMMARY_INPUTS)
    )


def district_investment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize predicted prices, rents and yields per district, with its investment score."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir, output_dir)
    summary_df = investment.district_investment_summary(_stage_predictions(context))
    return materialize_and_publish_summary(
        "district_investment_summary", summary_df, output_dir
    )


def okrug_investment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize predicted prices, rents and yields per okrug, with its investment score."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir, output_dir)
    summary_df = investment.okrug_investment_summary(_stage_predictions(context))
    return materialize_and_publish_summary(
        "okrug_investment_summary", summary_df, output_dir
    )


def top_yield_districts(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the ten districts with the highest median predicted gross yield."""
    summary_df = investment.district_investment_summary(
        _stage_predictions(ModelContext(spark, data_dir, learner, warehouse_dir))
    )
    return investment.top_yield_districts(summary_df)


def predicted_yield_breakdown(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize predicted gross yield and the score distribution by distance from the centre, and city-wide."""
    return investment.yield_breakdown(
        _stage_predictions(ModelContext(spark, data_dir, learner, warehouse_dir))
    )


def top_investment_listings(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the ten rentals with the highest predicted gross yield in each district."""
    return investment.top_listings(
        _stage_predictions(ModelContext(spark, data_dir, learner, warehouse_dir))
    )


def resale_purchase_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank the resales available to an investor within each district by the ratio of predicted rent to asking price."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    columns = {"date_posted", *PRICE.columns, *RENT.columns}
    resales_df, models = run_concurrently(
        spark,
        lambda: context.clean("secondary_clean", sorted(columns)),
        lambda: context.saved_models(warehouse.folder),
    )
    return warehouse.summaries.store(
        "resale_purchase_screen",
        investment.screen_resales(with_split_column(resales_df), *models),
    )
