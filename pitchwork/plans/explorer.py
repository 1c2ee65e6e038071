"""Queries for the run explorer: stored metrics from ``eval_runs``, and charts and filters on ``predictions``."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import run_archive
from pitchwork.operators import charts, documents, filters
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def _load_evaluation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_parsed_runs(spark, data_dir, "evaluation")


def explorer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's dataset size, split settings and stored test metrics, excluding file paths."""
    return documents.run_overview(_load_evaluation_documents(spark, data_dir))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored epoch count, best epoch, best MAE and early-stopping flag for each run and population."""
    return documents.training_summary(_load_evaluation_documents(spark, data_dir))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored training histories to one row per epoch for the loss and MAE charts."""
    return documents.training_curves(_load_evaluation_documents(spark, data_dir))


def stored_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored rating-band summaries into rows, with the flags and axis values for their chart."""
    return documents.stored_rating_bands(_load_evaluation_documents(spark, data_dir))


def stored_largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the largest errors stored in each evaluation document into rows."""
    return documents.stored_largest_errors(_load_evaluation_documents(spark, data_dir))


def population_comparison_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's stored MAE, RMSE, R2 and sample sizes between goalkeepers and outfield players."""
    return documents.comparison_panels(_load_evaluation_documents(spark, data_dir))


def _load_population_predictions(
    spark: SparkSession, data_dir: str, population: str
) -> DataFrame:
    return charts.filter_by_population(inputs.valid(spark, data_dir), population)


def error_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40, population: str = charts.BOTH
) -> DataFrame:
    """Compute per-run error histograms with density and mean, sharing bin edges across the selected populations."""
    return charts.error_histogram(
        _load_population_predictions(spark, data_dir, population), bins=bins
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500, population: str = charts.BOTH
) -> DataFrame:
    """Return a reproducible random sample of each run for the actual-versus-predicted chart, with axis limits."""
    return charts.scatter_sample(
        _load_population_predictions(spark, data_dir, population), size
    )


def population_chart_data(
    spark: SparkSession,
    data_dir: str,
    size: int = 5000,
    bars: int = 10,
    population: str = charts.BOTH,
) -> DataFrame:
    """Compute the histogram, largest-error bars and scatter points independently for each run and population."""
    return charts.population_charts(
        _load_population_predictions(spark, data_dir, population), size, bars
    )


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions per pair of integer actual and predicted ratings, without sampling."""
    return charts.rating_grid(inputs.valid(spark, data_dir))


def largest_error_bars(
    spark: SparkSession, data_dir: str, limit: int = 10, population: str = charts.BOTH
) -> DataFrame:
    """Return each run's largest errors across the selected populations as bar chart labels and signed values."""
    return charts.largest_error_bars(
        _load_population_predictions(spark, data_dir, population), limit
    )


def prediction_filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating and error slider bounds for each run and population selection."""
    return charts.filter_bounds(inputs.valid(spark, data_dir))


def filter_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each filter request and count the matching predictions in its run."""
    return filters.match_counts(
        read_table(spark, data_dir, "filter_requests"), inputs.valid(spark, data_dir)
    )


def export_filtered_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each filter request and export the matching predictions as CSV, largest error first."""
    requests, predictions = inputs.tables(
        spark, data_dir, "filter_requests", "predictions"
    )
    return run_archive.export_matches(
        requests, predictions, inputs.output(spark, output_dir)
    )
