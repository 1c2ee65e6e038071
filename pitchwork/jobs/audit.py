"""Data audit job that profiles a dataset and writes a single JSON report."""

from pitchwork.domain import TARGET
from pitchwork.errors import require_columns, require_numeric
from pitchwork.jobs.ingestion import Dataset
from pitchwork.operators import profiling
from pitchwork.session import run_concurrently
from pitchwork.sources.files import write_document


def profile(dataset: Dataset, output_dir: str) -> dict:
    """Write and return ``profile.json``: the target's statistics and distribution, gaps per column, and integrity."""
    df = dataset.rows
    require_columns(df, [TARGET])
    require_numeric(df, [TARGET])
    integrity, target_stats, target_bins, missing_stats = run_concurrently(
        dataset.spark,
        lambda: profiling.integrity_summary(df, dataset.identity).first(),
        lambda: profiling.target_statistics(df).first(),
        lambda: profiling.target_distribution(df).collect(),
        lambda: profiling.column_missingness(df).collect(),
    )
    dtypes = dict(df.dtypes)
    report = {
        "target_analysis": {
            "dtype": dtypes[TARGET],
            **{
                name.removeprefix("target_"): value
                for name, value in target_stats.asDict().items()
            },
            "distribution": [row.asDict() for row in sorted(target_bins)],
        },
        "missing_analysis": [
            {**row.asDict(), "dtype": dtypes[row.column_name]} for row in missing_stats
        ],
        "integrity": integrity.asDict(),
        "columns": df.columns,
    }
    write_document(dataset.spark, f"{output_dir}/profile.json", report)
    return report
