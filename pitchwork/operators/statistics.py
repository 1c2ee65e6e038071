"""Exact summary statistics, including medians, for any number of columns in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchwork.functions.numeric import finite_or_null, is_finite, is_infinite
from pitchwork.functions.players import feature_array, feature_name
from pitchwork.functions.sql import case_when, literal, aliased_columns
from pitchwork.operators.ranking import with_running_totals

# Maps each fold to the cross-validation iterations that use it.
FoldIterations = Mapping[int, Sequence[int]]


def summarise_values(
    df: DataFrame, group_keys: Sequence[str], copies: str = "count(*)"
) -> DataFrame:
    """Summarise the double column ``value`` per group: missing, infinite and finite counts, plus the min, max,
    mean, median and sum of ``squared_deviations`` from the mean over the finite values.

    Rows are first aggregated to a count per distinct value. The median is computed from the running total of those
    counts, so unlike Spark's ``median`` it never holds all of a column's values in one task's memory.
    ``copies`` is the aggregate expression for those counts; override it for pre-aggregated input.
    """
    value_counts = df.groupBy(*group_keys, "value").agg(*aliased_columns(copies=copies))
    weighted = value_counts.select(
        "*",
        *aliased_columns(
            number=finite_or_null("value"),
            weight=f"if({is_finite('value')}, copies, 0)",
            mass=f"if({is_finite('value')}, copies * value, 0D)",
        ),
    )
    ranked = with_running_totals(weighted, group_keys, ["value"], "weight", "mass")

    def value_at(position: str) -> str:
        return f"max(if(weight_before <= {position}, number, NULL))"

    is_constant = "min(number) = max(number)"
    deviation = "(number - try_divide(mass_total, weight_total))"
    return ranked.groupBy(*group_keys).agg(
        *aliased_columns(
            missing_count="sum(if(value IS NULL, copies, 0))",
            infinite_count=f"sum(if({is_infinite('value')}, copies, 0))",
            finite_count="sum(weight)",
            min_value="min(number)",
            max_value="max(number)",
            mean_value=f"if({is_constant}, min(number), try_divide(sum(mass), sum(weight)))",
            median_value=f"{value_at('(weight_total - 1) div 2')} / 2 + {value_at('weight_total div 2')} / 2",
            squared_deviations=f"if({is_constant}, 0D, sum(weight * {deviation} * {deviation}))",
        )
    )


SAMPLE_STD = "if(finite_count > 1, sqrt(squared_deviations / (finite_count - 1)), NULL)"


def unpivot_features(
    labelled: DataFrame, features: Mapping[str, Sequence[str]], *id_columns: str
) -> DataFrame:
    """Unpivot each population's features to rows of ``population``, the ``id_columns``, ``position`` and ``value``."""
    return labelled.selectExpr(
        "population",
        *id_columns,
        f"posexplode({feature_array(features)}) AS (position, value)",
    )


def summarise_features(
    labelled: DataFrame,
    features: Mapping[str, Sequence[str]],
    turns: FoldIterations | None = None,
) -> DataFrame:
    """Apply :func:`summarise_values` per population and ``feature``.

    If ``turns`` is given, also group by cross-validation iteration (``turn``). Each ``fold`` is aggregated once,
    and only its value counts are replicated across the iterations that use it.
    """
    if turns is None:
        summary = summarise_values(
            unpivot_features(labelled, features), ["population", "position"]
        )
    else:
        counts = (
            unpivot_features(labelled, features, "fold")
            .groupBy("population", "fold", "position", "value")
            .count()
        )
        iterations_expr = case_when(
            "fold", {fold: literal(iterations) for fold, iterations in turns.items()}
        )
        iteration_counts = counts.selectExpr("*", f"explode({iterations_expr}) AS turn")
        summary = summarise_values(
            iteration_counts, ["population", "turn", "position"], copies="sum(count)"
        )
    return summary.select("*", *aliased_columns(feature=feature_name(features)))
