"""Replay early stopping over the logs of many hyperparameter tuning trials at once.

Each trial's epochs are deduplicated and evaluated in order, up to its epoch limit. An epoch improves if its
validation MAE is finite and strictly below all earlier finite values. A trial stops after ``patience`` consecutive
epochs without improvement; a patience of 0 is treated as 1, and null disables early stopping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pitchwork.errors import SettingsError, require_integer
from pitchwork.functions.numeric import INFINITY, finite_or_null, is_finite
from pitchwork.functions.sql import first_match, literal, aliased_columns, struct_of
from pitchwork.operators.ranking import top_k
from pitchwork.operators.skew import is_small, lookup_join
from pitchwork.session import checkpointed
from pitchwork.training.search import LEARNING_RATE_TOLERANCE, RateSearch

SETTING_COLUMNS = (
    "experiment_name",
    "population",
    "random_state",
    "batch_size",
    "learning_rate",
    "epochs",
    "patience",
    "device",
    "num_workers",
    "hidden_size1",
    "hidden_size2",
)
VALIDATION_SERIES = ("val_loss", "val_mae", "val_rmse", "val_r2")
PATIENCE_VALUES = (1, 2, 3, 5, 7, 10)

_TRIAL_WINDOW = "PARTITION BY trial_id ORDER BY epoch"
_PRECEDING_EPOCHS_WINDOW = (
    f"{_TRIAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_EPOCH_REACHED = "(patience IS NULL OR longest_stall < greatest(patience, 1))"
_SHOULD_STOP = "(patience IS NOT NULL AND stall >= greatest(patience, 1))"


def _value_at_best_epoch(value_expr: str, condition: str = "true") -> str:
    """Return an aggregate expression for the value at the last improving epoch that matches ``condition``."""
    return f"max_by({value_expr}, if(improved AND {condition}, epoch, NULL))"


def epoch_train_loss(batch_logs: DataFrame) -> DataFrame:
    """Compute each epoch's sample-weighted mean batch loss, or null if any batch loss is not finite."""
    batches = batch_logs.filter("sample_count > 0").dropDuplicates(
        ["trial_id", "epoch", "batch_index"]
    )
    non_finite_count = f"count_if(NOT {is_finite('loss')})"
    return batches.groupBy("trial_id", "epoch").agg(
        *aliased_columns(
            batches="count(*)",
            samples="sum(sample_count)",
            bad_batches=non_finite_count,
            train_loss=f"if({non_finite_count} = 0, sum(loss * sample_count) / sum(sample_count), NULL)",
        )
    )


def filter_to_max_epochs(epoch_logs: DataFrame, trials: DataFrame) -> DataFrame:
    """Drop epochs beyond the highest epoch limit of any trial. Supports streaming ``epoch_logs``."""
    return epoch_logs.filter(
        col("epoch") <= (trials.agg(F.max("epochs")).first()[0] or 0)
    )


def build_early_stopping_trace(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """Return each known trial's distinct epochs up to its limit, with its settings and early-stopping state.

    ``stall`` counts the epochs since the last one that ``improved``, and ``longest_stall`` is its maximum over
    earlier epochs. Neither depends on patience, so the trace is reusable for any patience. Duplicates and, for large
    logs, epochs beyond the highest limit are dropped first to bound the rows per trial in the join and window.
    """
    bounded_logs = (
        epoch_logs if is_small(epoch_logs) else filter_to_max_epochs(epoch_logs, trials)
    )
    deduplicated_logs = bounded_logs.drop("logged_at").dropDuplicates(
        ["trial_id", "epoch"]
    )
    mae = finite_or_null("val_mae")
    return (
        deduplicated_logs.join(trials, "trial_id")
        .filter("epoch <= epochs")
        .selectExpr(
            "*",
            f"row_number() OVER ({_TRIAL_WINDOW}) AS step",
            f"({mae} < coalesce(min({mae}) OVER ({_PRECEDING_EPOCHS_WINDOW}), {INFINITY})) IS TRUE AS improved",
        )
        .selectExpr(
            "*", f"step - max(if(improved, step, 0)) OVER ({_TRIAL_WINDOW}) AS stall"
        )
        .selectExpr(
            "*",
            f"coalesce(max(stall) OVER ({_PRECEDING_EPOCHS_WINDOW}), 0) AS longest_stall",
        )
    )


def get_reached_epochs(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """Return the epochs that each trial reaches with its configured patience."""
    return build_early_stopping_trace(trials, epoch_logs).filter(_EPOCH_REACHED)


def replay_early_stopping(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """Return each trial's early-stopping outcome and best-epoch metrics, including trials with no logs."""
    best_metrics = {
        name: _value_at_best_epoch(name) for name in ("val_mae", "val_rmse", "val_r2")
    }
    outcomes = (
        get_reached_epochs(trials, epoch_logs)
        .groupBy("trial_id")
        .agg(
            *aliased_columns(
                walked="max(step)",
                stopped=f"bool_or({_SHOULD_STOP})",
                best_epoch=_value_at_best_epoch("epoch"),
                **best_metrics,
            )
        )
    )
    outcome_columns = aliased_columns(
        epochs_completed="coalesce(walked, 0)", stopped_early="coalesce(stopped, false)"
    )
    return trials.join(outcomes, "trial_id", "left").select(
        "trial_id", *outcome_columns, "best_epoch", *best_metrics
    )


def trial_status(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """Report whether each logged trial should stop, has finished or is still running."""
    status = first_match(
        {"stop": f"bool_or({_SHOULD_STOP})", "finished": "bool_or(epoch = epochs)"},
        otherwise="running",
    )
    aggregates = aliased_columns(
        status=status,
        last_epoch="max(epoch)",
        best_epoch=_value_at_best_epoch("epoch"),
        best_val_mae=_value_at_best_epoch("val_mae"),
    )
    return get_reached_epochs(trials, epoch_logs).groupBy("trial_id").agg(*aggregates)


def _best_trial_scores(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    group_keys = [
        "trial_id",
        "search_id",
        "trial_index",
        "search_kind",
        "population",
        "learning_rate",
        "batch_size",
    ]
    improving_epochs = get_reached_epochs(trials, epoch_logs).filter("improved")
    return improving_epochs.groupBy(*group_keys).agg(
        *aliased_columns(best_epoch="max(epoch)", best_val_mae="min(val_mae)")
    )


def select_best_trials(trials: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """Return the trial with the lowest validation MAE per search (earliest on ties), with the runner-up's MAE."""
    scores = checkpointed(_best_trial_scores(trials, epoch_logs))
    top_trials = top_k(
        scores, ["search_id"], ["best_val_mae", "trial_index", "trial_id"], 2, "place"
    )
    runner_up = "lead(best_val_mae) OVER (PARTITION BY search_id ORDER BY place) AS runner_up_mae"
    trial_counts = scores.groupBy("search_id").agg(
        *aliased_columns(competing_trials="count(*)")
    )
    return (
        top_trials.selectExpr("*", runner_up)
        .filter("place = 1")
        .join(trial_counts, "search_id")
        .select(
            "search_id",
            "trial_id",
            "search_kind",
            "population",
            "learning_rate",
            "batch_size",
            "best_epoch",
            "best_val_mae",
            "competing_trials",
            "runner_up_mae",
        )
    )


def fine_rate_grid(
    trials: DataFrame, epoch_logs: DataFrame, search: RateSearch = RateSearch()
) -> DataFrame:
    """Build a fine learning-rate grid around each search's best coarse rate, excluding rates already tried."""
    coarse_trials = trials.filter("search_kind = 'learning_rate'")
    low, high, factor = (
        literal(float(value)) for value in (search.low, search.high, search.refinement)
    )
    last_step = search.fine_trials - 1
    bounds = aliased_columns(
        start=f"greatest({low}, coarse_winner / {factor})",
        stop=f"least({high}, coarse_winner * {factor})",
    )
    rate = (
        f"if(step = {last_step}, stop, start * pow(stop / start, step / {last_step}))"
    )
    grids = (
        _best_trial_scores(coarse_trials, epoch_logs)
        .groupBy("search_id")
        .agg(
            *aliased_columns(
                coarse_winner="min_by(learning_rate, struct(best_val_mae, trial_index, trial_id))"
            )
        )
        .filter(f"coarse_winner BETWEEN {low} AND {high}")
        .select("*", *bounds)
        .selectExpr(
            "search_id",
            "coarse_winner",
            f"transform(sequence(0, {last_step}), step -> {rate}) AS rates",
        )
    )
    already_tried = f"abs(learning_rate - own_rate) <= {LEARNING_RATE_TOLERANCE}D * greatest(learning_rate, own_rate)"
    untried_rates = (
        lookup_join(
            coarse_trials.selectExpr("search_id", "learning_rate AS own_rate"),
            grids,
            ["search_id"],
        )
        .selectExpr("*", "explode(rates) AS learning_rate")
        .groupBy("search_id", "coarse_winner", "learning_rate")
        .agg(*aliased_columns(tried=f"bool_or({already_tried})"))
        .filter("NOT tried")
    )
    fine_index = "row_number() OVER (PARTITION BY search_id ORDER BY learning_rate) AS fine_index"
    return untried_rates.selectExpr(
        "search_id", fine_index, "coarse_winner", "learning_rate"
    )


def replay_epoch_budgets(
    trials: DataFrame, epoch_logs: DataFrame, short: int = 30, long: int = 50
) -> DataFrame:
    """Compare the ``short`` and ``long`` epoch budgets for trials with an epoch limit of at least ``long``."""
    require_integer("short", short)
    require_integer("long", long, minimum=short + 1)
    eligible_trials = trials.filter(f"epochs >= {long}")
    aggregates = {}
    for budget in (short, long):
        aggregates[f"epochs_{budget}"] = f"int(count_if(epoch <= {budget}))"
        aggregates[f"best_epoch_{budget}"] = _value_at_best_epoch(
            "epoch", f"epoch <= {budget}"
        )
        aggregates[f"best_mae_{budget}"] = _value_at_best_epoch(
            "val_mae", f"epoch <= {budget}"
        )
    outcomes = (
        get_reached_epochs(eligible_trials, epoch_logs)
        .groupBy("trial_id")
        .agg(*aliased_columns(**aggregates))
    )
    gain_columns = aliased_columns(
        mae_gain=f"best_mae_{short} - best_mae_{long}",
        longer_helped=f"(best_epoch_{long} > {short}) IS TRUE",
    )
    trial_results = eligible_trials.select("trial_id", "population").join(
        outcomes, "trial_id", "left"
    )
    return trial_results.fillna(0, [f"epochs_{short}", f"epochs_{long}"]).select(
        "*", *gain_columns
    )


def sweep_patience(
    trials: DataFrame,
    epoch_logs: DataFrame,
    patience_values: Sequence[int] = PATIENCE_VALUES,
) -> DataFrame:
    """Replay all trials with each patience value, reporting total epochs and mean best MAE per population."""
    if not patience_values:
        raise SettingsError("give at least one patience to try")
    for patience in patience_values:
        require_integer("a patience", patience, minimum=0)
    trace = build_early_stopping_trace(trials.drop("patience"), epoch_logs)
    outcomes = (
        trace.selectExpr(
            "*", f"explode({literal(sorted(set(patience_values)))}) AS patience"
        )
        .groupBy("trial_id", "population", "patience")
        .agg(
            *aliased_columns(
                walked=f"count_if({_EPOCH_REACHED})",
                stopped=f"bool_or({_SHOULD_STOP})",
                best=_value_at_best_epoch("val_mae", _EPOCH_REACHED),
                missed=f"bool_or(improved AND NOT {_EPOCH_REACHED})",
            )
        )
    )
    aggregates = aliased_columns(
        trials="count(*)",
        stopped_trials="count_if(stopped)",
        total_epochs="sum(walked)",
        mean_best_mae="avg(best)",
        missed_best_trials="count_if(missed)",
    )
    return (
        outcomes.filter("best IS NOT NULL")
        .groupBy("population", "patience")
        .agg(*aggregates)
    )


def build_run_records(
    trials: DataFrame, epoch_logs: DataFrame, batch_logs: DataFrame
) -> DataFrame:
    """Build a nested record of ``settings``, ``history`` and best epoch for each trial that improved at least once.

    History length is bounded by the trial's epoch limit. Non-finite values become null for JSON compatibility.
    """
    losses = epoch_train_loss(batch_logs).select("trial_id", "epoch", "train_loss")
    series = {
        "epoch_numbers": "epoch",
        **{name: finite_or_null(name) for name in ("train_loss", *VALIDATION_SERIES)},
    }
    outcome_exprs = {
        "best_epoch": _value_at_best_epoch("epoch"),
        "best_val_mae": _value_at_best_epoch("val_mae"),
        "stopped_early": f"any({_SHOULD_STOP})",
    }
    return (
        get_reached_epochs(trials, epoch_logs)
        .join(losses, ["trial_id", "epoch"], "left")
        .groupBy("trial_id", *SETTING_COLUMNS)
        .agg(
            *aliased_columns(
                entries=f"sort_array(collect_list({struct_of(**series)}))",
                **outcome_exprs,
            )
        )
        .filter("best_epoch IS NOT NULL")
        .select(
            "trial_id",
            struct(*SETTING_COLUMNS).alias("settings"),
            *aliased_columns(
                history=struct_of(**{name: f"entries.{name}" for name in series})
            ),
            *outcome_exprs,
        )
    )
