"""Map each query that can be expressed in SQL to its equivalent SQL."""

from pitchwork.plans import (
    checkpoints,
    checkpoints_sql,
    consistency,
    consistency_sql,
    deliveries,
    deliveries_sql,
    errors,
    errors_sql,
    evaluation,
    evaluation_sql,
    explorer,
    explorer_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    trials,
    trials_sql,
)

SQL_BY_QUERY = {
    deliveries.ingest_player_csv: deliveries_sql.INGESTED_RECORDS_SQL,
    deliveries.gate_player_files: deliveries_sql.FILE_VERDICTS_SQL,
    deliveries.infer_csv_schema: deliveries_sql.COLUMN_TYPES_SQL,
    deliveries.merge_player_files: deliveries_sql.MERGED_RECORDS_SQL,
    profiling.profile_dataset: profiling_sql.DATASET_PROFILE_SQL,
    profiling.validate_dataset: profiling_sql.VALIDATION_SUMMARY_SQL,
    profiling.column_missingness: profiling_sql.COLUMN_MISSINGNESS_SQL,
    profiling.missingness_by_segment: profiling_sql.SEGMENT_MISSINGNESS_SQL,
    profiling.target_distribution: profiling_sql.TARGET_DISTRIBUTION_SQL,
    profiling.records_per_player: profiling_sql.RECORDS_PER_PLAYER_SQL,
    profiling.duplicate_records: profiling_sql.DUPLICATE_RECORDS_SQL,
    profiling.feature_statistics: profiling_sql.FEATURE_STATISTICS_SQL,
    profiling.unexpected_categories: profiling_sql.UNEXPECTED_CATEGORIES_SQL,
    profiling.target_leakage_screen: profiling_sql.TARGET_CORRELATIONS_SQL,
    profiling.cross_population_players: profiling_sql.CROSS_POPULATION_PLAYERS_SQL,
    preparation.select_population_features: preparation_sql.POPULATION_FEATURES_SQL,
    preparation.group_split: preparation_sql.GROUP_SPLIT_SQL,
    preparation.split_statistics: preparation_sql.SPLIT_STATISTICS_SQL,
    preparation.split_leak_audit: preparation_sql.SPLIT_LEAKS_SQL,
    preparation.fit_preprocessing_state: preparation_sql.PREPROCESSING_STATE_SQL,
    preparation.preprocess_splits: preparation_sql.PREPROCESSED_SPLITS_SQL,
    evaluation.evaluate_final_models: evaluation_sql.FINAL_METRICS_SQL,
    evaluation.analyze_baseline_errors: evaluation_sql.BASELINE_ASSOCIATIONS_SQL,
    evaluation.build_test_predictions: evaluation_sql.TEST_PREDICTIONS_SQL,
    evaluation.compare_official_models: evaluation_sql.STAGE_COMPARISON_SQL,
    evaluation.apply_stored_preprocessing: evaluation_sql.SCALED_RECORDS_SQL,
    evaluation.score_players: evaluation_sql.PLAYER_SCORES_SQL,
    trials.epoch_train_loss: trials_sql.EPOCH_TRAIN_LOSS_SQL,
    trials.early_stop_replay: trials_sql.EARLY_STOPPING_SQL,
    trials.select_search_winners: trials_sql.SEARCH_WINNERS_SQL,
    trials.fine_learning_rate_grid: trials_sql.FINE_RATE_GRID_SQL,
    trials.epoch_budget_replay: trials_sql.EPOCH_BUDGETS_SQL,
    trials.patience_sweep: trials_sql.PATIENCE_SWEEP_SQL,
    trials.assemble_run_records: trials_sql.RUN_RECORDS_SQL,
    checkpoints.validate_checkpoints: checkpoints_sql.CHECKPOINT_VERDICTS_SQL,
    checkpoints.upsert_checkpoint_registry: checkpoints_sql.CHECKPOINT_REGISTRY_SQL,
    checkpoints.portable_paths: checkpoints_sql.PORTABLE_PATHS_SQL,
    errors.regression_metrics: errors_sql.REGRESSION_METRICS_SQL,
    errors.error_direction: errors_sql.ERROR_DIRECTION_SQL,
    errors.rating_band_errors: errors_sql.BAND_ERRORS_SQL,
    errors.largest_errors: errors_sql.LARGEST_ERRORS_SQL,
    errors.largest_errors_with_attributes: errors_sql.ANONYMOUS_LARGEST_ERRORS_SQL,
    errors.feature_error_spearman: errors_sql.RANK_CORRELATIONS_SQL,
    errors.errors_by_position: errors_sql.POSITION_ERRORS_SQL,
    errors.player_error_profile: errors_sql.PLAYER_ERRORS_SQL,
    errors.compare_rerun_predictions: errors_sql.RERUN_COMPARISON_SQL,
    errors.publish_predictions: errors_sql.PUBLISHED_PREDICTIONS_SQL,
    consistency.validate_run_artifacts: consistency_sql.RUN_PROBLEM_COUNTS_SQL,
    consistency.load_evaluation_data: consistency_sql.RUN_ADMISSION_SQL,
    consistency.validate_evaluation_documents: consistency_sql.DOCUMENT_STATUS_SQL,
    consistency.find_absolute_paths: consistency_sql.ABSOLUTE_PATHS_SQL,
    consistency.check_training_histories: consistency_sql.HISTORY_VIOLATIONS_SQL,
    consistency.check_recorded_metrics: consistency_sql.METRIC_VIOLATIONS_SQL,
    consistency.check_reference_record: consistency_sql.REPRODUCTION_VIOLATIONS_SQL,
    consistency.check_feature_order: consistency_sql.FEATURE_VIOLATIONS_SQL,
    consistency.check_prediction_values: consistency_sql.PREDICTION_FAULTS_SQL,
    consistency.check_prediction_counts: consistency_sql.PREDICTION_COUNTS_SQL,
    consistency.check_population_overlap: consistency_sql.POPULATION_OVERLAP_SQL,
    consistency.check_unknown_populations: consistency_sql.UNKNOWN_POPULATIONS_SQL,
    explorer.explorer_overview: explorer_sql.OVERVIEW_SQL,
    explorer.training_summary: explorer_sql.TRAINING_SUMMARY_SQL,
    explorer.training_curves: explorer_sql.TRAINING_CURVES_SQL,
    explorer.stored_rating_bands: explorer_sql.STORED_BANDS_SQL,
    explorer.stored_largest_errors: explorer_sql.STORED_LARGEST_ERRORS_SQL,
    explorer.population_comparison_panels: explorer_sql.COMPARISON_PANELS_SQL,
    explorer.error_histogram: explorer_sql.ERROR_HISTOGRAM_SQL,
    explorer.actual_vs_predicted_grid: explorer_sql.RATING_GRID_SQL,
    explorer.largest_error_bars: explorer_sql.ERROR_BARS_SQL,
    explorer.prediction_filter_bounds: explorer_sql.FILTER_BOUNDS_SQL,
    explorer.filter_match_counts: explorer_sql.MATCH_COUNTS_SQL,
    explorer.export_filtered_predictions: explorer_sql.MATCHING_PREDICTIONS_SQL,
    streams.stream_score_players: streams_sql.ARRIVAL_SCORES_SQL,
    streams.stream_dataset_quality: streams_sql.EDITION_QUALITY_SQL,
    streams.stream_prediction_metrics: streams_sql.RUN_METRICS_SQL,
    streams.stream_daily_errors: streams_sql.DAILY_ERRORS_SQL,
    streams.stream_early_stop_monitor: streams_sql.TRIAL_STATUS_SQL,
}
