"""Ready-made jobs over a folder of passenger tables.

Each function takes a ``SparkSession`` and the folder holding ``manifest``,
``manifest_csv``, ``voyages`` and ``ports`` (one Parquet dataset each) and
returns the job's result as a DataFrame. Jobs that must leave files behind
(tables, reports, checkpoints) write them into a fresh run folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.columns import with_nan_as_null
from shipshape.operators.joins import checked_broadcast
from shipshape.operators import diagnostics, duplicates, encode, graph, model, outliers, profile, stats
from shipshape.plans import backtest, bookings, by_voyage, corrections, departures, drift, parties, periods, rules, train_test
from shipshape.plans import manifest as prep
from shipshape.plans import voyages as voyage_plans
from shipshape.sources import csv_lines, sinks
from shipshape.sources.tables import CSV_DELIVERIES, MANIFEST, MANIFEST_CSV, PORTS, VOYAGES, read_table, stream_glob, table_path
from shipshape.streaming import common as streaming_common
from shipshape.streaming import csv_ingest, dedupe, deliveries, flags, incremental, quality
from shipshape.session import case_sensitive_session, new_run_folder


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)


def _preparation(spark: SparkSession, folder: str) -> prep.Preparation:
    return prep.Preparation(_manifest(spark, folder))


@contextmanager
def _prepared(spark: SparkSession, folder: str) -> Iterator[prep.Preparation]:
    """A preparation for a job that writes or collects its result, whose kept tables are then released."""
    run = _preparation(spark, folder)
    try:
        yield run
    finally:
        run.release()


def _reported(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    """Write a report of a few rows as a headed CSV file and return the same rows, computed once."""
    rows = spark.createDataFrame(report.collect(), report.schema)
    sinks.write_csv_report(rows, f"{new_run_folder(spark, job)}/report")
    return rows


# ----------------------------------------------------------------------------- profiling


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the manifest with their 1-based position and Spark type."""
    return profile.schema_report(_manifest(spark, folder))


def manifest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column quality report of the raw manifest, written as a headed CSV report."""
    report = profile.quality_report(_manifest(spark, folder), order_by=["LoadedAt", "PassengerId"])
    return _reported(spark, report, "manifest_quality_report")


def readable_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report over the readable cleaned table, written as a headed CSV report."""
    with _prepared(spark, folder) as run:
        report = profile.quality_report(run.readable, order_by=["PassengerId"])
        return _reported(spark, report, "readable_quality_report")


def manifest_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per manifest column, ranked, written as a CSV report."""
    report = profile.missing_report(_manifest(spark, folder))
    return _reported(spark, report, "manifest_missing_report")


def processed_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the model table (checks not applied), written as a CSV report."""
    with _prepared(spark, folder) as run:
        return _reported(spark, profile.missing_report(run.model), "processed_missing_report")


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest columns with missing cells: count, share of rows, rank."""
    return profile.missing_columns(_manifest(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per manifest column."""
    return profile.approx_distinct_counts(_manifest(spark, folder))


def manifest_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows in load order (a top-k, merged from per-partition top-k)."""
    return _manifest(spark, folder).orderBy("LoadedAt", "PassengerId").limit(5)


def numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, median, min and max of Age, Fare, SibSp and Parch over distinct rows."""
    rows = with_nan_as_null(_manifest(spark, folder), ["Age", "Fare"]).distinct()
    return stats.numeric_summary(rows, ["Age", "Fare", "SibSp", "Parch"])


# ----------------------------------------------------------------------------- duplicates


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, rows beyond the first copy and rows repeated, over all manifest columns."""
    return duplicates.duplicate_summary(_manifest(spark, folder))


def distinct_manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest without exact copies, written as a table."""
    path = sinks.write_table(
        duplicates.distinct_rows(_manifest(spark, folder)), f"{new_run_folder(spark, 'distinct_manifest_rows')}/table"
    )
    return spark.read.parquet(path)


def duplicate_passenger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger ids found in more than one row, with copies and distinct versions (more than one version fails the id check)."""
    return duplicates.repeated_keys(_manifest(spark, folder), "PassengerId")


# ----------------------------------------------------------------------------- features and imputation


def title_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row's raw title token and its normalised title (Mr, Miss, Mrs, Master or Rare)."""
    return prep.title_tokens(_manifest(spark, folder).distinct())


def title_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct rows carry each (raw token, title) pair, to review the rare-title rule."""
    titles = prep.title_tokens(_manifest(spark, folder).distinct())
    return titles.groupBy("token", "Title").agg(F.count(F.lit(1)).alias("passengers"))


def ticket_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows and total fare per ticket: the basis of TicketGroupSize and FarePerPerson."""
    rows = with_nan_as_null(_manifest(spark, folder), ["Fare"]).distinct()
    return (
        rows.where(F.col("Ticket").isNotNull())
        .groupBy("Ticket")
        .agg(F.count(F.lit(1)).alias("group_size"), F.sum("Fare").alias("total_fare"))
    )


def age_group_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median age per Sex x Pclass x Title group before imputation, with row and missing counts."""
    rows = _manifest(spark, folder)
    return prep.age_group_medians(prep.featured_base(rows), rows.count())


def approx_age_group_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median age per Sex x Pclass x Title group from mergeable sketches (1% rank error), for very large groups."""
    return prep.approx_age_group_medians(prep.featured_base(_manifest(spark, folder)), eps=0.01)


def age_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row's raw and filled age and where the fill came from (observed, group or fallback)."""
    return _preparation(spark, folder).imputed_with_source().select("PassengerId", "Age_raw", "Age", "age_source")


def embarked_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Embarkation port of each distinct row, missing ones filled with the most frequent port."""
    rows = _manifest(spark, folder).distinct()
    mode = rows.agg(F.mode("Embarked", deterministic=True)).collect()[0][0]
    return rows.select(
        "PassengerId",
        F.coalesce(F.col("Embarked"), F.lit(mode).cast("string")).alias("Embarked"),
        (F.col("Embarked").isNull() & F.lit(mode).isNotNull()).alias("filled"),
    )


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row of what de-duplication and imputation did: rows removed, values filled, fill values."""
    with _prepared(spark, folder) as run:
        return run.imputation_audit()


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each categorical column before imputation, smallest value on a tie."""
    base = prep.featured_base(_manifest(spark, folder))
    return stats.column_modes(base, prep.CATEGORICAL, numeric=["Pclass"])


def featured_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated manifest with derived features and Age and Embarked imputed."""
    return _preparation(spark, folder).featured


# ----------------------------------------------------------------------------- outliers


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Tukey fences for Age and Fare at 1.5 and 3.0 IQR over the featured rows."""
    with _prepared(spark, folder) as run:
        return run.iqr_fences()


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey fences from sketched quartiles (0.1% rank error), for tables too large for exact quantiles."""
    featured = _preparation(spark, folder).featured
    return outliers.iqr_fences(featured, prep.OUTLIER_FEATURES, prep.MULTIPLIERS, approx_eps=0.001)


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The fences and rows outside them, written as a CSV report."""
    with _prepared(spark, folder) as run:
        return _reported(spark, run.outlier_summary(), "outlier_summary")


def outlier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by the 3.0 x IQR rule with the reason, written as a table and as CSV files."""
    out = new_run_folder(spark, "outlier_audit")
    with _prepared(spark, folder) as run:
        removed = spark.read.parquet(sinks.write_table(run.removed, f"{out}/table"))
    sinks.write_csv(removed, f"{out}/removed")
    return removed


def outlier_policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each IQR multiplier would remove and the survival rate it would leave."""
    run = _preparation(spark, folder)
    return outliers.policy_impact(run.featured, run.fences, prep.LABEL)


def outlier_policy_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed and survival rate left for every IQR multiplier that makes a difference."""
    with _prepared(spark, folder) as run:
        curve = outliers.policy_curve(run.featured, {f.feature: (f.q1, f.q3) for f in run.removal_fences()}, prep.LABEL)
        return spark.read.parquet(sinks.write_table(curve, f"{new_run_folder(spark, 'outlier_policy_curve')}/curve"))


def readable_table(spark: SparkSession, folder: str) -> DataFrame:
    """The readable cleaned table, written as a table."""
    with _prepared(spark, folder) as run:
        return spark.read.parquet(sinks.write_table(run.readable, f"{new_run_folder(spark, 'readable_table')}/table"))


# ----------------------------------------------------------------------------- encoding and scaling


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted one-hot levels of every categorical column of the readable table, with column names and counts."""
    readable = _preparation(spark, folder).readable
    return encode.category_levels(readable, prep.CATEGORICAL).drop("idx")


def scaler_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation per numeric feature, written as a CSV report."""
    with _prepared(spark, folder) as run:
        return _reported(spark, encode.scaler_table(run.readable, prep.NUMERIC), "scaler_parameters")


def prepare_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The full preparation: checks first, then every output written; returns the model table."""
    spark = case_sensitive_session(spark)
    with _prepared(spark, folder) as run:
        written = run.write_outputs(new_run_folder(spark, "prepare_manifest"))
    return spark.read.parquet(written["model"])


def final_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The completeness and unique-id checks of the model table, as rows (check, violations, passed)."""
    return _preparation(spark, folder).checks()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row run summary, written as one JSON document."""
    with _prepared(spark, folder) as run:
        path = sinks.write_json_document(run.run_summary(), f"{new_run_folder(spark, 'run_summary')}/summary")
    return spark.read.schema(prep.RUN_SUMMARY_SCHEMA).json(path)


# ----------------------------------------------------------------------------- diagnostics


def target_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate of the raw manifest and of the readable table."""
    run = _preparation(spark, folder)
    return stats.label_rates(run.manifest, prep.LABEL, "raw").unionByName(
        stats.label_rates(run.readable, prep.LABEL, "readable")
    )


def target_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts over {0, 1} before and after outlier filtering."""
    run = _preparation(spark, folder)
    return diagnostics.label_balance(run.manifest, prep.LABEL, "raw").unionByName(
        diagnostics.label_balance(run.readable, prep.LABEL, "readable")
    )


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and flier counts of Age and Fare, raw and readable: the box plot data."""
    run = _preparation(spark, folder)
    raw = with_nan_as_null(run.manifest, ["Age", "Fare"])
    return diagnostics.boxplot_stats(raw, prep.OUTLIER_FEATURES, "raw").unionByName(
        diagnostics.boxplot_stats(run.readable, prep.OUTLIER_FEATURES, "readable")
    )


def boxplot_fliers(spark: SparkSession, folder: str) -> DataFrame:
    """Every value beyond the box plot whiskers, with its passenger id."""
    run = _preparation(spark, folder)
    raw = with_nan_as_null(run.manifest, ["Age", "Fare"])
    return diagnostics.boxplot_fliers(raw, prep.OUTLIER_FEATURES, "raw", "PassengerId").unionByName(
        diagnostics.boxplot_fliers(run.readable, prep.OUTLIER_FEATURES, "readable", "PassengerId")
    )


def scaling_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """25-bin histograms of Age and Fare before and after standardisation."""
    run = _preparation(spark, folder)
    before, _ = diagnostics.histogram(run.readable, prep.OUTLIER_FEATURES, "before", bins=25)
    scaler = {f: run.scaler[f] for f in prep.OUTLIER_FEATURES}
    return before.unionByName(diagnostics.rescaled_histogram(before, scaler, "after"))


def fare_quartiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fare quartiles per ticket class in the readable table."""
    readable = _preparation(spark, folder).readable
    return stats.grouped_quartiles(readable, ["Pclass"], "Fare").withColumnRenamed("non_null", "non_null_fares")


def survival_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per (Sex, Pclass) in the readable table."""
    readable = _preparation(spark, folder).readable
    y = F.col(prep.LABEL)
    return readable.groupBy("Sex", "Pclass").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(y == 1).alias("survivors"),
        F.try_divide(F.count_if(y == 1).cast("double"), F.count(y)).alias("rate"),
    )


def embarked_counts_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per known port, 0 for ports nobody boarded at."""
    rows = _manifest(spark, folder).distinct()
    ports = checked_broadcast(read_table(spark, folder, PORTS).select("PortCode", "PortName", "IsActive"))
    return stats.counts_over_domain(rows, "Embarked", ports, "PortCode", "passengers")




# ----------------------------------------------------------------------------- voyages and value rules


def _voyages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VOYAGES)


def _ports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PORTS)


def manifest_with_voyage(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row with its voyage, departure and embarkation port details."""
    rows = _manifest(spark, folder).distinct()
    return voyage_plans.with_voyage(rows, _voyages(spark, folder), _ports(spark, folder))


def late_manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows loaded after their voyage departed, with the delay in hours."""
    return voyage_plans.late_rows(_manifest(spark, folder).distinct(), _voyages(spark, folder))


def orphan_voyage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest voyage ids missing from the voyage list, with their rows and passengers."""
    return voyage_plans.orphan_voyages(_manifest(spark, folder), _voyages(spark, folder))


def voyage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per voyage: passengers, survivors, survival rate, missing ages, median fare and berth use."""
    return voyage_plans.voyage_profile(_manifest(spark, folder).distinct(), _voyages(spark, folder))


def value_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows breaking each basic value rule, before any cleaning."""
    rows = _manifest(spark, folder).distinct()
    return rules.violation_counts(rows, _voyages(spark, folder), _ports(spark, folder))


def invalid_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a value rule go to a quarantine table, the rest to the clean table."""
    rows = _manifest(spark, folder).distinct()
    bad, clean = rules.quarantine_split(rows, _voyages(spark, folder), _ports(spark, folder))
    run = new_run_folder(spark, "invalid_row_quarantine")
    sinks.write_table(bad, f"{run}/quarantined")
    sinks.write_table(clean, f"{run}/clean")
    return spark.read.parquet(f"{run}/quarantined").select("PassengerId", "LoadedAt", "broken_rules")


# ----------------------------------------------------------------------------- delivered CSV files


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST_CSV)


def ingest_manifest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows written as a table, unparseable lines to a quarantine table with reasons."""
    rows, quarantined = csv_lines.parse_manifest_lines(_csv_lines(spark, folder))
    run = new_run_folder(spark, "ingest_manifest_csv")
    sinks.write_table(rows, f"{run}/rows")
    sinks.write_table(quarantined, f"{run}/quarantined")
    return spark.read.parquet(f"{run}/rows")


def csv_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, skipped, data lines, parsed and quarantined."""
    lines = _csv_lines(spark, folder)
    rows, _ = csv_lines.parse_manifest_lines(lines)
    return csv_lines.delivery_line_counts(lines, rows)


def csv_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries hold the same lines."""
    return csv_lines.redelivered_files(_csv_lines(spark, folder))


def upsert_csv_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with CSV corrections merged in, latest version winning, written as a table.

    Each run writes a table of its own; running the merge again gives the same rows.
    """
    rows, _ = csv_lines.parse_manifest_lines(_csv_lines(spark, folder))
    merged = corrections.merge_latest(_manifest(spark, folder), rows)
    run = new_run_folder(spark, "upsert_csv_corrections")
    sinks.write_table(merged, f"{run}/merged")
    return spark.read.parquet(f"{run}/merged")


# ----------------------------------------------------------------------------- travel parties


def travel_party_components(spark: SparkSession, folder: str) -> DataFrame:
    """Parties of passengers linked by a shared ticket or a shared non-empty cabin."""
    rows = _manifest(spark, folder).distinct()
    cabin = F.when(F.col("Cabin") != "", F.col("Cabin"))
    return graph.row_components(rows, "PassengerId", [("T", F.col("Ticket")), ("C", cabin)])


# ----------------------------------------------------------------------------- fitting on training rows, modelling


def fit_on_train_apply_to_test(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics fitted on training rows, applied to training and test rows; statistics and tables written."""
    spark = case_sensitive_session(spark)
    tt = train_test.TrainTestPreparation(_manifest(spark, folder))
    written = tt.write(new_run_folder(spark, "fit_on_train_apply_to_test"))
    tt.release()
    return spark.read.parquet(written["train"]).unionByName(spark.read.parquet(written["test"]))


def _model_features(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in (prep.ID, prep.LABEL, "Split")]


def survival_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the L2 logistic regression of survival on the training rows; the model is saved."""
    split = train_test.TrainTestPreparation(_manifest(spark, folder))
    rows = split.model_rows()
    train = rows.where(F.col("Split") == train_test.TRAIN)
    weights = model.fit_logistic(
        train, _model_features(rows), prep.LABEL, save_to=f"{new_run_folder(spark, 'survival_logistic_model')}/model"
    )
    split.release()
    return model.weights_frame(spark, weights)


def survival_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted survival probability of every test row, from the model fitted on the training rows."""
    rows = train_test.TrainTestPreparation(_manifest(spark, folder)).model_rows()
    train = rows.where(F.col("Split") == train_test.TRAIN)
    test = rows.where(F.col("Split") == train_test.TEST)
    weights = model.fit_logistic(train, _model_features(rows), prep.LABEL)
    return model.score(test, weights, prep.ID, prep.LABEL)


def survival_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, log loss and AUC of the survival model on five folds, each held out of its preparation and fit."""
    found = train_test.cross_validate(_manifest(spark, folder), new_run_folder(spark, "survival_cross_validation"))
    return found.select("fold", "test_rows", "skipped_rows", "accuracy", "log_loss", "auc")


def engineered_feature_value(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of the survival model on the test rows, with all features and without each engineered one."""
    run = train_test.TrainTestPreparation(_manifest(spark, folder))
    try:
        return train_test.feature_values(run)
    finally:
        run.release()


def _voyages_prepared(spark: SparkSession, folder: str, job: str) -> dict[str, str]:
    run = by_voyage.VoyagePreparation(_manifest(spark, folder))
    try:
        return run.write(new_run_folder(spark, job))
    finally:
        run.release()


def prepare_manifest_by_voyage(spark: SparkSession, folder: str) -> DataFrame:
    """The preparation with every statistic fitted per voyage: the model rows of all voyages that pass their checks."""
    spark = case_sensitive_session(spark)
    return spark.read.parquet(_voyages_prepared(spark, folder, "prepare_manifest_by_voyage")["model"])


def voyage_preparation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the preparation did to each voyage, and the violations of its checks."""
    spark = case_sensitive_session(spark)
    return spark.read.parquet(_voyages_prepared(spark, folder, "voyage_preparation_audit")["audit"])


# ----------------------------------------------------------------------------- streaming


def _manifest_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_common.file_stream(
        spark, stream_glob(table_path(folder, MANIFEST)), streaming_common.MANIFEST_SCHEMA
    )


def stream_dedupe_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows read as a stream, each distinct row appended once to a table."""
    run = new_run_folder(spark, "stream_dedupe_manifest")
    rows = dedupe.DistinctRows(f"{run}/table")
    streaming_common.run_available(rows.writer(_manifest_stream(spark, folder)), f"{run}/checkpoint")
    return rows.all(spark)


def stream_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest quality report, updated after every micro-batch of arriving rows."""
    run = new_run_folder(spark, "stream_quality_profile")
    profile_stream = quality.QualityProfileStream(f"{run}/state")
    streaming_common.run_available(profile_stream.writer(_manifest_stream(spark, folder)), f"{run}/checkpoint")
    return profile_stream.report(spark)


def stream_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving rows flagged against the 3.0 x IQR fences fitted on the manifest; audit and kept tables."""
    run = _preparation(spark, folder)
    age, fare = run.removal_fences()
    run.release()
    run = new_run_folder(spark, "stream_outlier_flags")
    flag_stream = flags.OutlierFlagStream(f"{run}/tables", age.lower, age.upper, fare.lower, fare.upper)
    streaming_common.run_available(flag_stream.writer(_manifest_stream(spark, folder)), f"{run}/checkpoint")
    return flag_stream.result(spark)


def stream_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV lines parsed as they arrive, with quarantine; returns the parsed rows."""
    run = new_run_folder(spark, "stream_ingest_csv")
    lines = streaming_common.file_stream(
        spark, stream_glob(table_path(folder, MANIFEST_CSV)), streaming_common.CSV_LINE_SCHEMA
    )
    ingest = csv_ingest.CsvIngestStream(f"{run}/tables")
    streaming_common.run_available(ingest.writer(lines), f"{run}/checkpoint")
    sinks.write_table(ingest.quarantined(spark, ended=True), f"{run}/quarantined")
    return ingest.parsed_rows(spark)


def stream_load_complete_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV lines loaded as they arrive, but only whole deliveries; returns what became of each delivery."""
    run = new_run_folder(spark, "stream_load_complete_deliveries")
    lines = streaming_common.file_stream(
        spark, stream_glob(table_path(folder, MANIFEST_CSV)), streaming_common.CSV_LINE_SCHEMA
    )
    stream = deliveries.DeliveryStream(f"{run}/tables", read_table(spark, folder, CSV_DELIVERIES))
    streaming_common.run_available(stream.writer(lines), f"{run}/checkpoint")
    for name, table in zip(("rows", "quarantined", "held_back", "deliveries"), stream.ended(spark), strict=True):
        sinks.write_table(table, f"{run}/{name}")
    return spark.read.parquet(f"{run}/deliveries")


def incremental_prepare_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving rows prepared with statistics written by a full preparation of the manifest."""
    spark = case_sensitive_session(spark)
    run = new_run_folder(spark, "incremental_prepare_restart")
    full = _preparation(spark, folder)
    stats_path = full.stats.write(f"{run}/stats")
    full.release()
    stats = prep.FittedStats.read(spark, stats_path)
    inc = incremental.IncrementalPreparation(f"{run}/state", stats)
    streaming_common.run_available(inc.writer(_manifest_stream(spark, folder)), f"{run}/checkpoint")
    return spark.read.parquet(inc.write_result(spark))


# ----------------------------------------------------------------------------- further checks of the cleaned data


def ticket_fare_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose distinct rows carry more than one fare.

    FarePerPerson divides a ticket's fare by its group size, assuming one shared
    fare per booking; these tickets break that assumption. The distinct count is
    aggregated per (ticket, fare) first, so a ticket holding a large share of all
    rows (a company pass) costs one row per fare in each task.
    """
    rows = with_nan_as_null(_manifest(spark, folder), ["Fare"]).distinct()
    return (
        rows.where(F.col("Ticket").isNotNull())
        .groupBy("Ticket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Fare").alias("fares"),
            F.min("Fare").alias("min_fare"),
            F.max("Fare").alias("max_fare"),
        )
        .where(F.col("fares") > 1)
    )


def survival_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per normalised title in the readable table, to review the rare-title rule."""
    readable = _preparation(spark, folder).readable
    y = F.col(prep.LABEL)
    return readable.groupBy("Title").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(y == 1).alias("survivors"),
        F.try_divide(F.count_if(y == 1).cast("double"), F.count(y)).alias("rate"),
    )


def monthly_feature_drift(spark: SparkSession, folder: str, baseline_end: str = "2026-04-01") -> DataFrame:
    """Drift of each later month's passengers from those loaded before ``baseline_end``, to decide on refitting."""
    return drift.monthly_drift(with_nan_as_null(_manifest(spark, folder), ["Age", "Fare"]).distinct(), baseline_end)


def period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counts and outlier fences of every run of months, from one stored summary per month."""
    stored = periods.add_months(_manifest(spark, folder), f"{new_run_folder(spark, 'period_profile')}/months")
    return periods.period_profiles(stored, periods.all_periods(stored))


def age_imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error of filled ages per Sex x Pclass x Title group, beside that of the plain overall median."""
    return backtest.age_errors(with_nan_as_null(_manifest(spark, folder), ["Age", "Fare"]).distinct())


def prior_survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate of similar passengers on voyages that had ended before each row's own departed."""
    return voyage_plans.prior_survival(_manifest(spark, folder).distinct(), _voyages(spark, folder))


def party_fare_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per person over whole travel parties instead of single tickets."""
    rows = with_nan_as_null(_manifest(spark, folder), ["Fare"])
    return parties.party_fares(rows, travel_party_components(spark, folder))


def double_booked_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of passengers of one voyage with nearly the same name and no conflicting ages: likely booked twice."""
    return bookings.double_bookings(_manifest(spark, folder))


def passenger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every passenger record with the period it was valid, written as a table."""
    rows, _ = csv_lines.parse_manifest_lines(_csv_lines(spark, folder))
    history = corrections.version_history(_manifest(spark, folder), rows)
    return spark.read.parquet(sinks.write_table(history, f"{new_run_folder(spark, 'passenger_history')}/history"))


def departure_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers as recorded at departure, gaps filled from earlier voyages only, with today's label; written as a table."""
    out = new_run_folder(spark, "departure_training_table")
    manifest = _manifest(spark, folder)
    rows, _ = csv_lines.parse_manifest_lines(_csv_lines(spark, folder))
    recorded = departures.recorded_at_departure(manifest, corrections.version_history(manifest, rows), _voyages(spark, folder))
    recorded = spark.read.parquet(sinks.write_table(recorded, f"{out}/recorded"))
    featured = spark.read.parquet(sinks.write_table(departures.with_features(recorded), f"{out}/featured"))
    return spark.read.parquet(sinks.write_table(departures.training_table(featured), f"{out}/training"))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the CSV corrections change in the readable table; the merged manifest, the new table and the changes are written."""
    out = new_run_folder(spark, "correction_impact")
    tables = []
    for name, rows in (("before", _manifest(spark, folder)), ("after", upsert_csv_corrections(spark, folder))):
        run = prep.Preparation(rows)
        try:
            tables.append(spark.read.parquet(sinks.write_table(run.readable, f"{out}/readable_{name}")))
        finally:
            run.release()
    return spark.read.parquet(sinks.write_table(corrections.row_changes(*tables), f"{out}/changes"))
