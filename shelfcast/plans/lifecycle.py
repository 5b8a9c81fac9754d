"""Model selection and promotion jobs backed by the run store.

The run store is located at ``runs_dir`` and can be shared with the training jobs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, month, trunc, when

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS
from shelfcast.models.experiments import train_and_record
from shelfcast.models.regression import ROUTINE_TREES, TreeSettings
from shelfcast.models.run_store import Run, RunStore, logged_metric, stable_run_id
from shelfcast.operators.features import SALES_FEATURES, make_series_features
from shelfcast.operators.filters import filter_dates, split_by_time
from shelfcast.operators.lookups import join_and_filter_families, get_top_families
from shelfcast.operators.metrics import (
    METRIC_NAMES,
    compute_mean_errors,
    metrics_to_dict,
    compute_regression_metrics,
)
from shelfcast.operators.series import BY_ITEM, day_rows
from shelfcast.plans import training
from shelfcast.session import map_concurrently
from shelfcast.sources.published import register_job_settings, publish, publish_once
from shelfcast.sources.snapshots import read_snapshot, write_snapshot_once
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import (
    read_items,
    read_period_sales,
    read_sales,
    read_table,
    records_to_df,
    table_fingerprint,
    join_feature_attributes,
)

BEST_RUN_SCORES = """
    store_nbr bigint, item_nbr bigint, date date, y_true double, y_pred double,
    run_name string, run_mae double, runner_up_mae double, run_id string
"""
COMPARISON = """
    metric string, n_test bigint, baseline_amount double, standard_amount double,
    tuned_amount double, better_run string,
    standard_run_id string, standard_params map<string, string>,
    tuned_run_id string, tuned_params map<string, string>
"""
DECISIONS = """
    quarter_start date, n_train bigint, n_test bigint, baseline_mae double, challenger_mae double,
    champion_quarter date, champion_mae double, promoted boolean, serving_run_id string
"""

# Maximum number of challenger models trained concurrently.
PARALLEL_CHALLENGERS = 8

# Rows per feature file. The champion scores one month at a time, with one task per file.
FEATURE_FILE_ROWS = 200_000


def score_with_best_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    experiment: str = "tree-depth",
    depths: Sequence[int] = (3, 6),
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Score all daily rows on or after the cutoff with an experiment's best finished run.

    An empty run store is seeded from ``model_runs``. If the experiment has no usable run, one model
    per value in ``depths`` is trained from ``start`` to the cutoff and evaluated through ``end``.
    Publishes ``scores`` with the ID of the run with the lowest MAE. The output is empty if no run
    has an MAE.
    """
    job_dir = resolve_output_dir(spark, output_dir, "score_with_best_run")
    store = RunStore(spark, resolve_output_dir(spark, runs_dir, "runs"))
    sales = read_sales(spark, data_dir)
    if store.runs().isEmpty():
        store.import_runs(read_table(spark, data_dir, "model_runs"))
    if not store.leading_runs(experiment):
        features_df = make_series_features(day_rows(filter_dates(sales, end=end)))
        splits = split_by_time(materialize(filter_dates(features_df, start)), cutoff)
        runs = {
            Run(experiment, f"depth_{d}"): replace(trees, max_depth=d) for d in depths
        }
        map_concurrently(
            spark,
            lambda run: train_and_record(
                store, run, *splits, SALES_FEATURES, runs[run]
            ),
            runs,
        )

    scores = records_to_df(spark, [], BEST_RUN_SCORES)
    if top_runs := store.leading_runs(experiment, 2):
        best_run = top_runs[0]
        model = store.load_model(top_runs[0].run_id, "store_item")
        scoring_df = filter_dates(make_series_features(day_rows(sales)), cutoff)
        scores = model.score(
            join_feature_attributes(scoring_df, data_dir, model.features), SERIES_KEYS
        ).withColumns(
            {
                "run_name": lit(best_run.run_name).cast("string"),
                "run_mae": lit(best_run.mae),
                "runner_up_mae": lit(top_runs[1].mae if top_runs[1:] else None).cast(
                    "double"
                ),
                "run_id": lit(best_run.run_id),
            }
        )
    return publish(scores, f"{job_dir}/scores").drop("run_id")


def compare_standard_and_tuned(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    experiment: str = training.EXPERIMENT,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    n_families: int = defaults.N_FAMILIES,
) -> DataFrame:
    """Compare an experiment's standard and tuned runs on the six error metrics.

    Uses the latest runs of `train_and_log_model` and `tune_and_log_model`, running either job with
    its full default settings if the run store has no run for it. ``baseline_amount`` is the error
    of predicting the training mean. The published ``comparison`` also includes both runs' IDs and
    parameters. Metric values are null if the training or test set is empty.
    """
    job_dir = resolve_output_dir(spark, output_dir, "compare_standard_and_tuned")
    store = RunStore(spark, resolve_output_dir(spark, runs_dir, "runs"))
    job_kwargs = {
        "start": start,
        "end": end,
        "cutoff": cutoff,
        "n_families": n_families,
    }
    jobs = {
        "standard": (training.STANDARD_RUN, training.train_and_log_model),
        "tuned": (training.TUNED_RUN, training.tune_and_log_model),
    }

    def get_or_create_run(variant: str) -> Row | None:
        run_name, job = jobs[variant]
        if not store.latest_run(experiment, run_name):
            job(
                spark,
                data_dir,
                runs_dir=store.root,
                experiment=experiment,
                **job_kwargs,
            )
        return store.latest_run(experiment, run_name)

    runs = dict(zip(jobs, map_concurrently(spark, get_or_create_run, jobs)))
    sales = read_period_sales(spark, data_dir, start, end)
    items = read_items(spark, data_dir)
    daily_df = join_and_filter_families(
        day_rows(sales, BY_ITEM), items, get_top_families(items, n_families)
    )
    train, test = split_by_time(materialize(daily_df), cutoff)
    baseline = metrics_to_dict(
        compute_regression_metrics(_predict_training_mean(train, test)).first()
    )
    n_test, records = test.count(), []
    for metric in METRIC_NAMES:
        record = {
            "metric": metric,
            "n_test": n_test,
            "baseline_amount": baseline[metric],
        }
        for variant, run in runs.items():
            if run and baseline[metric] is not None:
                record[f"{variant}_amount"] = dict(run.metrics)[metric]
                record |= {
                    f"{variant}_run_id": run.run_id,
                    f"{variant}_params": dict(run.params),
                }
        records.append(record)
    tuned_is_better = F.abs("tuned_amount") < F.abs("standard_amount")
    better_run = when(tuned_is_better, "tuned").when(~tuned_is_better, "standard")
    comparison = records_to_df(spark, records, COMPARISON).withColumn(
        "better_run", better_run
    )
    published = publish(comparison, f"{job_dir}/comparison")
    return published.drop(
        *(f"{variant}_{suffix}" for variant in jobs for suffix in ("run_id", "params"))
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Retrain the item model each quarter and promote it only if it outperforms the champion.

    Each challenger is trained on the first two months of its quarter and evaluated on the third
    against the champion, the most recently promoted model. Publishes ``decisions`` with the serving
    run after each quarter. Rerunning with the same ``output_dir`` skips completed work.
    """
    job_dir = resolve_output_dir(spark, output_dir, "retrain_and_promote")
    store = RunStore.of_job(spark, runs_dir, job_dir)
    features_dir = f"{job_dir}/features"
    inputs = {
        "sales": table_fingerprint(spark, data_dir, "daily_sales"),
        "trees": trees,
    }
    job_id = register_job_settings(spark, job_dir, inputs)
    sales = read_sales(spark, data_dir)
    features_df = write_snapshot_once(
        spark,
        features_dir,
        lambda: make_series_features(day_rows(sales)),
        FEATURE_FILE_ROWS,
    )
    quarters = _get_backtest_quarters(features_df)
    n_fits = min(len(quarters), PARALLEL_CHALLENGERS)
    runs = {
        quarter: Run(
            "quarterly-demand", f"from_{quarter}", stable_run_id(job_id, quarter)
        )
        for quarter in quarters
    }

    def split_quarter(quarter: date) -> tuple[DataFrame, DataFrame]:
        third_month = quarter.replace(month=quarter.month + 2)
        quarter_end = (third_month + timedelta(days=31)).replace(day=1) - timedelta(
            days=1
        )
        return split_by_time(
            read_snapshot(spark, features_dir, quarter, quarter_end), third_month
        )

    def train_challenger(quarter: date) -> None:
        if not store.has_run(runs[quarter].run_id):
            train, test = split_quarter(quarter)
            train_and_record(
                store, runs[quarter], train, test, SALES_FEATURES, trees, n_fits=n_fits
            )

    def evaluate_challenger(quarter: date, champion: date | None) -> DataFrame:
        train, test = split_quarter(quarter)
        metrics = {
            "baseline_mae": compute_mean_errors(_predict_training_mean(train, test))
            .first()
            .mae,
            "challenger_mae": mae_by_run_id[runs[quarter].run_id],
        }
        if champion:
            champion_scores = store.load_model(runs[champion].run_id).score(
                test, SERIES_KEYS
            )
            metrics["champion_mae"] = compute_mean_errors(champion_scores).first().mae
        promoted = not champion or metrics["challenger_mae"] < metrics["champion_mae"]
        serving_id = runs[quarter if promoted else champion].run_id
        decision = {
            "champion_quarter": champion,
            "promoted": promoted,
            "serving_run_id": serving_id,
        }
        return records_to_df(spark, [quarters[quarter] | metrics | decision], DECISIONS)

    # Challengers are independent and train concurrently; only promotion decisions are sequential.
    map_concurrently(spark, train_challenger, quarters, PARALLEL_CHALLENGERS)
    job_runs = store.runs().filter(
        col("run_id").isin([run.run_id for run in runs.values()])
    )
    mae_by_run_id = dict(job_runs.select("run_id", logged_metric("MAE")).collect())
    champion, decisions = None, []
    for quarter in quarters:
        published = publish_once(
            spark,
            f"{job_dir}/quarters/{quarter}",
            partial(evaluate_challenger, quarter, champion),
        )
        decisions.append(published.first().asDict())
        champion = quarter if decisions[-1]["promoted"] else champion
    published = publish(
        records_to_df(spark, decisions, DECISIONS), f"{job_dir}/decisions"
    )
    return published.drop("serving_run_id")


def _get_backtest_quarters(days: DataFrame) -> dict[date, dict]:
    """Collect train and test row counts for each quarter that has both, in date order."""
    in_third_month = month("date") % 3 == 0
    row_counts = days.groupBy(trunc("date", "quarter").alias("quarter_start")).agg(
        count_if(~in_third_month).alias("n_train"),
        count_if(in_third_month).alias("n_test"),
    )
    eligible_quarters = row_counts.filter("n_train > 0 AND n_test > 0").collect()
    return {row.quarter_start: row.asDict() for row in sorted(eligible_quarters)}


def _predict_training_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    mean = train.agg(avg("units")).scalar()
    return test.select(col("units").alias("y_true"), mean.alias("y_pred"))
