"""Evaluate the models against their baselines on held-out data and check for data leakage."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.expected import load_expected_sql
from ordermart.model import CUSTOMER, FACT, STAR_TABLES
from ordermart.plans.modelling.loss_lines import load_model, score
from ordermart.plans.star import Star
from ordermart.sources.tables import open_tables
from tests.building import make_fact_row, make_member, make_star
from tests.comparing import assert_matches_sql, collect_rows, run_sql

HELD_OUT_LABELS_SQL = load_expected_sql("held_out_labels")
HELD_OUT_MONTHS_SQL = load_expected_sql("held_out_months")
CUSTOMER_METRICS_SQL = load_expected_sql("customer_figures")


def negate_latest_year_measure(spark, source_dir: str, measure: str) -> dict:
    """Return the star schema tables with `measure` negated on fact rows from 2016 onward."""
    tables = {name: open_tables(spark, source_dir)[name] for name in STAR_TABLES}
    negated = F.expr(f"if(order_date_key >= 20160101, -{measure}, {measure})")
    return tables | {FACT: tables[FACT].withColumn(measure, negated)}


def area_under_roc(is_loss: pd.Series, scores: pd.Series) -> float:
    positives = is_loss.sum()
    negatives = (~is_loss).sum()
    return (scores.rank()[is_loss].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_classifier_matches_or_beats_both_baselines(spark, each_size, warehouse):
    result_df = jobs.loss_line_classifier(spark, each_size, warehouse.root)
    assert_matches_sql(
        result_df.drop("loss_probability"), each_size, HELD_OUT_LABELS_SQL
    )
    scored_pdf = result_df.toPandas().merge(
        pd.read_parquet(Path(each_size) / "fact_sales.parquet")
    )
    assert scored_pdf.loss_probability.between(0, 1).all()

    [(base_rate,)] = run_sql(each_size, load_expected_sql("usual_loss_rate"))[1]
    model_auc = area_under_roc(scored_pdf.is_loss, scored_pdf.loss_probability)
    discount_auc = area_under_roc(scored_pdf.is_loss, scored_pdf.discount.astype(float))
    model_brier = ((scored_pdf.loss_probability - scored_pdf.is_loss) ** 2).mean()
    base_rate_brier = ((base_rate - scored_pdf.is_loss) ** 2).mean()
    assert model_auc >= discount_auc - 0.01
    assert model_brier < base_rate_brier

    metrics_pdf = (
        warehouse.current()["loss_model_quality"].toPandas().set_index("scorer")
    )
    assert list(metrics_pdf.auc[["model", "discount alone"]]) == pytest.approx(
        [model_auc, discount_auc]
    )
    brier_scores = metrics_pdf.squared_error[["model", "usual loss rate"]]
    assert list(brier_scores) == pytest.approx([model_brier, base_rate_brier])


def test_held_out_profits_do_not_leak_into_saved_model(spark, sample, warehouse):
    columns = "sales_key", "loss_probability"
    expected = collect_rows(jobs.loss_line_classifier(spark, sample), *columns)
    modified_tables = negate_latest_year_measure(spark, sample, "profit")
    jobs.loss_line_classifier(spark, modified_tables, warehouse.root)
    lines_df = Star(spark, sample).lines("year_number", "category", "sub_category")
    scored_df = score(load_model(warehouse), lines_df.where("year_number = 2016"))
    assert collect_rows(scored_df, *columns) == expected


def test_classifier_predicts_50_percent_without_training_data(spark, source):
    source_dir = source(
        **make_star([make_fact_row(1), make_fact_row(2, profit="-1", discount="0.8")])
    )
    assert collect_rows(jobs.loss_line_classifier(spark, source_dir)) == [
        (1, False, 0.5),
        (2, True, 0.5),
    ]


def test_classifier_predicts_low_probability_when_training_data_has_no_losses(
    spark, source
):
    fact_rows = [
        make_fact_row(0),
        *(make_fact_row(key, order_date_key=20150101) for key in range(1, 30)),
    ]
    [prediction] = jobs.loss_line_classifier(
        spark, source(**make_star(fact_rows))
    ).collect()
    assert 0 <= prediction.loss_probability < 0.1


def test_forecast_is_competitive_with_seasonal_naive_baseline(
    spark, each_size, warehouse
):
    result_df = jobs.monthly_sales_forecast(spark, each_size, warehouse.root)
    assert_matches_sql(result_df.drop("forecast_sales"), each_size, HELD_OUT_MONTHS_SQL)
    columns = "actual_sales", "prior_year_sales", "forecast_sales"
    actual, baseline, forecast = np.array(collect_rows(result_df, *columns), float).T
    forecast_error = np.abs(forecast - actual).sum()
    baseline_error = np.abs(baseline - actual).sum()
    is_large = open_tables(spark, each_size)[FACT].count() > 100_000
    assert forecast_error <= (0.9 if is_large else 1.2) * baseline_error
    expected = {"forecast_error": forecast_error, "prior_year_error": baseline_error}
    assert warehouse.current().notes == pytest.approx(expected)


def test_held_out_sales_do_not_leak_into_forecast(spark, sample):
    expected, actual = (
        collect_rows(jobs.monthly_sales_forecast(spark, tables).drop("actual_sales"))
        for tables in (
            sample,
            negate_latest_year_measure(spark, sample, "sales_amount"),
        )
    )
    assert expected == actual


def test_forecast_extrapolates_trend_and_seasonality(spark, source):
    fact_rows = [
        make_fact_row(
            date_key,
            order_date_key=date_key,
            sales_amount=80 * month * 1.5 ** (year - 2013),
        )
        for year in range(2013, 2017)
        for month in range(7 if year == 2013 else 1, 13)
        for date_key in [year * 10_000 + month * 100 + 1]
    ]
    forecast_df = jobs.monthly_sales_forecast(spark, source(**make_star(fact_rows)))
    forecast_by_month = dict(
        collect_rows(forecast_df, "month_number", "forecast_sales")
    )
    assert forecast_by_month == pytest.approx(
        {month: 270 * month for month in range(1, 13)}
    )


@pytest.mark.parametrize("growth", [0.1, 0.25, 5])
def test_forecast_extrapolates_steep_trends(spark, source, growth):
    fact_rows = [
        make_fact_row(
            date_key,
            order_date_key=date_key,
            sales_amount=round(6_400 * growth ** (year - 2013), 4),
        )
        for year in range(2013, 2017)
        for date_key in range(year * 10_000 + 101, year * 10_000 + 1_301, 100)
    ]
    forecast_df = jobs.monthly_sales_forecast(spark, source(**make_star(fact_rows)))
    assert (
        collect_rows(forecast_df, "forecast_sales")
        == [(pytest.approx(6_400 * growth**3),)] * 12
    )


def test_clusters_are_compact_and_customers_map_to_nearest_centroid(
    spark, each_size, warehouse
):
    result_df = jobs.customer_value_clusters(spark, each_size, warehouse.root)
    assert_matches_sql(result_df.drop("cluster_id"), each_size, CUSTOMER_METRICS_SQL)
    _, orders, sales, discount, cluster_ids = np.array(collect_rows(result_df), float).T
    features = np.column_stack([np.log(orders), np.log1p(sales.clip(0)), discount])
    centroids = [
        (n, (cluster_ids == n).sum(), *features[cluster_ids == n].mean(0))
        for n in range(4)
    ]
    stored_centroids = collect_rows(warehouse.current()["customer_cluster_centres"])
    assert stored_centroids == [pytest.approx(centroid) for centroid in centroids]

    features = (features - features.mean(0)) / features.std(0)
    distances = np.array(
        [
            ((features - features[cluster_ids == n].mean(0)) ** 2).sum(1)
            for n in range(4)
        ]
    )
    assert (distances.argmin(0) == cluster_ids).mean() >= 0.97
    assert (
        np.choose(cluster_ids.astype(int), distances).sum()
        <= 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize("points", [1, 2, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, source, points):
    amounts = ["100"] * 60 + ["101", "102", "90000"][: points - 1]
    fact_rows = [
        make_fact_row(key, customer_key=key, sales_amount=amount)
        for key, amount in enumerate(amounts)
    ]
    customers = [
        make_member(CUSTOMER, key, customer_id=f"C-{key}")
        for key in range(len(amounts))
    ]
    result_df = jobs.customer_value_clusters(
        spark, source(**make_star(fact_rows, dim_customer=customers))
    )
    assignments = set(collect_rows(result_df, "total_sales", "cluster_id"))
    assert (
        len(assignments) == len({cluster_id for _, cluster_id in assignments}) == points
    )


@pytest.mark.parametrize(
    ("job", "sql", "column"),
    [
        pytest.param(
            jobs.loss_line_classifier,
            HELD_OUT_LABELS_SQL,
            "loss_probability",
            id="classifier",
        ),
        pytest.param(
            jobs.monthly_sales_forecast,
            HELD_OUT_MONTHS_SQL,
            "forecast_sales",
            id="forecast",
        ),
        pytest.param(
            jobs.customer_value_clusters,
            CUSTOMER_METRICS_SQL,
            "cluster_id",
            id="clusters",
        ),
    ],
)
def test_predictions_are_finite_for_edge_case_and_empty_tables(
    spark, awkward, empty, job, sql, column
):
    for source_dir in (awkward, empty):
        result_df = job(spark, source_dir)
        assert_matches_sql(result_df.drop(column), source_dir, sql)
        assert np.isfinite(np.array(collect_rows(result_df, column), float)).all()
