"""Tests for model accuracy on held-out days, target leakage and edge-case inputs."""

import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from packflow.definitions import build_job_sql
from packflow.models.anomalies import detect_machine_anomalies
from packflow.models.demand import forecast_product_demand
from packflow.models.labelling import predict_labelling_seconds
from packflow.models.shortfall import predict_instruction_shortfall
from packflow.reports.production import type_results
from packflow.session import run_concurrently
from tests.support import (
    after_noon,
    make_pull,
    query_duckdb,
    result_line,
    values,
    write_tables,
)


@pytest.fixture(scope="module", params=["fleet", "planted"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "fleet":
        return str(data_root / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("planted"), **generate_synthetic_tables()
    )


def generate_synthetic_tables() -> dict[str, list[dict]]:
    """Generate four weeks of product-dependent speed, shortfall and demand, with edge-case rows."""
    rng, changes, lines = random.Random(6), [], []
    for day_index in range(28):
        day = date(2024, 2, 5) + timedelta(days=day_index)
        batch, texts = {"order_no": f"B{day_index}"}, []
        for product in range(40 + day_index // 7):
            key = {"product_code": f"{product:06d}"}
            qty = rng.randint(2, 8 + product) * (2 if day.weekday() == 5 else 1)
            packed_qty = qty - (rng.random() < (0.6 if product % 3 == 0 else 0.1))
            minutes, seconds = divmod(
                packed_qty * (1 + product % 5) + rng.randint(0, 3), 60
            )
            times = {
                "process_date": f"{day:%y%m%d}",
                "label_end": f"08{minutes:02d}{seconds:02d}",
            }
            line_edge_cases = [
                {"shift_no": "  "},
                {"label_end": "999999"},
                {"machine_no": f"{day_index:02d}"},
            ]
            change_edge_cases = [
                {"qty": None},
                {"process_date": None},
                {"action_code": 3},
            ]
            line = {
                **key,
                **times,
                "actual_qty": packed_qty,
                **rng.choice([{}] * 40 + line_edge_cases),
            }
            change = {**key, **batch, "qty": qty, "process_date": day}
            texts.append(result_line(**line))
            changes.append({**change, **rng.choice([{}] * 40 + change_edge_cases)})
        lines += make_pull(day_index, *texts, **batch)
    return {"instruction_changes": changes, "result_lines": lines}


def test_labelling_time_mae_is_at_most_half_of_median_baseline(spark, data_dir):
    sql = f"""
        SELECT median(seconds) FROM ({build_job_sql(type_results)})
        WHERE actual_qty > 0 AND process_date < DATE '2024-02-26'"""
    [(median,)] = query_duckdb(data_dir, sql)[1]
    pdf = predict_labelling_seconds(spark, data_dir).toPandas()
    mae = (pdf.actual_seconds - pdf.predicted_seconds).abs().mean()
    assert len(pdf) > 250 and mae <= 0.5 * (pdf.actual_seconds - median).abs().mean()


def test_shortfall_model_meets_auc_threshold(spark, data_dir):
    pdf = predict_instruction_shortfall(spark, data_dir).toPandas()
    ranks = pdf.short_probability.rank()
    n_pos = pdf.is_short.sum()
    auc = (ranks[pdf.is_short].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(pdf) - n_pos)
    )
    assert len(pdf) > 250 and auc >= 0.62


def test_unstarted_product_run_increases_shortfall_probability(spark, tmp_path):
    def predict_probability(name: str, *extra_changes: dict) -> float:
        holdout_change = {
            "qty": 2,
            "shift_no": 2,
            "product_code": "000999",
            "process_date": date(2024, 2, 27),
        }
        changes = [{"qty": 2}, holdout_change, *extra_changes]
        lines = make_pull(1, result_line())
        input_dir = write_tables(
            tmp_path / name, instruction_changes=changes, result_lines=lines
        )
        return predict_instruction_shortfall(spark, input_dir).first().short_probability

    assert predict_probability(
        "unstarted", {"qty": 2, "product_code": "000999"}
    ) > predict_probability("none")


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast_df = forecast_product_demand(spark, data_dir)
    extended_df = forecast_product_demand(
        spark, data_dir, predict_from=date(2024, 2, 19)
    )
    baseline_df = extended_df.selectExpr(
        "product_code", "process_date + 7 as process_date", "actual_qty as naive"
    )
    pdf = (
        forecast_df.join(baseline_df, ["product_code", "process_date"], "left")
        .fillna(0)
        .toPandas()
    )
    sse = [((pdf.actual_qty - pdf[c]) ** 2).sum() for c in ("forecast_qty", "naive")]
    assert len(pdf) > 250 and sse[0] <= 0.85 * sse[1]


MODELS = [
    (predict_labelling_seconds, "predicted_seconds"),
    (predict_instruction_shortfall, "short_probability"),
    (forecast_product_demand, "forecast_qty"),
]


@pytest.mark.parametrize(("job", "column"), MODELS)
def test_predictions_are_finite_and_independent_of_partitioning(
    spark, awkward_dir, job, column
):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_spark.conf.set("spark.sql.shuffle.partitions", "7")
    default_df, no_aqe_df = run_concurrently(
        spark, *(partial(job, s, awkward_dir) for s in (spark, no_aqe_spark))
    )
    predictions = np.array(values(default_df, column), dtype=float)
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    assert values(no_aqe_df) == values(default_df)


@pytest.mark.parametrize(("job", "column"), MODELS)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, tmp_path, job, column):
    def predict(label_end: str, packed_store: str, demand: int) -> list:
        holdout_line = result_line(
            process_date="240227", label_end=label_end, store_code=packed_store
        )
        changes = [
            {"qty": 2},
            {"qty": 2, "order_no": "B2", "process_date": date(2024, 2, 27)},
            {"qty": demand, "order_no": "B3", "process_date": date(2024, 2, 27)},
        ]
        lines = [
            *make_pull(1, result_line()),
            *make_pull(2, holdout_line, order_no="B2"),
        ]
        input_dir = write_tables(
            tmp_path / label_end, instruction_changes=changes, result_lines=lines
        )
        return values(job(spark, input_dir), column)

    outcomes = [("080010", "000222", 1), ("093000", "777777", 500)]
    baseline, perturbed = run_concurrently(
        spark, *(partial(predict, *outcome) for outcome in outcomes)
    )
    assert baseline == perturbed != []


def test_detects_injected_anomalies_without_false_positives(plant):
    rng, lines, events = random.Random(4), [], []
    for day in range(1, 15):
        for machine in ("01", "02", "03"):
            seconds = (
                40 if (machine, day) == ("01", 5) else 30 if machine == "03" else 20
            )
            weight = 4600 if (machine, day) == ("02", 9) else 5050
            lines += [
                result_line(
                    machine_no=machine,
                    process_date=f"2402{day:02d}",
                    actual_qty=10,
                    actual_weight=weight + rng.randint(-30, 30),
                    label_start=f"08{minute:02d}00",
                    label_end=f"08{minute:02d}{seconds + rng.randint(-2, 2)}",
                )
                for minute in range(12)
            ]
        for minute in range(0, 60, 10):
            event_kinds = ["request"] if day == 12 else ["request", "reply"]
            event_at = after_noon(days=day - 20, minutes=minute)
            events += [
                {"event_kind": kind, "event_at": event_at} for kind in event_kinds
            ]
    lines.append(
        result_line(machine_no="04", actual_weight="garbled ", label_end="999999")
    )
    site = plant(
        products=[{"nominal_weight": 500}],
        result_lines=make_pull(1, *lines),
        transfer_events=events,
    )
    machine_days_df = site.run(detect_machine_anomalies)
    assert machine_days_df.count() == 43
    assert values(
        machine_days_df.where("needs_maintenance"),
        "process_date",
        "machine_no",
        "reasons",
    ) == [
        (date(2024, 2, 5), "01", ["slow"]),
        (date(2024, 2, 9), "02", ["underfilling"]),
        *(
            (date(2024, 2, 12), machine, ["transfer_faults"])
            for machine in ("01", "02", "03")
        ),
    ]
