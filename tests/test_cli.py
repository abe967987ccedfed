import json

import pytest

from clickembed.cli import main
from clickembed.models.skipgram import TokenVectors
from clickembed.plans.session_table import SessionTable
from clickembed.queries import datasets, logs, tables
from tests.comparison import run_sql


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_command(name: str, *options: str) -> str:
        output_path = str(tmp_path / name)
        log_path = tables.path(data_dir, "item_views")
        date_args = (
            [] if name == "ingest" else ["--start", tables.START, "--end", tables.END]
        )
        main(
            [
                name,
                *date_args,
                "--item-log",
                log_path,
                "--output",
                output_path,
                *options,
            ]
        )
        return output_path

    return run_command


def test_prepare_prints_funnel_counts(run, data_dir, capsys):
    run("prepare")
    assert [json.loads(capsys.readouterr().out)] == run_sql(
        datasets.PREPARATION_COUNTS_SQL, data_dir
    ).to_pylist()


def test_skipgram_stores_vectors(spark, run):
    assert (
        TokenVectors.load(spark, run("skipgram", "--width", "7") + "/vectors").width
        == 7
    )


def test_trained_autoencoder_produces_recommendations(spark, run, data_dir):
    content_args = [
        "--content-table",
        f"parquet.`{tables.path(data_dir, 'item_content')}`",
    ]
    model_path = (
        run("autoencoder", *content_args, "--epochs", "1", "--lookup", "per_item")
        + "/model"
    )
    recommendations_df = spark.read.parquet(
        run("recommend", *content_args, "--model", model_path, "--top", "2")
    )
    assert {row["rank"] for row in recommendations_df.collect()} == {1, 2}


def test_sessions_builds_session_table(spark, run, data_dir):
    stored_df = SessionTable(spark, run("sessions")).narratives()
    assert stored_df.count() == len(run_sql(datasets.DATED_SESSIONS_SQL, data_dir))


def test_ingest_processes_available_events_and_stops(spark, run, data_dir, tmp_path):
    location_log_path = tables.path(data_dir, "location_views")
    table_path = run(
        "ingest",
        "--location-log",
        location_log_path,
        "--checkpoint",
        str(tmp_path / "progress"),
    )
    assert spark.read.parquet(table_path).count() == len(
        run_sql(logs.ALL_VALID_EVENTS_SQL, data_dir)
    )


def test_train_validate_and_recommend_from_prepared_datasets(
    spark, run, data_dir, tmp_path, capsys
):
    content_args = [
        "--content-table",
        f"parquet.`{tables.path(data_dir, 'item_content')}`",
    ]
    options = ["--datasets", run("prepare"), *content_args, "--epochs", "3"]
    main(["train", *options, "--output", str(tmp_path / "both")])
    assert TokenVectors.load(spark, str(tmp_path / "both/skip_gram")).table.rows > 0

    main(["validate", *options, "--holdout", "0.3", "--output", str(tmp_path / "kept")])
    best_checkpoint = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert sorted(path.name for path in (tmp_path / "kept").iterdir()) == [
        "best-0",
        "best-1",
        "history",
        "progress",
    ]
    assert best_checkpoint["recall"] == max(
        row.recall
        for row in spark.read.parquet(str(tmp_path / "kept/history")).collect()
    )
    for model_path in (best_checkpoint["folder"], str(tmp_path / "both/vae")):
        assert (
            spark.read.parquet(
                run("recommend", *content_args, "--model", model_path, "--top", "1")
            ).count()
            > 0
        )


def test_catalog_model_trains_and_produces_recommendations(spark, run, data_dir):
    content_args = [
        "--content-table",
        f"parquet.`{tables.path(data_dir, 'item_content')}`",
    ]
    output_path = run("catalog", *content_args, "--epochs", "2", "--batch-size", "20")
    assert spark.read.parquet(f"{output_path}/history").selectExpr(
        "max(epoch)", "max(n_narratives)"
    ).first() == (2, 20)
    assert (
        spark.read.parquet(
            run("recommend", *content_args, "--model", f"{output_path}/training/model")
        ).count()
        > 0
    )


def test_coldstart_evaluates_rolling_dataset_version(spark, data_dir, tmp_path, capsys):
    item_log_paths = [
        tables.path(data_dir, name) for name in ("item_views", "agency_item_views")
    ]
    main(
        [
            "roll",
            "--end",
            tables.END,
            "--item-log",
            *item_log_paths,
            "--test-ratio",
            "0.4",
            "--output",
            str(tmp_path),
        ]
    )
    n_test_rows = spark.read.json(json.loads(capsys.readouterr().out)["test"]).count()
    content_args = [
        "--content-table",
        f"parquet.`{tables.path(data_dir, 'item_content')}`",
    ]
    main(
        [
            "coldstart",
            "--datasets",
            str(tmp_path),
            *content_args,
            "--epochs",
            "1",
            "--output",
            str(tmp_path / "ranks"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "ranks")).count() == n_test_rows > 0
