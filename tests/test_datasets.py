from datetime import date

import pytest
from pyspark.sql import functions as F
from clickembed.operators.splits import Split, split_clicks, assign_entity_splits
from clickembed.plans.datasets import (
    DatasetPaths,
    PreparationSettings,
    prepare_datasets,
    write_split_clicks,
)
from tests.builders import (
    collect_by_session,
    make_clicks_df,
    make_messy_views,
    reference_narratives,
    view,
    write_log,
)
from tests.comparison import assert_same_rows
from tests.spying import capture_parquet_scans

VIEWS = make_messy_views(400)
SPLIT = Split(test_ratio=0.4)
SETTINGS = PreparationSettings(min_visitors=3, min_tokens=3, split=SPLIT)


def test_visitors_and_items_are_split_independently_at_given_ratio(spark):
    clicks_df = spark.range(4000).select(
        F.col("id").cast("string").alias("visitor_id"), F.col("id").alias("item_id")
    )
    test_entities = assign_entity_splits(clicks_df).filter("side = 'test'").collect()
    visitors, items = (
        {row.entity for row in test_entities if row.role == role}
        for role in ("visitor", "item")
    )
    assert len(visitors) == pytest.approx(400, abs=60)
    assert len(items) == pytest.approx(400, abs=60)
    assert len(visitors & items) == pytest.approx(40, abs=20)


def test_splits_have_disjoint_visitors_and_items(spark, tmp_path):
    clicks_df = make_clicks_df(spark, VIEWS)
    train_rows, test_rows = (
        split_df.collect() for split_df in split_clicks(clicks_df, SPLIT)
    )
    for key in ("visitor_id", "item_id"):
        train_ids = {row[key] for row in train_rows}
        test_ids = {row[key] for row in test_rows}
        assert (
            train_ids
            and test_ids
            and not train_ids & test_ids
            and None not in train_ids | test_ids
        )

    write_split_clicks(clicks_df, str(tmp_path), SPLIT)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outcome=test")).collect(), test_rows
    )


def test_preparation_scans_log_three_times(spark, tmp_path):
    log_path = write_log(tmp_path / "log.parquet", VIEWS)
    paths = DatasetPaths.under(str(tmp_path / "out"))
    scans = capture_parquet_scans(
        spark,
        lambda: prepare_datasets(
            spark, "2024-05-01", "2024-05-31", log_path, paths, SETTINGS
        ),
    )
    assert len(scans) == 3
