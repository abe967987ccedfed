"""The reporting month and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.models.autoencoder.loading import autoencoder_from_checkpoint
from clickembed.models.autoencoder.model import Autoencoder
from clickembed.operators.vocabulary import stage_and_validate_vocabulary
from clickembed.plans.datasets import load_clicks
from clickembed.sources.content import read_content
from clickembed.sources.event_logs import read_event_log
from clickembed.sources.schemas import SESSION_KEY_SCHEMA
from clickembed.sources.staging import Sized, spread

START, END = "2024-05-01", "2024-05-31"
NARRATIVE_KEY = ["narrative_id"]
CONTENT_VIEW = "clickembed_item_content"

SCHEMAS = {
    "item_content": "item_id bigint, description_embeddings array<float>",
    "archived_narratives": f"narrative_id bigint, fold string, {SESSION_KEY_SCHEMA}, narrative array<string>",
    "narrative_lines": "line_id bigint, file_path string, line_text string",
    "model_vocab": "item_token string, item_index bigint",
    "model_weights": "layer string, unit bigint, weights array<float>, bias float",
}


def path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path(data_dir, table_name))


def read_logs(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    return read_event_log(spark, [path(data_dir, name) for name in table_names])


def read_clicks(
    spark: SparkSession, data_dir: str, with_locations: bool = False
) -> DataFrame:
    location_log_path = path(data_dir, "location_views") if with_locations else None
    return load_clicks(
        spark, START, END, path(data_dir, "item_views"), location_log_path
    )


def content_table(spark: SparkSession, data_dir: str) -> str:
    """Register the description embeddings as a temp view in place of a catalog table, and return the view name."""
    read(spark, data_dir, "item_content").createOrReplaceTempView(CONTENT_VIEW)
    return CONTENT_VIEW


def content(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_content(spark, content_table(spark, data_dir))


def read_archived_narratives(
    spark: SparkSession, data_dir: str, fold: str | None = None
) -> DataFrame:
    """Read the archived narratives, optionally filtered to a single fold."""
    narratives_df = spread(read(spark, data_dir, "archived_narratives"))
    return narratives_df.filter(F.col("fold") == fold) if fold else narratives_df


def read_narrative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "narrative_lines"))


def vocabulary(spark: SparkSession, data_dir: str) -> Sized:
    return stage_and_validate_vocabulary(read(spark, data_dir, "model_vocab"))


def model(spark: SparkSession, data_dir: str) -> Autoencoder:
    """Load the autoencoder from the saved checkpoint and validate it against the saved vocabulary."""
    weights_df = read(spark, data_dir, "model_weights")
    return autoencoder_from_checkpoint(
        weights_df, vocabulary(spark, data_dir), content(spark, data_dir)
    )
