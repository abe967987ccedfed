"""Autoencoder inference interface: weights bound to a vocabulary and item description vectors.

Examples are rows with an ``active`` column; see :mod:`clickembed.operators.examples`. Models compute
in double precision and decode the latent mean unless latents are supplied, so results are deterministic.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix, with_columns
from clickembed.functions.vectors import affine_transform
from clickembed.models.autoencoder import network
from clickembed.models.autoencoder.network import (
    LOOKUP_MODES,
    LatentDistribution,
    Parameters,
)
from clickembed.operators.ranking import ScoreMatrix, ScoreReducer
from clickembed.operators.sums import Batches
from clickembed.operators.tiles import PartialResults
from clickembed.sources.datasets import write_vocabulary
from clickembed.sources.staging import Sized

# One value per slot must fit in a single checkpoint row, and in the broadcast of content offsets.
MAX_SLOTS = 1 << 26

LATENT_FIELDS = "mu array<double>, logvar array<double>"

EncodedBatches = Iterator[tuple[pa.RecordBatch, LatentDistribution]]
EncodedKernel = Callable[[EncodedBatches, Parameters, np.ndarray], Batches]


@dataclass(frozen=True)
class Autoencoder(ABC):
    """Base class for fitted models. ``core`` holds the layers whose size does not depend on the vocabulary."""

    vocabulary: Sized
    core: Parameters
    lookup: str

    id_type = "int"

    def __post_init__(self) -> None:
        if self.lookup not in LOOKUP_MODES:
            raise ValueError(
                f"lookup must be one of {LOOKUP_MODES}, got {self.lookup!r}"
            )

    @property
    def latent_width(self) -> int:
        return len(self.core["enc_mu.bias"])

    def with_lookup(self, lookup: str) -> "Autoencoder":
        return replace(self, lookup=lookup)

    def save(self, model_dir: str, **metadata: float | str) -> None:
        """Write the weights, with the lookup mode and any metadata, and the vocabulary that maps slots to items."""
        columns = {
            name: F.lit(value)
            for name, value in {"lookup": self.lookup, **metadata}.items()
        }
        write_vocabulary(self.vocabulary.frame, f"{model_dir}/vocabulary")
        self.checkpoint().withColumns(columns).write.mode("overwrite").parquet(
            f"{model_dir}/weights"
        )

    @abstractmethod
    def release(self) -> None:
        """Release the model's broadcast. The model can still be saved afterwards, but not used for inference."""

    @abstractmethod
    def checkpoint(self) -> DataFrame:
        """Return the weights as a checkpoint table."""

    @abstractmethod
    def encode(self, examples: DataFrame) -> DataFrame:
        """Add the latent mean ``mu`` and log-variance ``logvar``."""

    @abstractmethod
    def map_encoded(
        self, examples: DataFrame, kernel: EncodedKernel, schema: str
    ) -> PartialResults:
        """Call ``kernel(encoded, parameters, slots)``, covering each (encoded example, slot) pair exactly once."""

    def map_scores(
        self, examples: DataFrame, reducer: ScoreReducer, schema: str
    ) -> PartialResults:
        """Pass every slot's probability to ``reducer``, whose input rows include ``mu`` and ``logvar``."""

        def score_batches(
            encoded: EncodedBatches, parameters: Parameters, slots: np.ndarray
        ) -> Batches:
            for batch, latent in encoded:
                rows = with_columns(
                    batch,
                    mu=to_list_array(latent.mu),
                    logvar=to_list_array(latent.logvar),
                )
                yield reducer(
                    ScoreMatrix(rows, network.decode(parameters, latent.mu), slots)
                )

        return self.map_encoded(examples, score_batches, schema)

    @abstractmethod
    def map_decoded(
        self, latents: DataFrame, reducer: ScoreReducer, schema: str
    ) -> PartialResults:
        """Like :meth:`map_scores`, but run only the decoder, on rows that already have a latent ``z``."""


def project_item_embeddings(item_vectors: DataFrame, core: Parameters) -> DataFrame:
    """Replace each item's description ``vector`` with its learned ``embedding`` and content ``score``.

    Only the two content layers are used, so this also works for cold-start items with no views.
    """

    @F.arrow_udf("embedding array<double>, score double")
    def project(vectors: pa.Array) -> pa.Array:
        embeddings = (
            to_matrix(vectors) @ core["content1.weights"].T + core["content1.bias"]
        )
        scores = embeddings @ core["content2.weights"][0] + core["content2.bias"]
        return pa.StructArray.from_arrays(
            [to_list_array(embeddings), pa.array(scores)], ["embedding", "score"]
        )

    passthrough_cols = item_vectors.drop("vector").columns
    return item_vectors.withColumn("projected", project("vector")).select(
        *passthrough_cols, "projected.*"
    )


def compute_content_offsets(
    vectors: DataFrame, core: Parameters, n_slots: int
) -> np.ndarray:
    """Return each slot's content offset. Executors reduce the ``vector`` of each ``item_index`` to this scalar."""
    if n_slots > MAX_SLOTS:
        raise ValueError(f"a model can have at most {MAX_SLOTS} slots, got {n_slots}")
    projection = network.compute_content_projection(
        network.cast_parameters(core, np.float64)
    )
    offset_expr = affine_transform(F.col("vector"), projection[None], np.zeros(1))[0]
    offset_table = vectors.select("item_index", offset_expr.alias("lift")).toArrow()
    offsets = np.zeros(n_slots)
    offsets[offset_table["item_index"].to_numpy()] = offset_table["lift"].to_numpy()
    return offsets


def latent_to_struct_array(latent: LatentDistribution) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [to_list_array(latent.mu), to_list_array(latent.logvar)], ["mu", "logvar"]
    )
