"""Sampling and aggregation of encoded sessions (rows with ``mu`` and ``logvar``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.draws import DEFAULT_SEED, standard_normal
from clickembed.functions.vectors import mean_vector


def latent_noise(
    width: int | Column, *keys: Column, seed: int = DEFAULT_SEED
) -> Column:
    """Return an array of independent standard normal samples, deterministic given the keys and seed."""
    dimensions = F.sequence(F.lit(1), F.lit(width))
    return F.transform(
        dimensions, lambda dimension: standard_normal(*keys, dimension, seed=seed)
    )


def sample_latents(
    encoded: DataFrame, key: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``z``, a reproducible sample from each row's latent distribution."""
    noise = latent_noise(F.size("mu"), key, seed=seed)
    scaled_noise = F.zip_with(
        noise, "logvar", lambda eps, logvar: eps * F.exp(logvar / 2)
    )
    return encoded.withColumn(
        "z", F.zip_with("mu", scaled_noise, lambda mu, offset: mu + offset)
    )


def mean_latents(encoded: DataFrame, key: str, width: int) -> DataFrame:
    """Compute the row count (``n_narratives``) and mean ``embedding`` per key."""
    embedding = mean_vector(F.col("mu"), width).alias("embedding")
    return encoded.groupBy(key).agg(F.count("*").alias("n_narratives"), embedding)


def compute_dimension_stats(encoded: DataFrame) -> DataFrame:
    """Compute statistics per latent ``dimension``. Near-zero ``var_mu`` and ``mean_kld`` indicate posterior collapse."""
    mu = F.col("value.mu")
    logvar = F.col("value.logvar")
    return (
        encoded.select(
            F.posexplode(F.arrays_zip("mu", "logvar")).alias("dimension", "value")
        )
        .groupBy("dimension")
        .agg(
            F.avg(mu).alias("mean_mu"),
            F.var_pop(mu).alias("var_mu"),
            F.avg(F.exp(logvar / 2)).alias("mean_sigma"),
            F.avg((mu * mu + F.expm1(logvar) - logvar) / 2).alias("mean_kld"),
        )
    )
