"""DataFrame size estimation, used to check that data is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from tallyhouse.sources.files import materialize


def materialize_and_measure(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its uncompressed size in bytes.

    The size is a conservative estimate based on serializing each row as JSON.
    """
    observation = Observation()
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    materialized_df = materialize(
        df.observe(observation, F.sum(row_bytes).alias("bytes")), label
    )
    return materialized_df, observation.get["bytes"] or 0
