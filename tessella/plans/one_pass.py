"""k-means on gray pixels in a single pass over the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.operators.cluster import centres_table
from tessella.operators.coreset import summary, summary_centres
from tessella.plans.common import valid
from tessella.plans.kmeans import DEFAULT_K


def one_pass_kmeans(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Centres of the test records' gray vectors, from a stored summary of bounded size.

    ``operators.coreset.summary`` adds later records to the summary; earlier ones are not read again.
    """
    points = summary(valid(spark, folder, "test", ["record_id", "payload"]))
    return centres_table(spark, summary_centres(points, k)).select("cluster", "center")
