"""Look up or compare schools by name, using only the published reports."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.publication import Publication
from spendlens.operators.compare import compare_schools
from spendlens.operators.trends import OPEN_YEAR, keep_complete_years
from spendlens.schemas import TABLE_SCHEMAS


def look_up_schools(
    spark: SparkSession,
    reports_path: str,
    requests: str | tuple[str, str] | DataFrame,
    open_year: int = OPEN_YEAR,
) -> DataFrame:
    """Return the requested schools' metrics, history before ``open_year`` and category profiles, side by side.

    ``requests`` is a display name, a pair of them, or a DataFrame of ``pair_id``, ``left_name`` and ``right_name``.
    """
    if not isinstance(requests, DataFrame):
        left, right = (requests, None) if isinstance(requests, str) else requests
        request_table = pa.table(
            {
                "pair_id": [1],
                "left_name": [left],
                "right_name": pa.array([right], pa.string()),
            }
        )
        requests = spark.createDataFrame(request_table, TABLE_SCHEMAS["entity_pairs"])
    summary_df, yearly_df, normalized_df = map(
        Publication(spark, reports_path).read, ("avg", "years", "normalized")
    )
    return compare_schools(
        summary_df, keep_complete_years(yearly_df, open_year), normalized_df, requests
    )
