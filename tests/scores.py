"""A small balanced dataset whose statistics can be computed by hand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Each subject's scores under conditions a, b and c.
SIX_SUBJECTS = [(1, 3, 4), (2, 2, 5), (3, 5, 5), (4, 5, 7), (5, 7, 6), (3, 2, 6)]


def make_long_scores(
    spark: SparkSession, subject_scores: Sequence[Sequence[float]], first_id: int = 0
) -> DataFrame:
    rows = [
        (f"p{subject_id}", condition, float(score))
        for subject_id, scores in enumerate(subject_scores, first_id)
        for condition, score in zip("abc", scores, strict=False)
    ]
    return spark.createDataFrame(
        rows, "participant_id STRING, condition STRING, score DOUBLE"
    )
