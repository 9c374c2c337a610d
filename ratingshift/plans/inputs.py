"""Read and validate each experiment's raw inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.operators.flow import Codebook, load_codebook
from ratingshift.plans import exp1_cleaning, exp2_cleaning
from ratingshift.plans.clean_export import CleanExport
from ratingshift.sources.schemas import EXP1_CODEBOOK, EXP1_EXPORT, EXP2_CODEBOOK, Table
from ratingshift.sources.tables import read_table


def read_codebook(spark: SparkSession, data_dir: str, table: Table) -> Codebook:
    """Read a flow codebook."""
    return load_codebook(read_table(spark, data_dir, table))


def read_waves(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both experiment 2 exports, keyed by wave."""
    return {
        wave: read_table(spark, data_dir, table)
        for wave, table in exp2_cleaning.WAVE_TABLES.items()
    }


def clean_exp1(spark: SparkSession, data_dir: str) -> CleanExport:
    """Read and clean the experiment 1 export."""
    return exp1_cleaning.clean(
        read_table(spark, data_dir, EXP1_EXPORT),
        read_codebook(spark, data_dir, EXP1_CODEBOOK),
    )


def clean_exp2(spark: SparkSession, data_dir: str) -> CleanExport:
    """Read and clean both waves of experiment 2."""
    return exp2_cleaning.clean(
        read_waves(spark, data_dir), read_codebook(spark, data_dir, EXP2_CODEBOOK)
    )
