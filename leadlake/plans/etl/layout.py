"""Storage layout and readers for the tables of each layer."""

from pyspark.sql import DataFrame, SparkSession

from leadlake import schemas
from leadlake.operators.silver import SilverTables
from leadlake.sources.tables import read_csv, read_parquet

BRONZE = "bronze"
RESPONSES = "responses"
QUESTIONS = "questions"
FAILED_PAGES = "failed_pages"
FAILED_DEFINITIONS = "failed_definitions"

SILVER = "silver"
ANSWERS_FACT = "form_answers_f"
SUBMISSIONS_FACT = "form_submissions_f"
QUESTION_DIMENSION = "form_questions_d"
SILVER_TABLES = (ANSWERS_FACT, SUBMISSIONS_FACT, QUESTION_DIMENSION)

GOLD = "gold"
LEAD_TABLE = "form_responses_wide"
NAMING_REPORT = "naming_problems.txt"


def read_bronze(spark: SparkSession, bronze_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the responses and questions from a bronze directory."""
    return (
        read_csv(spark, f"{bronze_dir}/{RESPONSES}", schemas.BRONZE_RESPONSES),
        read_csv(spark, f"{bronze_dir}/{QUESTIONS}", schemas.BRONZE_QUESTIONS),
    )


def read_silver(spark: SparkSession, silver_dir: str) -> SilverTables:
    """Read the three tables from a silver directory."""
    return SilverTables(
        read_parquet(spark, f"{silver_dir}/{ANSWERS_FACT}", schemas.SILVER_ANSWERS),
        read_parquet(
            spark, f"{silver_dir}/{SUBMISSIONS_FACT}", schemas.SILVER_SUBMISSIONS
        ),
        read_parquet(
            spark, f"{silver_dir}/{QUESTION_DIMENSION}", schemas.SILVER_QUESTIONS
        ),
    )


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read the lead table from a gold directory. Its schema depends on the questions answered."""
    return spark.read.parquet(f"{gold_dir}/{LEAD_TABLE}")
