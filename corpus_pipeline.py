"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact PII, and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact_personal_data),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Clean and tokenize the corpus in ``sf_dir``. Each stage's table is saved under ``output``."""
    return stages.run_stages(spark, STAGES, sf_dir, output)
