"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and returns the retained documents with
all their columns. See each operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.llm.decontamination import drop_contaminated
from fleetmeter.llm.mixing import sample_mixture
from fleetmeter.llm.near_duplicates import drop_near_duplicates
from fleetmeter.llm.quality_rules import drop_low_quality
from fleetmeter.llm.repeated_spans import remove_repeated_spans
from fleetmeter.llm.tables import read_text_table
from fleetmeter.operators.lineage import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or outliers within their language and source."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 200 bytes or more, and drop any documents left empty."""
    return remove_repeated_spans(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in the data directory."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions."""
    return sample_mixture(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each result as Parquet in the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
