"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.jaccard import drop_near_duplicates
from ordermart.llm.packing import pack_documents
from ordermart.llm.queries import read_table, train_toxicity_model
from ordermart.llm.runtime import StepMaterializer
from ordermart.llm.secrets import redact_secrets
from ordermart.llm.toxicity import drop_toxic
from ordermart.session import get_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping each group's lowest id and all rows with no words or no id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with ``benchmark``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets and update ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and sequence position. Null text counts as empty."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with StepMaterializer(spark) as materializer:
        for _, stage in cleaning_stages:
            docs = materializer.keep(stage(spark, docs, sf_dir))
        # Packing materializes its own result, so it stays valid after the materializer exits.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
