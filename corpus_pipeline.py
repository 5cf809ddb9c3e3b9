"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared directory between stages, so losing an executor recomputes at most part of one stage.

The first stage filters out null and empty texts. Rows with a null id get no special handling, the
second stage removes duplicate rows, and extra columns pass through until the last stage. Empty
input produces empty output. See the individual operators for how each stage handles these cases
in isolation.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tallycart.cli import main
from tallycart.llm.decontamination import drop_contaminated
from tallycart.llm.packing import pack_documents
from tallycart.llm.quality import drop_low_quality, train_quality_model
from tallycart.llm.secret_scan import redact_secrets
from tallycart.llm.simhash import drop_near_duplicates
from tallycart.llm.tables import read_table, size_shuffles_for_corpus
from tallycart.llm.tokenizing import load_vocabulary
from tallycart.sources.scratch import materialize

# Arrow batch size for Python workers, unless the session already sets one. Spark's much larger
# default allocates buffers that would stay in executor memory through all later stages.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the base quality rules and a classifier trained on ``labels``."""
    _set_default_arrow_batch_size(spark)
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, train_quality_model(training_docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker without dropping the document."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 2,048-token sequence."""
    _set_default_arrow_batch_size(spark)
    return pack_documents(
        docs, load_vocabulary("byte_bpe_50k.json", end_id=0), capacity=2048
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(
        main(["pipeline", *sys.argv[1:]], {"pipeline": run}, size_shuffles_for_corpus)
    )
