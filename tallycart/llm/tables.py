"""Read corpus tables and join results back to them, avoiding text shuffles where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tallycart.operators.joins import lookup
from tallycart.operators.sizes import input_bytes
from tallycart.session import configure_shuffle_partitions
from tallycart.sources.files import exists
from tallycart.sources.scratch import materialize

# Broadcast join threshold, measured as serialized JSON. Larger inputs use a shuffle join.
BROADCAST_BYTES = 32 * 2**20

ROW_KEY_COLUMNS = ("id_hash", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def size_shuffles_for_corpus(spark: SparkSession, data_dir: str) -> None:
    """Configure shuffle partitions for the larger of the documents and pages tables."""
    table_names = ("documents", "pages")
    existing_tables = [
        name for name in table_names if exists(spark, f"{data_dir}/{name}.parquet")
    ]
    sizes = (input_bytes(read_table(spark, data_dir, name)) for name in existing_tables)
    configure_shuffle_partitions(spark, max(sizes, default=0))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def row_key() -> list[Column]:
    """Build ``ROW_KEY_COLUMNS``, which distinguish documents even with null or duplicate ids."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions and add ``ROW_KEY_COLUMNS``."""
    return docs.select(struct("*").alias("row"), *row_key())


def adaptive_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join the wide ``left`` table to ``right``, materializing ``right`` once to measure its size.

    If ``right`` is small enough, it is broadcast to avoid shuffling ``left``. Otherwise both sides
    are shuffled, and ``lookup`` distributes the skewed keys of ``left`` across multiple tasks.
    """
    right = materialize(right)
    join_keys = [on] if isinstance(on, str) else list(on)
    if input_bytes(right) <= BROADCAST_BYTES:
        json_bytes = right.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        if (json_bytes or 0) <= BROADCAST_BYTES:
            return left.join(broadcast(right), join_keys, how)
    return lookup(left, right, join_keys, how, spread_by=spread_by)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents labelled 0 or 1.

    Documents are sampled deterministically by id hash and deduplicated by id. Ids with conflicting
    labels are dropped.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    matched = lookup(
        docs.select("doc_id"), valid_labels, "doc_id", size_from=labels
    ).distinct()
    sampled_labels = matched.orderBy(xxhash64("doc_id")).limit(max_rows)
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
