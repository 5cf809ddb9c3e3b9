"""Round-trip-safe CSV I/O, and a reader that loads raw files as line-numbered records."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallycart.functions.csv_fields import (
    closes_quoted_field,
    continues_quoted_field,
    opens_quoted_field,
)
from tallycart.operators.ranking import RunningAggregate, with_running_aggregates
from tallycart.sources.files import absolute
from tallycart.sources.scratch import materialize

# RFC 4180: a header in every file, embedded quotes doubled, and whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that preserve row order when read in file name order.

    Nulls are written as empty fields, empty strings as a pair of quotes, and numbers without
    scientific notation.
    """
    formatted = {
        name: _format_plain_decimal(col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(formatted).write.options(**_DIALECT).csv(path)


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a string, avoiding scientific notation for large values.

    Spark would write 12345678.9 as 1.23456789E7, which not every tool parses as a number.
    """
    decimal_str = number.try_cast("decimal(38,10)").cast("string")
    large_str = when(
        F.abs(number) >= 1e7, regexp_replace(decimal_str, r"(?<=\d)0+$", "")
    )
    return coalesce(large_str, number.cast("string"))


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any row that does not match ``schema``."""
    # An empty field is always null. Setting nullValue to a sentinel that matches no value stops
    # the reader from also parsing quoted empty strings as null.
    reader = spark.read.options(
        **_DIALECT, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(paths)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record of the ``.csv`` files under ``folder`` as file_name, line_no and line_text.

    File names are relative to ``folder``. Lines are LF-delimited and numbered from 1. A record with
    line breaks in quoted fields becomes one row, numbered by its first line. A quote that is never
    validly closed merges no lines, so only its own line is rejected downstream.

    Large files are read in blocks by multiple tasks and stay distributed across them.
    """
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    raw_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines = materialize(
        raw_df.select(
            substr(path, lit(len(absolute(spark, folder)) + 2)).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
            opens_quoted_field(col("value")).alias("opens"),
        )
    )
    blocks = materialize(_compute_block_offsets(lines))
    records = _with_line_numbers(lines, blocks.filter(~col("file_opens")))
    multiline_blocks = blocks.filter("file_opens")
    first_file, last_file = multiline_blocks.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    if first_file is not None:
        # Unlike the join on blocks, a range filter on file name is pushed down to the scan.
        candidate_lines = lines.filter(col("file_name").between(first_file, last_file))
        merged = _merge_multiline_records(
            _with_line_numbers(candidate_lines, multiline_blocks)
        )
        records = merged.union(records.select(merged.columns))
    text_without_cr = regexp_replace("line_text", r"\r\z", "").alias("line_text")
    return records.select("file_name", "line_no", text_without_cr)


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's line number offset (``shift``).

    ``file_opens`` flags blocks whose file has a line that leaves a quoted field open.
    """
    file_window = Window.partitionBy("file_name")
    preceding_line_count = F.sum("lines").over(file_window.orderBy("block")) - col(
        "lines"
    )
    return (
        lines.groupBy("file_name", "block")
        .agg(
            count("*").alias("lines"),
            F.min("read_order").alias("first_read"),
            bool_or("opens").alias("opens"),
        )
        .select(
            "file_name",
            "block",
            (preceding_line_count + 1 - col("first_read")).alias("shift"),
            bool_or("opens").over(file_window).alias("file_opens"),
        )
    )


def _with_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the lines in ``blocks`` with a ``line_no`` that is continuous across each file."""
    line_no = col("read_order") + col("shift")
    return lines.join(blocks, ["file_name", "block"]).withColumn("line_no", line_no)


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the first line (``record``) and ``last_line`` of each multiline record.

    Running aggregates determine whether a line starts inside a quoted field. A line that can both
    open and close a field toggles that state. Any other line either leaves it unchanged or sets it
    unconditionally. The state is therefore the last value set, flipped by the parity of the toggles
    since. Only lines that set or toggle the state are shuffled, and without their text.
    """
    line_no = col("line_no")
    opens = col("opens")
    closes = col("closes")
    toggle = (opens & closes).cast("int")
    text = col("line_text")
    order_cols = ("file_name", "block", "line_no")

    transitions = lines.filter(~continues_quoted_field(text))
    transitions = materialize(
        transitions.select(
            *order_cols, opens, closes_quoted_field(text).alias("closes")
        )
    )
    transitions = with_running_aggregates(
        transitions, *order_cols, flipped=RunningAggregate(F.sum, toggle)
    )
    parity = (opens.cast("int") + col("flipped")).alias("parity")
    state_reset = when(toggle == 0, struct(line_no, parity))
    record_start = RunningAggregate(F.max, when(opens, line_no))
    transitions = with_running_aggregates(
        transitions,
        *order_cols,
        last=RunningAggregate(F.max, state_reset),
        record=record_start
    )
    in_quotes = (col("last.parity") + col("flipped")) % 2 == 1
    return transitions.filter(in_quotes & closes).select(
        "file_name", "record", line_no.alias("last_line")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, leaving other lines unchanged."""
    line_numbers = explode(sequence("record", "last_line")).alias("line_no")
    record_lines = materialize(
        _find_multiline_records(lines).select("file_name", "record", line_numbers)
    )
    join_keys = ["file_name", "line_no"]
    sorted_texts = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged = (
        lines.join(record_lines, join_keys)
        .groupBy("file_name", col("record").alias("line_no"))
        .agg(array_join(sorted_texts, "\n").alias("line_text"))
    )
    return materialize(
        merged.union(
            lines.join(record_lines, join_keys, "left_anti").select(merged.columns)
        )
    )
