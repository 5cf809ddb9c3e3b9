"""Run each operator on its full input table with production parameters.

A data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs are returned as
digests; call the operators directly for the full token ids and spans.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tallycart.llm.decontamination import find_benchmark_text
from tallycart.llm.html_templates import extract_main_text
from tallycart.llm.language import identify_languages, train_language_filters
from tallycart.llm.packing import pack_documents
from tallycart.llm.quality import assess_quality, train_quality_model
from tallycart.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from tallycart.llm.simhash import find_near_duplicate_groups
from tallycart.llm.tables import is_held_out, read_table
from tallycart.llm.token_files import read_token_files, write_token_files
from tallycart.llm.tokenizing import load_vocabulary
from tallycart.llm.toxicity import score_toxicity, train_toxicity_model
from tallycart.llm.url_examples import generate_seed_urls
from tallycart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tallycart.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    filters = train_language_filters(docs.filter(~is_held_out()))
    return _with_held_out_flag(identify_languages(docs, filters))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~is_held_out()))
    return _with_held_out_flag(score_toxicity(docs, model))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality assessment."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, train_quality_model(docs, labels))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    vocabulary = load_vocabulary("byte_bpe_50k.json", end_id=0)
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return _with_ids_digest(pieces)


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return the match locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_text(docs, benchmark).withColumn("n_matches", size("matches"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base-rule matches.

    Base-rule spans cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the crawl rules, falling back to the classifier."""
    model = train_url_model(generate_seed_urls(spark))
    return classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def run_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files and return the documents read back from them."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    vocabulary = load_vocabulary("word_bpe_49k.json", end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, token_dir)
    return _with_ids_digest(read_token_files(spark, token_dir))


def _with_held_out_flag(df: DataFrame) -> DataFrame:
    return df.select("doc_id", is_held_out().alias("held_out"), *df.columns[1:])


def _with_ids_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
