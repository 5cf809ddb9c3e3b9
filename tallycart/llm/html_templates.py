"""Main text extraction from web pages by inferring each host's template.

A token is an element or a text block, with a role determined by its DOM path. Tokens that occur
equally often on each page of a host form an equivalence class. A frequent class is valid if, on
every page, its tokens appear in the same order and its texts are nested in its elements. The valid
classes, nested along their paths, form the template, and the gaps they leave are its slots (Arasu
and Garcia-Molina, "Extracting structured data from web pages", 2003).

Each occurrence vector is stored as a sum of hashes, which allows partial aggregation. Every page
therefore contributes to its host's template without collecting the host's pages in a single task.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from functools import reduce
from heapq import nlargest
from math import sqrt
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallycart.llm.markup import HEADING_TAGS, ROOT_ROLE, TextBlock, Element, ParsedPage
from tallycart.llm.tables import adaptive_join, sanitize_text
from tallycart.llm.texts import slice_batches
from tallycart.llm.url_filter import url_host
from tallycart.operators.joins import lookup
from tallycart.sources.scratch import materialize

# Score multiplier for a slot that contains the headline or is a <main> element.
MAX_HEADLINE_LEAD = 2
# Minimum text size, relative to the best slot, for similar or enclosing slots to join the article.
MIN_ARTICLE_PART_SHARE = 1 / 3
# Elements with the same role are treated as a menu if their link density exceeds this threshold.
MENU_SHARE_THRESHOLD = 2 / 3
# A page's content fingerprint uses only this many of its longest blocks, so that ads are ignored.
CONTENT_BLOCKS = 3

_OCCURRENCE_COLUMNS = (
    "host page content token parent slot is_text count first last prose".split()
)


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer a template for each ``host`` (a hash) that has one, from ``url`` and ``html``.

    A token recurs if it appears on at least ``min_pages`` pages that do not all have the same
    content. A class is frequent if it also appears on at least ``min_share`` of the host's pages,
    which limits a template to the size of ``1 / min_share`` average pages. A template consists of
    its ``fixed`` (boilerplate) texts and its ``slots``. Each slot has a ``role``, the average
    length of its non-recurring, non-link text (``usual``), and a flag for whether most of its
    non-link text is recurring (``rotates``).
    """
    html_df = pages.filter(url_host() != "").select(
        xxhash64(url_host()).alias("host"),
        xxhash64("html"),
        sanitize_text("html").alias("text"),
    )
    schema = ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
    occurrences_df = materialize(html_df.mapInArrow(_extract_token_occurrences, schema))
    tokens_df = materialize(
        occurrences_df.groupBy("host", "token", "parent", "slot", "is_text").agg(
            count("*").alias("pages"),
            xxhash64(F.sum(xxhash64("page", "count").cast("decimal(20)"))).alias(
                "vector"
            ),
            ((count("*") >= min_pages) & (F.min("content") < F.max("content"))).alias(
                "recurs"
            ),
            F.sum("prose").alias("prose"),
        )
    )
    recurring_df = tokens_df.filter("recurs")
    host_totals_df = recurring_df.filter(col("token") == ROOT_ROLE).select(
        "host", col("pages").alias("all")
    )
    with_totals_df = lookup(recurring_df, host_totals_df, "host", spread_by=["token"])
    frequent_df = materialize(
        with_totals_df.filter(col("pages") >= min_share * col("all"))
    )
    boilerplate_df = (
        _find_boilerplate_texts(occurrences_df, frequent_df)
        .groupBy("host")
        .agg(collect_set("token").alias("fixed"))
    )
    slot = struct(col("slot").alias("role"), "usual", "rotates")
    slots_df = (
        _slots(tokens_df, frequent_df)
        .groupBy("host")
        .agg(collect_list(slot).alias("slots"))
    )
    return slots_df.join(boilerplate_df, "host", "left")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text contains the article's blocks, one per line, with character references decoded and
    whitespace collapsed. It excludes the host's template, non-article slots, menus, and elements
    that the markup itself identifies as boilerplate. ``templates`` are inferred from ``pages`` if
    not provided.

    A null or empty page produces an empty text. A page without a URL, or on a host with too few
    pages, is processed without a template. Duplicate pages do not cause their article to be treated
    as boilerplate, and ties between slots go to the first. Ids may be null or duplicated, other
    columns are ignored, and empty input produces no rows.
    """

    def extract(batches):
        for batch in slice_batches(batches):
            rows = zip(
                *(batch[name].to_pylist() for name in ("text", "fixed", "slots"))
            )
            texts = [
                extract_page_text(
                    ParsedPage(source),
                    set(boilerplate or ()),
                    {s["role"]: s for s in slots or ()},
                )
                for source, boilerplate, slots in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        xxhash64(url_host()).alias("host"),
        sanitize_text("html").alias("text"),
    )
    templates = infer_templates(pages) if templates is None else templates
    return (
        adaptive_join(html_df, templates, "host", "left", spread_by=["page_id"])
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )


def _find_boilerplate_texts(
    occurrences_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Return the ``host`` and ``token`` of the texts in valid equivalence classes.

    An invalid class is split: each of its elements stays valid together with its direct child texts.
    """
    is_text = col("is_text") == 1
    ordered_tokens = sort_array(collect_set(struct("first", "token")))["token"]
    starts_with_element = F.min(when(~is_text, col("first"))).eqNullSafe(F.min("first"))
    ends_with_element = F.max(when(~is_text, col("last"))).eqNullSafe(F.max("last"))
    members_df = frequent_df.select("host", "token", "vector")
    valid_classes_df = (
        adaptive_join(occurrences_df, members_df, ["host", "token"], spread_by=["page"])
        .groupBy("host", "vector", "page")
        .agg(
            xxhash64(ordered_tokens).alias("order"),
            (starts_with_element & ends_with_element).alias("nested"),
        )
        .groupBy("host", "vector")
        .agg(((F.min("order") == F.max("order")) & bool_and("nested")).alias("valid"))
        .filter("valid")
    )
    texts_df = frequent_df.filter(is_text)
    elements_df = frequent_df.filter(~is_text).select(
        "host", "vector", col("token").alias("parent")
    )
    valid_texts_df = texts_df.join(valid_classes_df, ["host", "vector"], "left_semi")
    return valid_texts_df.unionByName(
        texts_df.join(elements_df, elements_df.columns, "left_semi")
    )


def _slots(tokens_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Return ``host``, ``slot``, ``usual`` and ``rotates`` for the template's text containers."""
    non_recurring_chars = F.sum(when(col("recurs"), 0).otherwise(col("prose")))
    containers_df = frequent_df.filter("token = slot").select("host", "slot", "pages")
    return (
        tokens_df.filter("is_text = 1")
        .groupBy("host", "slot")
        .agg(
            non_recurring_chars.alias("new"),
            (2 * non_recurring_chars < F.sum("prose")).alias("rotates"),
        )
        .join(containers_df, ["host", "slot"])
        .withColumn("usual", col("new") / col("pages"))
    )


def _extract_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row of ``_OCCURRENCE_COLUMNS`` for each distinct token on each page."""
    for batch in slice_batches(batches):
        rows = []
        for host, page_hash, source in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            page, occurrences_by_key = ParsedPage(source), {}
            for element in page.elements:
                key = (
                    element.role,
                    (element.parent or element).role,
                    element.container.role,
                    0,
                )
                occurrences_by_key.setdefault(key, []).append(
                    (element.first, element.last, 0)
                )
            for block in page.blocks:
                key = block.token, block.element.role, block.element.container.role, 1
                occurrences_by_key.setdefault(key, []).append(
                    (block.place, block.place, block.prose)
                )
            candidates = (
                (b.prose, b.token) for b in page.blocks if not b.element.is_furniture
            )
            content_hash = reduce(
                xor, (token for _, token in nlargest(CONTENT_BLOCKS, candidates)), 0
            )
            page_fields = host, page_hash, content_hash
            for key, occurrences in occurrences_by_key.items():
                starts, ends, prose_chars = zip(*occurrences)
                rows.append(
                    (
                        *page_fields,
                        *key,
                        len(occurrences),
                        starts[0],
                        ends[-1],
                        sum(prose_chars),
                    )
                )
        yield pa.record_batch(list(np.array(rows, np.int64).T), _OCCURRENCE_COLUMNS)


def extract_page_text(
    page: ParsedPage, boilerplate: Collection[int], slots: Mapping[int, Mapping]
) -> str:
    """Extract a page's article text, given its host's boilerplate tokens and slots keyed by role."""
    blocks = [block for block in page.blocks if block.token not in boilerplate]
    article_slots = _select_article_slots(page, blocks, slots)
    if not article_slots:
        return ""
    first = min(slot.first for slot in article_slots)
    last = max(slot.last for slot in article_slots)
    common_ancestors = [
        e for e in article_slots[0].lineage() if e.first <= first and last <= e.last
    ]
    article = next(
        (element for element in common_ancestors if element.tag == "article"),
        common_ancestors[0],
    )

    excess_link_chars = Counter()
    for block in blocks:
        excess_link_chars[block.element.role] += (1 - MENU_SHARE_THRESHOLD) * len(
            block.text
        ) - block.prose
    selected = {article, *article_slots}

    def is_article_content(element: Element) -> bool:
        if (
            element.tag == "h1"
            and element.container.parent is article
            and article.parent
        ):
            return True
        slot = element.container
        is_recurring = (
            slot not in selected and slot.role in slots and slots[slot.role]["rotates"]
        )
        is_menu = (
            excess_link_chars[element.role] > 0
            and element.tag != "p"
            and element.tag not in HEADING_TAGS
        )
        return not (element.is_furniture or is_menu or is_recurring)

    blocks = [
        block
        for block in blocks
        if block.place < article.last and is_article_content(block.element)
    ]
    preceding_blocks = [block for block in blocks if block.place < article.first]
    article_blocks = blocks[len(preceding_blocks) :]
    # The headline may be in a separate slot before the article body.
    if preceding_blocks and not any(
        block.element.tag == "h1" for block in article_blocks
    ):
        headings = [
            b for b in preceding_blocks if b.element.tag == "h1"
        ] or preceding_blocks
        article_blocks = [
            block for block in headings[-1:] if block.element.tag in HEADING_TAGS
        ] + article_blocks
    return "\n".join(block.text for block in article_blocks)


def _select_article_slots(
    page: ParsedPage, blocks: list[TextBlock], slots: Mapping[int, Mapping]
) -> list[Element]:
    """Return the highest-scoring container and any others that hold part of the same article.

    Containers are scored by their non-link text length, both on this page and on average.
    """
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.container] += (
            0 if block.element.is_furniture else block.prose
        )
    expected_chars = {
        e: slots[e.role]["usual"] + 1 if e.role in slots else prose_chars[e]
        for e in page.elements
        if not e.is_furniture and (prose_chars[e] or (e.role in slots and not e.chars))
    }
    if not expected_chars:
        return []
    headline_slots = {
        block.element.container for block in blocks if block.element.tag == "h1"
    }

    def score_slot(slot: Element) -> float:
        boost = MAX_HEADLINE_LEAD if slot in headline_slots or slot.tag == "main" else 1
        return boost * sqrt(
            expected_chars[slot] * (prose_chars[slot] + expected_chars[slot] / 10)
        )

    best_slot = max(expected_chars, key=score_slot)
    min_chars = MIN_ARTICLE_PART_SHARE * expected_chars[best_slot]
    ancestor = _find_ancestor_with_more_text(best_slot)
    similar_slots = [
        e
        for e in expected_chars
        if e.kind == best_slot.kind
        and e is not best_slot
        and _find_ancestor_with_more_text(e) is ancestor
    ]
    enclosing_slots = [
        e for e in best_slot.lineage()[1:] if expected_chars.get(e, 0) >= min_chars
    ]
    return [
        best_slot,
        *enclosing_slots,
        *(
            similar_slots
            if sum(map(expected_chars.get, similar_slots)) >= min_chars
            else []
        ),
    ]


def _find_ancestor_with_more_text(element: Element) -> Element | None:
    """Return the nearest ancestor that also contains text outside ``element``."""
    ancestor = element.parent
    while ancestor is not None and ancestor.chars == element.chars:
        ancestor = ancestor.parent
    return ancestor
