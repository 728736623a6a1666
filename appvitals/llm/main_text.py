"""Main text extraction for web pages by removing boilerplate repeated across a host.

Each host is split into shards of bounded size. A suffix array over each shard's pages finds candidate phrases whose
local frequency is at least about half the boilerplate threshold. The local counts give an upper bound on each
phrase's total, so no frequent phrase is missed and incidental repeats within single shards are pruned regardless of
the shard count. The remaining candidates are counted in all shards, which gives the same result as a single suffix
array over the whole host. Pages are parsed and shuffled once, and all three steps reuse that shuffle.

A section (the pages under one top-level path directory) can have its own template. Each section is assigned to as few
of its host's shards as its size allows, and the same three steps count phrases within its pages.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from appvitals.llm.article import BoilerplateConfig, ScopeStats, extract_article_text
from appvitals.llm.columns import text_or_empty
from appvitals.llm.html_blocks import Block, parse_text_blocks
from appvitals.llm.suffix_array import TokenStream
from appvitals.llm.tasks import arrow_schema, map_groups, map_slices
from appvitals.llm.urls import url_host, url_path
from appvitals.operators.skew import find_hot_keys_from_counts, salted_join
from appvitals.workspace import materialized

# With fewer pages per shard, nearly every phrase would become a candidate.
_MIN_SHARD_PAGES = 32
_PARSED_PAGE_SCHEMA = (
    "id bigint, url string, host string, shard bigint, shards bigint, host_pages bigint, "
    "section string, first_shard bigint, section_shards bigint, section_pages bigint, blocks binary"
)
_PHRASE_SCHEMA = "host string, section string, first_shard bigint, shards bigint, needed bigint, phrase bigint"
_PHRASE_KEY = ["host", "section", "first_shard", "shards", "needed", "phrase"]
# Sentinel section value for phrases counted across the whole host.
_WHOLE_HOST_SECTION = ""


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = 2 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and ``text``: the article blocks in page order, separated by blank lines.

    Elements marked up as navigation, ads, comments and similar are removed first, so single-page hosts are cleaned
    too. The remaining boilerplate is detected from repeated phrases according to ``rules``; duplicate pages keep their
    article. Repeats are counted per host and per section (a top-level path directory, or the pages outside any).
    Null HTML or a page without an article yields an empty text. Pages without a host are treated as one site.
    Duplicate rows count as separate pages and are preserved in the result. Pages are never truncated, other columns
    are ignored, and empty input returns no rows. ``shard_bytes`` never affects the result.
    """
    shards = map_slices(
        _assign_shards(pages, rules, shard_bytes, id_col, url_col, html_col),
        _parse_pages,
        _PARSED_PAGE_SCHEMA,
    )
    shards = shards.repartition("host", "shard").groupBy("host", "shard")

    candidate_schema = f"{_PHRASE_SCHEMA}, overlooked bigint, pages bigint"
    local_candidates = map_groups(
        shards,
        partial(_find_candidate_phrases, rules, arrow_schema(candidate_schema)),
        candidate_schema,
    )
    upper_bound = F.sum(F.col("pages") - F.col("overlooked")) + F.col("shards") * F.col(
        "overlooked"
    )
    bounds = local_candidates.groupBy(*_PHRASE_KEY, "overlooked").agg(
        upper_bound.alias("at_most")
    )
    candidates = bounds.filter("at_most >= needed").drop("overlooked", "at_most")
    counts = shards.cogroup(_to_all_shards(candidates)).applyInArrow(
        lambda shard, phrases: _count_candidate_phrases(rules, shard, phrases),
        f"{_PHRASE_SCHEMA}, pages bigint",
    )
    totals = counts.groupBy(*_PHRASE_KEY).agg(F.sum("pages").alias("pages"))
    texts = shards.cogroup(
        _to_all_shards(totals.filter("pages >= needed"))
    ).applyInArrow(
        lambda shard, phrases: _extract_shard_text(rules, shard, phrases),
        "id bigint, url string, text string",
    )
    return texts.toDF(id_col, url_col, "text")


def _assign_shards(
    pages: DataFrame,
    rules: BoilerplateConfig,
    shard_bytes: int,
    id_col: str,
    url_col: str,
    html_col: str,
) -> DataFrame:
    """Assign each page to a shard. Page counts are null for single-shard hosts, which compute them locally."""
    top_level_dir = F.regexp_extract(url_path(url_col), "^/([^/]*)/", 1)
    normalized = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        url_host(url_col).alias("host"),
        F.concat_ws("/", url_host(url_col), top_level_dir).alias("section"),
        text_or_empty(html_col).cast("binary").alias("html"),
    )
    size_aggs = F.sum(F.length("html") + 1).alias("bytes"), F.count("*").alias(
        "section_pages"
    )
    section_sizes = materialized(normalized.groupBy("host", "section").agg(*size_aggs))
    host_bytes = F.sum("bytes")
    host_pages = F.sum("section_pages")
    num_shards = F.least(
        F.ceil(host_bytes / shard_bytes), F.floor(host_pages / _MIN_SHARD_PAGES)
    ).alias("shards")
    hosts = section_sizes.groupBy("host").agg(
        num_shards, host_pages.alias("host_pages"), host_bytes.alias("host_bytes")
    )
    # Materialize so Spark can broadcast these tables if their actual size allows. Otherwise salting splits the hot keys.
    large_hosts = materialized(hosts.filter("shards > 1"))
    sections = materialized(
        _assign_section_shards(section_sizes.join(large_hosts, "host"), rules)
    )
    with_hosts = salted_join(
        normalized,
        large_hosts,
        "host",
        find_hot_keys_from_counts(large_hosts, "host", "host_pages"),
        "id",
        "left",
    ).fillna(1, "shards")
    with_sections = salted_join(
        with_hosts,
        sections,
        "section",
        find_hot_keys_from_counts(sections, "section", "section_pages"),
        "id",
        "left",
    )
    with_sections = with_sections.fillna(0, "first_shard").withColumn(
        "section_shards", F.coalesce("section_shards", "shards")
    )
    # Include the partition id in the hash, since nothing else distinguishes duplicate rows.
    shard = F.col("first_shard") + F.pmod(
        F.xxhash64("id", "url", "html", F.spark_partition_id()), "section_shards"
    )
    return with_sections.withColumn("shard", shard).select(
        *arrow_schema(_PARSED_PAGE_SCHEMA).names[:-1], "html"
    )


def _assign_section_shards(
    section_sizes: DataFrame, rules: BoilerplateConfig
) -> DataFrame:
    """Assign each separately counted section a contiguous range of its host's shards, by cumulative size."""
    end_offset = F.sum("bytes").over(Window.partitionBy("host").orderBy("section"))
    first_shard, last_shard = (
        F.floor(offset / F.col("host_bytes") * F.col("shards"))
        for offset in (end_offset - F.col("bytes"), end_offset - 1)
    )
    return section_sizes.filter(
        F.col("section_pages").between(rules.section_pages, F.col("host_pages") - 1)
    ).select(
        "section",
        first_shard.alias("first_shard"),
        (last_shard - first_shard + 1).alias("section_shards"),
        "section_pages",
    )


def _to_all_shards(phrases: DataFrame) -> GroupedData:
    shard_ids = F.sequence("first_shard", F.col("first_shard") + F.col("shards") - 1)
    return phrases.withColumn("shard", F.explode(shard_ids)).groupBy("host", "shard")


def _parse_pages(batch: pa.RecordBatch) -> tuple:
    """Replace the HTML with its parsed text blocks, compressed because they dominate the shuffle size."""
    compressor = zstandard.ZstdCompressor(level=1)
    pages = (
        parse_text_blocks(html.decode(errors="replace"))
        for html in batch["html"].to_pylist()
    )
    return *batch.columns[:-1], [
        compressor.compress(json.dumps(blocks, ensure_ascii=False).encode())
        for blocks in pages
    ]


def _deserialize_blocks(shard: pa.Table) -> list[list[Block]]:
    decompressor = zstandard.ZstdDecompressor()
    return [
        list(map(Block._make, json.loads(decompressor.decompress(payload))))
        for payload in shard["blocks"].to_pylist()
    ]


def _build_token_stream(
    pages: list[list[Block]], rules: BoilerplateConfig
) -> TokenStream:
    return TokenStream.of(
        [[block.text for block in blocks] for blocks in pages], rules.min_words
    )


def _count_host_pages(shard: pa.Table) -> int:
    return shard["host_pages"][0].as_py() or len(shard)


def _index_sections(
    rules: BoilerplateConfig, shard: pa.Table
) -> dict[str, tuple[list[int], int]]:
    """Map the whole host and each separately counted section to (row indices in this shard, pages in all shards)."""
    sections = {
        _WHOLE_HOST_SECTION: (list(range(len(shard))), _count_host_pages(shard))
    }
    indexed = pa.table({"section": shard["section"], "row": np.arange(len(shard))})
    grouped = indexed.group_by("section", use_threads=False).aggregate(
        [("row", "list")]
    )
    for section, rows in zip(
        grouped["section"].to_pylist(), grouped["row_list"].to_pylist()
    ):
        total_pages = (
            len(rows)
            if shard["shards"][0].as_py() == 1
            else shard["section_pages"][rows[0]].as_py()
        )
        if total_pages and rules.section_pages <= total_pages < _count_host_pages(
            shard
        ):
            sections[section] = rows, total_pages
    return sections


def _group_by_section(phrases: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for section in phrases["section"].unique():
        yield section.as_py(), phrases.filter(pc.equal(phrases["section"], section))


def _find_candidate_phrases(
    rules: BoilerplateConfig, layout: pa.Schema, shard: pa.Table
) -> pa.Table:
    """Return the phrases that occur on more pages of this shard than the local cutoff (the ``overlooked`` column).

    With a single shard, these are exactly the phrases that meet the boilerplate threshold.
    """
    pages, candidates = _deserialize_blocks(shard), []
    for section, (rows, total_pages) in _index_sections(rules, shard).items():
        first_shard, num_shards, min_pages = (
            0,
            shard["shards"][0].as_py(),
            rules.least_pages(total_pages),
        )
        if section != _WHOLE_HOST_SECTION:
            first_shard, num_shards = (
                shard[name][rows[0]].as_py()
                for name in ("first_shard", "section_shards")
            )
            min_pages = max(min_pages, rules.section_pages)
        local_cutoff = (min_pages - 1) // (2 * num_shards - 1)
        phrases, counts = _build_token_stream(
            [pages[row] for row in rows], rules
        ).repeats(local_cutoff + 1)
        constant_cols = [
            pa.repeat(value, len(phrases))
            for value in (shard["host"][0], section, first_shard, num_shards, min_pages)
        ]
        candidates.append(
            pa.table(
                [
                    *constant_cols,
                    phrases.view("i8"),
                    np.full(len(phrases), local_cutoff),
                    counts,
                ],
                schema=layout,
            )
        )
    return pa.concat_tables(candidates)


def _count_candidate_phrases(
    rules: BoilerplateConfig, shard: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.select(_PHRASE_KEY)
    counts = [candidates.slice(0, 0).append_column("pages", pa.array([], pa.int64()))]
    if len(shard) and len(candidates):
        pages = _deserialize_blocks(shard)
        sections = _index_sections(rules, shard)
        for section, section_phrases in _group_by_section(candidates):
            if section in sections:
                stream = _build_token_stream(
                    [pages[row] for row in sections[section][0]], rules
                )
                counts.append(
                    section_phrases.append_column(
                        "pages",
                        [
                            stream.pages_with(
                                section_phrases["phrase"].to_numpy().view(np.uint64)
                            )
                        ],
                    )
                )
    return pa.concat_tables(counts)


def _extract_shard_text(
    rules: BoilerplateConfig, shard: pa.Table, frequent_phrases: pa.Table
) -> pa.Table:
    pages = _deserialize_blocks(shard)
    host_counts = {}
    section_stats = {}
    sections = _index_sections(rules, shard) if pages else {}
    for section, section_phrases in _group_by_section(frequent_phrases):
        if section in sections:
            rows, total_pages = sections[section]
            counts_by_row = zip(
                rows,
                _word_page_counts([pages[row] for row in rows], rules, section_phrases),
            )
            if section == _WHOLE_HOST_SECTION:
                host_counts.update(counts_by_row)
            else:
                section_stats.update(
                    (row, ScopeStats(page_counts, total_pages))
                    for row, page_counts in counts_by_row
                )
    texts = [
        extract_article_text(
            blocks,
            host_counts.get(row, {}),
            _count_host_pages(shard),
            rules,
            section_stats.get(row),
        )
        for row, blocks in enumerate(pages)
    ]
    return shard.select(["id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _word_page_counts(
    pages: list[list[Block]], rules: BoilerplateConfig, frequent_phrases: pa.Table
) -> Iterator[dict[int, np.ndarray]]:
    """For each page, yield per-word page counts keyed by block index, for the blocks containing a frequent phrase."""
    stream = _build_token_stream(pages, rules)
    page_counts = stream.spread(
        frequent_phrases["phrase"].to_numpy().view(np.uint64),
        frequent_phrases["pages"].to_numpy(),
    )
    starts = stream.block_bounds[:-1]
    block_stats = zip(
        starts.tolist(), np.maximum.reduceat(page_counts, starts).tolist()
    )
    for blocks in pages:
        yield {
            block_index: page_counts[start : start + block.text.count(" ") + 1]
            for (block_index, block), (start, is_repeated) in zip(
                enumerate(blocks), block_stats
            )
            if is_repeated
        }
