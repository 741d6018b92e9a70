"""Learn one wrapper per host and apply the wrappers to pages."""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import text_or_empty
from assayhouse.llm.common.joins import join_group_results
from assayhouse.llm.common.workers import (
    CHUNK_BYTES,
    split_batches,
    map_batches,
    map_texts,
)
from assayhouse.llm.html.article import find_article_blocks
from assayhouse.llm.html.markup import parse_page
from assayhouse.llm.html.wrappers import Term, align
from assayhouse.llm.url_rules import url_host
from assayhouse.storage.scratch import materialize

_BUCKETS_PER_HOST = 1024
_MAX_BUFFERED_LAYOUTS = 2000
_PARTIAL_ARROW_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("share", pa.int64()),
        ("layout", pa.int64()),
        ("wrapper", pa.string()),
    ]
)
_PARTIAL_SCHEMA = "host string, share bigint, layout bigint, wrapper string"


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Return host, n_pages, wrapper (JSON) and a readable expression for each host in ``pages`` (url, html).

    Alignment runs in three stages to avoid skew from large hosts. Each task first aligns its pages that share a
    layout, then each host's layouts are aligned within up to 1,024 buckets, and finally the buckets are merged. Hashes
    determine the order, so the result is independent of partitioning. Pages without a host use the empty string.

    Every page contributes to its host's wrapper, which therefore grows with the number of distinct layouts.
    """
    html_df = pages.select(
        url_host("url").alias("host"), text_or_empty("html").alias("html")
    )
    layout_wrappers = map_batches(html_df, _align_equal_layouts, _PARTIAL_SCHEMA)
    bucket_wrappers = map_batches(
        _repartition_by_bucket(layout_wrappers), _align_layouts, _PARTIAL_SCHEMA
    )
    output_schema = "host string, n_pages bigint, wrapper string, expression string"
    return map_batches(
        _repartition_by_bucket(bucket_wrappers), _align_buckets, output_schema
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return page_id, url and the article ``text`` for each row of ``pages`` (page_id, url, html).

    Each page is aligned with its host's wrapper from ``wrappers``, which is learned from the pages if omitted. The
    blocks in the article's slots are joined by single spaces, with character references decoded and whitespace
    collapsed. A page from an unknown host is used as its own wrapper.

    Null html and pages without an article yield an empty string. Duplicate rows are preserved, and other columns are
    not read.
    """
    if wrappers is None:
        wrappers = materialize(learn_wrappers(pages))
    joined_df = join_group_results(
        pages.select("page_id", "url", "html", url_host("url").alias("host")),
        wrappers.select("host", "n_pages", "wrapper"),
        "host",
        group_rows="n_pages",
        row_bytes=F.octet_length("host") + F.octet_length("wrapper") + 32,
        spread_by="page_id",
    )
    text = map_texts(
        pages.sparkSession, _extract_page_texts, "string", "html", "wrapper"
    )
    return joined_df.select("page_id", "url", text.alias("text"))


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page, blocks = parse_page(html)
    return " ".join(
        blocks[index]
        for index in find_article_blocks(align(wrapper, page) if wrapper else page)
    )


def _extract_page_texts(html: pa.Array, wrappers: pa.Array) -> pa.Array:
    parse_wrapper = lru_cache(maxsize=None)(Term.from_json)
    pairs = zip(html.to_pylist(), wrappers.to_pylist())
    return pa.array(
        [
            extract_page_text(page, wrapper and parse_wrapper(wrapper))
            for page, wrapper in pairs
        ],
        pa.string(),
    )


def _align_equal_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple[str, int], Term] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            (host, layout % _BUCKETS_PER_HOST, layout, term.to_json())
            for (host, layout), term in buffer.items()
        ]
        buffer.clear()
        return _build_partial_batch(rows)

    for batch in split_batches(batches, "html", CHUNK_BYTES):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page, _ = parse_page(html)
            for term in page.walk():
                term.blocks = ()
            key = (
                host,
                xxhash.xxh3_64_intdigest(page.expression(constants=False).encode())
                >> 1,
            )
            buffer[key] = align(buffer[key], page) if key in buffer else page
        if len(buffer) >= _MAX_BUFFERED_LAYOUTS:
            yield flush()
    yield flush()


def _repartition_by_bucket(partial_wrappers: DataFrame) -> DataFrame:
    return partial_wrappers.repartition("host", "share").sortWithinPartitions(
        "host", "share", "layout"
    )


def _iter_bucket_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[str, int, Term]]]:
    """Merge wrappers per host and bucket (the ``share`` column), yielding (host, bucket, wrapper) in small batches."""
    rows = (
        row
        for batch in split_batches(batches, "wrapper", CHUNK_BYTES)
        for row in batch.to_pylist()
    )
    buffer = []
    for (host, bucket), bucket_rows in groupby(rows, itemgetter("host", "share")):
        layout_wrappers = (
            reduce(align, (Term.from_json(row["wrapper"]) for row in layout_rows))
            for _, layout_rows in groupby(bucket_rows, itemgetter("layout"))
        )
        buffer.append((host, bucket, reduce(align, layout_wrappers)))
        if len(buffer) == 100:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _align_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket_wrappers in _iter_bucket_wrappers(batches):
        yield _build_partial_batch(
            [
                (host, 0, bucket, wrapper.to_json())
                for host, bucket, wrapper in bucket_wrappers
            ]
        )


def _align_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for host_wrappers in _iter_bucket_wrappers(batches):
        rows = [
            (host, wrapper.seen, wrapper.to_json(), wrapper.expression())
            for host, _, wrapper in host_wrappers
        ]
        yield pa.record_batch(
            list(zip(*rows)), ["host", "n_pages", "wrapper", "expression"]
        )


def _build_partial_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_PARTIAL_ARROW_SCHEMA.names, row)) for row in rows],
        _PARTIAL_ARROW_SCHEMA,
    )
