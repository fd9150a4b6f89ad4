"""Link extraction over stored pages.

``parse_pages`` is the one pass that runs Python on the executors: Arrow batches of
pages go through ``html.parser`` and ``urljoin`` (see
``payrank.functions.html_links``) and come back as one row per page with a failure
reason and the array of its hrefs.  Every other link job is a Spark expression over
that table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from payrank.session import ship_package

HREF_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("href", T.StringType()),
            T.StructField("resolved", T.StringType()),
            T.StructField("kept", T.BooleanType()),
            T.StructField("link_position", T.IntegerType()),
        ]
    )
)

FAILED_STATUS = 400


#: Characters of page bodies that a Python worker turns into links at a time.
BODY_CHARS = 1 << 21


def few_at_a_time(bodies: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``bodies`` of about ``BODY_CHARS`` each; a longer body gets one of its own.

    What a worker makes of its pages thus stays small, however many arrive in one batch."""
    first = size = 0
    for k, body in enumerate(bodies):
        n = len(body) if isinstance(body, str) else 0
        if size and size + n > BODY_CHARS:
            yield slice(first, k)
            first, size = k, 0
        size += n
    if first < len(bodies):
        yield slice(first, len(bodies))


#: Pages of an Arrow batch that become Python objects together.
PAGES_AT_A_TIME = 256


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of ``batches`` in parts of at most ``PAGES_AT_A_TIME``, still in Arrow's memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_A_TIME):
            yield batch.slice(first, PAGES_AT_A_TIME)


def _in_small_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    return (part.to_pandas() for part in few_pages(batches))


def _parse_batches(batches, carry):
    from payrank.functions.html_links import page_hrefs

    for pdf in (batch.iloc[part] for batch in batches for part in few_at_a_time(batch["html"])):
        reasons = []
        hrefs = []
        for url, status, html in zip(pdf["url"], pdf["status"], pdf["html"]):
            if status is not None and not pd.isna(status) and int(status) >= FAILED_STATUS:
                reasons.append("status")
                hrefs.append([])
                continue
            if html is None or (isinstance(html, float) and pd.isna(html)):
                reasons.append("no_body")
                hrefs.append([])
                continue
            rows = page_hrefs(url, html)
            failed = any(r[2] is None for r in rows)
            reasons.append("bad_href" if failed else None)
            hrefs.append(
                [
                    {"position": p, "href": h, "resolved": r, "kept": k, "link_position": lp}
                    for p, h, r, k, lp in rows
                ]
            )
        out = pdf[carry].copy()
        out["reason"] = reasons
        out["hrefs"] = hrefs
        yield out


def parse_pages(pages: DataFrame, carry: tuple[str, ...] = ("url", "fetch_id", "status")) -> DataFrame:
    """One row per page: the ``carry`` columns, ``reason`` ('status' for status >= 400,
    'no_body' for a missing body, 'bad_href' when an href cannot be resolved, NULL
    otherwise) and ``hrefs``, every anchor href in document order with its resolved
    form, whether it became a link, and its position among the links."""
    source = pages.select(*_carried(carry), "html")
    if not source.isStreaming:
        # The pass is CPU-bound Python; a small table read as a few splits is spread
        # over the cluster first.  Large scans already have enough splits.
        parallelism = pages.sparkSession.sparkContext.defaultParallelism
        if source.rdd.getNumPartitions() < parallelism:
            source = source.repartition(parallelism)
    return parse_in_place(source, carry)


def _carried(carry: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(("url", "status", *carry)))


def parse_in_place(pages: DataFrame, carry: tuple[str, ...] = ("url", "fetch_id", "status")) -> DataFrame:
    """``parse_pages`` over the partitions as they are."""
    ship_package(pages.sparkSession)
    carry = _carried(carry)
    schema = T.StructType(
        [*[pages.schema[c] for c in carry], T.StructField("reason", T.StringType()), T.StructField("hrefs", HREF_TYPE)]
    )
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a few of the pages that arrive together are ever copied out of Arrow's memory.
        for parsed in _parse_batches(_in_small_frames(batches), list(carry)):
            yield pa.RecordBatch.from_pandas(parsed, schema=arrow, preserve_index=False)

    return pages.select(*carry, "html").mapInArrow(work, schema)


def kept_links(parsed: DataFrame) -> F.Column:
    """The kept hrefs of a parsed page, in document order."""
    return F.filter("hrefs", lambda h: h["kept"])


def page_links(parsed: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per kept link: keys, position (1-based among kept links), dst."""
    return parsed.select(*keys, F.explode(kept_links(parsed)).alias("h")).select(
        *keys, F.col("h.link_position").alias("position"), F.col("h.resolved").alias("dst")
    )


def page_adjacency(parsed: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per page: its links in document order and whether the page failed."""
    return parsed.select(
        *keys,
        F.transform(kept_links(parsed), lambda h: h["resolved"]).alias("links"),
        F.col("reason").isNotNull().alias("error"),
    )


def href_audit(parsed: DataFrame) -> DataFrame:
    """Every anchor href of every readable page: raw value, resolved URL, kept flag."""
    return parsed.filter(~F.coalesce(F.col("reason").isin("status", "no_body"), F.lit(False))).select(
        "url", F.explode("hrefs").alias("h")
    ).select("url", "h.position", "h.href", "h.resolved", "h.kept")


def fetch_errors(parsed: DataFrame) -> DataFrame:
    """Pages that cannot yield links, with fetch_id, status and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("url", "fetch_id", "status", "reason")
