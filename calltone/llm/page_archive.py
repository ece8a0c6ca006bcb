"""Archive web pages as WARC files with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    regexp_replace,
    sha2,
    when,
)

from calltone.llm.warc_source import read_warc, write_warc
from calltone.operators.balance import as_lookup, join_aggregate
from calltone.sources.scratch import Workspace, stored

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the html as payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. A null html becomes an empty payload,
    and a null url becomes ``about:blank``. A row with a null id is always a response. Duplicate
    rows produce duplicate records, other columns are ignored, and empty input produces an empty
    folder.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicate_digests = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )
    is_revisit = col("page_id") > col("original")
    headers = {"Page-ID": col("page_id").cast("string")}
    headers["WARC-Profile"] = when(is_revisit, _REVISIT_PROFILE)
    with Workspace() as workspace:
        records = hashed_pages.join(
            as_lookup(workspace.store(duplicate_digests)), "digest", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            coalesce(nullif("url", lit("")), lit("about:blank")).alias("target_uri"),
            concat(lit("sha256:"), "digest").alias("payload_digest"),
            when(is_revisit, _record_id("original")).alias("refers_to"),
            map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
                "headers"
            ),
            lit(200).alias("http_status"),
            expr("map('Content-Type', 'text/html; charset=utf-8')").alias(
                "http_headers"
            ),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
        write_warc(records, path)


def audit_archive(spark: SparkSession, path: str) -> DataFrame:
    """Report the stored payload's size and SHA-256 for each record written by ``archive_pages``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A revisit reports the size, digest and page id of the response it refers to, or nulls if that
    response is missing.
    """
    common_cols = ["record_type", "page_id"]
    page_id = col("page_id").cast("long")
    responses = stored(
        read_warc(
            spark,
            path,
            [*common_cols, "record_id", "payload"],
            "record_type = 'response'",
        ).select(
            "record_id",
            page_id,
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
        )
    )
    revisits = read_warc(
        spark, path, [*common_cols, "refers_to"], "record_type = 'revisit'"
    ).select(col("refers_to").alias("record_id"), page_id, "record_type")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_aggregate(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
