"""Write pages to WARC files and read them back, with support for revisit and segmented records.

A long response is stored as a first segment and ``continuation`` records, which may end up in different
files. The reader groups them by the first segment's record id, sorts them by segment number, validates
that none is missing and that the total length matches, and only then decodes the chunked transfer
encoding, because chunks can span segment boundaries. Only segmented records are shuffled. All I/O uses
Spark's built-in readers and writers, so any Hadoop file system works and a failed task leaves no partial output.
"""

import datetime
import gzip
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    try_to_timestamp,
    unhex,
    when,
)

from starsift.errors import InputError, OutputError
from starsift.functions.expressions import named_exprs
from starsift.llm import warc_format
from starsift.llm.tasks import (
    BLOCK_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    freeing_shuffles,
    stored,
)
from starsift.operators.relational import skew_safe_join
from starsift.sources.filesystem import Folder

# Maps column names to WARC header fields. The page id is an extension field specific to this library.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new ``path`` as ``.warc.gz`` files, one gzip member per record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    the ``response`` and the others are ``revisit`` records. A null html becomes an empty payload, a null url
    becomes ``about:blank``, and null ids sort last. Every row gets its own record, including duplicate rows,
    and all rows tied for the smallest id are written as responses.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise InputError("Segments and chunks need at least one byte")
    spark = pages_df.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages_df = _with_unique_key(pages_df).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    by_content = pages_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    agg_exprs = named_exprs(
        original="min(struct(isnull(page_id) AS last, page_id, key))", copies="count(*)"
    )
    duplicates_df = by_content.agg(*agg_exprs).filter("copies > 1")
    joined_df = skew_safe_join(
        pages_df,
        stored(duplicates_df.drop("copies"), "originals"),
        "content",
        spread_by="page_id",
        how="left",
    )
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @arrow_udf("binary")
    def build_compressed_records(*columns: pa.Array) -> pa.Array:
        lines = []
        for page in zip(*columns):
            headers, block = _build_page_record(
                *(value.as_py() for value in page), now, chunk_bytes
            )
            members = b"".join(
                gzip.compress(segment, 3, mtime=0)
                for segment in _split_into_segments(headers, block, segment_bytes)
            )
            lines.append(
                (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]
            )
        return pa.array(lines, pa.binary())

    original_key = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original.key")
    )
    # Spark's text writer appends a separator to every row. A gzip member under 16 MiB ends with a zero
    # byte, so each row omits that byte and the writer restores it as the line separator.
    lines_df = joined_df.select(
        build_compressed_records("page_id", "key", "url", "payload", original_key).cast(
            "string"
        )
    )
    with freeing_shuffles(spark):
        lines_df.write.text(path, compression="none", lineSep="\0")
    _add_warc_extension(spark, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per logical record.

    Returns the header columns, the decoded ``payload`` (null for a revisit) and a ``fault``. A corrupt record
    has a null payload and one of the faults ``truncated``, ``missing_segment``, ``conflicting_segments``,
    ``wrong_total_length``, ``broken_chunks`` or ``wrong_digest``. Identical segments are deduplicated.
    """
    records_df = _read_physical_records(spark, path)
    is_segmented = col("number").isNotNull()
    unsegmented_df = records_df.filter(~is_segmented).select(
        *_HEADER_FIELDS, array("block").alias("blocks"), "fault"
    )
    schema_ddl = f"{_string_columns_ddl(_HEADER_FIELDS)}, payload binary, fault string"
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_columns = batch.select(
                ["record_type", "content_type", "payload_digest", "blocks", "fault"]
            ).columns
            decoded = [
                _decode_payload(*(value.as_py() for value in record))
                for record in zip(*input_columns)
            ]
            yield to_record_batch(
                [*batch.select(list(_HEADER_FIELDS)[:-1]).columns, *zip(*decoded)],
                arrow_schema,
            )

    decoded_df = unsegmented_df.unionByName(
        _reassemble_segments(records_df.filter(is_segmented))
    ).mapInArrow(decode_batches, schema_ddl)
    return decoded_df.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": try_to_timestamp("captured_at"),
        }
    )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit record id, with the size and digest of its full payload.

    A revisit inherits both from the response it references, and its ``refers_to`` is that response's page id.
    Size and digest are null for a corrupt record and for a revisit whose response is missing.
    """
    valid_digest = when(col("payload").isNotNull(), col("payload_digest"))
    pages_df = records_df.filter(col("record_type").isin("response", "revisit")).select(
        "record_id",
        "page_id",
        "record_type",
        "refers_to",
        length("payload").cast("long").alias("size"),
        valid_digest.alias("digest"),
    )
    pages_df = stored(pages_df.dropDuplicates(["record_id"]), "pages")
    revisits_df = pages_df.filter("record_type = 'revisit'")
    responses_df = pages_df.filter("record_type = 'response'")
    lookup_df = responses_df.selectExpr(
        "record_id AS refers_to", "page_id AS original", "size", "digest"
    )
    resolved_df = skew_safe_join(
        revisits_df.drop("size", "digest"),
        lookup_df,
        "refers_to",
        spread_by="record_id",
        how="left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "original AS refers_to",
    )


def _with_unique_key(pages_df: DataFrame) -> DataFrame:
    """Add a unique ``key``. If page ids have duplicates, append a row id and materialize the result to keep it stable."""
    if pages_df.groupBy("page_id").count().filter("count > 1").isEmpty():
        return pages_df.withColumn("key", concat_ws(":", "page_id"))
    return stored(
        pages_df.withColumn(
            "key", concat_ws(":", "page_id", monotonically_increasing_id())
        ),
        "pages",
    )


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_record(
    page_id: int | None,
    key: str,
    url: str | None,
    payload: bytes,
    original_key: str | None,
    date: str,
    chunk_bytes: int,
) -> tuple[dict[str, object], bytes]:
    digest = warc_format.digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_key is None:
        return headers, warc_format.HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
            payload, chunk_bytes
        )
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": _make_record_id(original_key, digest),
    }
    return headers | revisit_headers, warc_format.HTTP_RESPONSE_HEADER


def _split_into_segments(
    headers: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Split a logical record into serialized physical records, each with at most ``segment_bytes`` of the block."""
    yield warc_format.serialize_record(
        headers | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(
                headers["WARC-Record-ID"], segment_number
            ),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def _add_warc_extension(spark: SparkSession, path: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz`` so that readers can detect their format."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for name in Folder(spark, path).names():
        if name.endswith(".txt"):
            archive_name = f"{name.removesuffix('.txt')}.warc.gz"
            if not file_system.rename(
                hadoop_path(path, name), hadoop_path(path, archive_name)
            ):
                raise OutputError(f"Could not create {path}/{archive_name}")


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _read_physical_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per physical record. Compressed files are streamed; uncompressed files are loaded whole."""
    separator = warc_format.HEADER_TERMINATOR
    compressed_df = spark.read.text(
        path,
        lineSep=separator.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    fragments_df = compressed_df.select(
        "_metadata.file_path", concat(col("value").cast("binary"), lit(separator))
    )
    fragments_df = fragments_df.union(uncompressed_df.select("path", "content"))
    column_to_header = _HEADER_FIELDS | _SEGMENT_FIELDS
    schema_ddl = f"{_string_columns_ddl(column_to_header)}, block binary, fault string"
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            fragment
            for batch in batches
            for fragment in zip(*batch.to_pydict().values())
        )
        rows, buffered_bytes = [], 0
        for _, file_fragments in groupby(fragments, key=lambda fragment: fragment[0]):
            for headers, block, is_complete in warc_format.parse_records(
                data for _, data in file_fragments
            ):
                rows.append(
                    [
                        *map(headers.get, column_to_header.values()),
                        block,
                        None if is_complete else "truncated",
                    ]
                )
                buffered_bytes += len(block) + 2**10
                if buffered_bytes >= BLOCK_BYTES:
                    yield to_record_batch(zip(*rows), arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(zip(*rows), arrow_schema)

    return fragments_df.mapInArrow(parse_batches, schema_ddl)


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per origin record id, with the first segment's headers and all ``blocks`` in segment order."""
    segment_number = col("number").try_cast("long")
    grouped_df = segments_df.groupBy(
        coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        min_by(struct(*_HEADER_FIELDS), segment_number).alias("first"),
        sort_array(collect_set(struct(segment_number.alias("number"), "block"))).alias(
            "parts"
        ),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        F.max("fault").alias("fault"),
    )
    fault_expr = """
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
             WHEN total_length IS NULL OR parts.number != sequence(1L, size(parts)) THEN 'missing_segment'
             WHEN total_length != aggregate(parts, 0L, (sum, part) -> sum + length(part.block))
                 THEN 'wrong_total_length'
        END AS fault"""
    header_exprs = [
        "origin AS record_id",
        *(f"first.{name}" for name in _HEADER_FIELDS if name != "record_id"),
    ]
    return grouped_df.selectExpr(*header_exprs, "parts.block AS blocks", fault_expr)


def _decode_payload(
    record_type: str | None,
    content_type: str | None,
    digest_header: str | None,
    blocks: list[bytes],
    fault: str | None,
) -> tuple[str | None, bytes | None, str | None]:
    """Decode and verify a logical record's payload, returning ``(digest, payload, fault)``."""
    algorithm, _, value = (digest_header or "").partition(":")
    expected_digest = (
        value.upper() if algorithm.lower() == "sha1" and len(value) == 32 else None
    )
    if fault or record_type == "revisit":
        return expected_digest, None, fault
    block = b"".join(blocks)
    payload = (
        warc_format.extract_http_payload(block)
        if (content_type or "").startswith("application/http")
        else block
    )
    if payload is None:
        return expected_digest, None, "broken_chunks"
    actual_digest = warc_format.digest(payload)
    # Some crawlers compute the digest over the raw body, before decoding the transfer encoding.
    if expected_digest in (
        None,
        actual_digest,
    ) or expected_digest == warc_format.digest(
        block.partition(warc_format.HEADER_TERMINATOR)[2]
    ):
        return actual_digest, payload, None
    return expected_digest, None, "wrong_digest"
