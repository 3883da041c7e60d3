"""Read XML files of any size, with or without line breaks, in parallel splits so that no task loads a whole file.

Every reader in `feeds` accepts `LargeFiles` in place of a DataFrame of files and returns the same rows. The encoding
must be ASCII-compatible, like UTF-8 and the Windows code pages. DOCTYPE declarations are not applied, so references to
their entities are treated as malformed XML. `open_feed` chooses between split and whole-file reading.
"""

import logging
from codecs import BOM_UTF16_BE, BOM_UTF16_LE
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfold.functions.numbers import coalesce_zero
from tillfold.functions.xml import (
    DECLARED_ENCODING_PATTERN,
    ELEMENT_PLACEHOLDER,
    decode_xml,
    extract_xml_outline,
)
from tillfold.operators.joins import join_lookup
from tillfold.sinks.outputs import WriteMetrics
from tillfold.sinks.scratch import materialize
from tillfold.sources import schemas
from tillfold.sources.files import escape_glob_paths, list_feed_files, read_feed_files
from tillfold.sources.layouts import FeedLayout
from tillfold.sources.literals import create_empty_df
from tillfold.sources.splits import BLOCK_BYTES, RecordSyntax, read_records

log = logging.getLogger(__name__)

MAX_WHOLE_FILE_BYTES = 64 * 2**20

# Byte sequences that require the whole-file reader when found at the start of a file or after a `<`.
_WHOLE_FILE_MARKERS = (BOM_UTF16_LE, BOM_UTF16_BE, b"!ENTITY", b"!ATTLIST")
_PURCHASE_NAME_PATTERN = r"(?:[\w.-]+:)?purchase"
_PURCHASE_START_PATTERN = rf"<{_PURCHASE_NAME_PATTERN}[ \t\r\n/>]".encode()
_COMMENT = (rb"<!--", rb".*?-->")
_CDATA = (rb"<!\[CDATA\[", rb".*?\]\]>")
_INSTRUCTION = (rb"<\?", rb".*?\?>")
_MALFORMED_XML_SYNTAX = RecordSyntax(b"<", _PURCHASE_START_PATTERN, (_COMMENT, _CDATA))
_WELL_FORMED_XML_SYNTAX = RecordSyntax(
    b"<", _PURCHASE_START_PATTERN, (_COMMENT, _CDATA, _INSTRUCTION)
)

_PURCHASES_PER_STRETCH = 128
_PURCHASES_PER_MERGE = 2**22


@dataclass(frozen=True)
class LargeFiles:
    """The XML files under one or more directories or globs, to be read in blocks of `block_bytes`."""

    sparkSession: SparkSession
    pattern: str | list[str]
    block_bytes: int = BLOCK_BYTES

    def listing(self) -> DataFrame:
        """Return one row per file without reading its content; see `list_feed_files`."""
        return list_feed_files(self.sparkSession, self.pattern)

    def only(self, selected_files: DataFrame) -> "LargeFiles | DataFrame":
        """Restrict the feed to `selected_files`, a subset of the rows from `listing`."""
        paths = escape_glob_paths(
            path for (path,) in selected_files.select("path").collect()
        )
        return (
            replace(self, pattern=paths)
            if paths
            else create_empty_df(self.sparkSession, schemas.FEED_FILES)
        )

    def purchase_texts(self) -> DataFrame:
        """Return each purchase's file metadata, `purchase_no` and raw `text` up to the start of the next purchase."""
        texts = self._texts(_MALFORMED_XML_SYNTAX, 1).filter(F.col("purchase_no") > 0)
        return join_lookup(
            texts, materialize(self.listing(), "files"), ["file_key"], ["purchase_no"]
        )

    def checked_purchases(self, layout: FeedLayout) -> DataFrame:
        """Return each purchase of a well-formed file with `own` and `children`, and a `reason` for each other file.

        Chunks of purchases are parsed independently after balancing their unmatched tags. Those tags form the
        chunk's outline. A file's outlines are merged in order and must reduce to a single root element.
        """
        chunks = self._texts(_WELL_FORMED_XML_SYNTAX, _PURCHASES_PER_STRETCH)
        metrics = WriteMetrics(unbalanced=F.count_if(_nesting_depth_delta() != 0))
        parsed = materialize(metrics.on(_parse_chunks(chunks, layout)), "stretches")
        files = materialize(_add_malformed_reason(self.listing(), parsed), "files")
        valid_records = join_lookup(
            parsed,
            files.filter(F.col("reason").isNull()),
            ["file_key"],
            ["purchase_no"],
            "left_semi",
        )
        if metrics["unbalanced"]:
            valid_records = _reparse_nested_purchases(valid_records, chunks, layout)
        valid_records = valid_records.filter(F.col("place").isNotNull())
        purchases = valid_records.select(
            "file_key", F.expr("purchase_no + place AS purchase_no"), "record.*"
        )
        accepted = join_lookup(purchases, files, ["file_key"], ["purchase_no"])
        return accepted.unionByName(
            files.filter(F.col("reason").isNotNull()), allowMissingColumns=True
        )

    def _texts(self, syntax: RecordSyntax, records_per_row: int) -> DataFrame:
        scan = read_records(
            self.sparkSession, self.pattern, syntax, records_per_row, self.block_bytes
        )
        records = scan.records.withColumnRenamed("record_no", "purchase_no")
        declared_encoding = F.upper(
            F.regexp_extract(
                F.decode("opening", "ISO-8859-1"), DECLARED_ENCODING_PATTERN, 1
            )
        )
        is_utf16 = F.hex(F.substring("opening", 1, 2)).isin("FFFE", "FEFF")
        utf16_count, non_utf8_count = scan.openings.agg(
            F.count_if(is_utf16), F.count_if(~declared_encoding.isin("", "UTF-8"))
        ).first()
        if utf16_count:
            raise ValueError(
                f"{self.pattern} has UTF-16 files, which can only be read whole"
            )
        if not non_utf8_count:
            return records.withColumn("text", F.col("text").cast("string"))
        records = join_lookup(records, scan.openings, ["file_key"], ["purchase_no"])
        return records.withColumn("text", decode_xml("text", "opening")).drop("opening")


def open_feed(
    spark: SparkSession, pattern: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> LargeFiles | DataFrame:
    """Open a directory or glob as `LargeFiles` if any file exceeds `max_whole_bytes`, otherwise as one row per file.

    Both modes produce the same parsed rows. A feed with a large file is first scanned for UTF-16 and for entity or
    attribute declarations. If any are found, this logs a warning and falls back to whole-file reading.
    """
    sizes = spark.read.format("binaryFile").load(pattern).select("length")
    if not sizes.filter(F.col("length") > max_whole_bytes).count():
        return read_feed_files(spark, pattern)
    has_marker = F.greatest(
        *[
            F.startswith(F.col("value").cast("binary"), F.lit(marker))
            for marker in _WHOLE_FILE_MARKERS
        ]
    )
    unsplittable_file = (
        spark.read.text(pattern, lineSep="<")
        .filter(has_marker)
        .agg(F.min("_metadata.file_name"))
        .first()[0]
    )
    if unsplittable_file is None:
        return LargeFiles(spark, pattern)
    log.warning(
        "Each file of %s is read by one task, because %s has UTF-16 or DOCTYPE declarations",
        pattern,
        unsplittable_file,
    )
    return read_feed_files(spark, pattern)


def _concat_in_order(col_name: str) -> Column:
    """Return an aggregate that concatenates a string column in `purchase_no` order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("purchase_no", col_name)))[col_name], ""
    ).alias(col_name)


def _parse_chunks(chunks: DataFrame, layout: FeedLayout) -> DataFrame:
    """Complete each chunk into a standalone document and parse it into one row per `record`, indexed by `place`.

    Every chunk yields at least one row, even without records. Its first row also holds its `outline` and any `error`.
    """

    def build_balancing_tags(unmatched_pattern: str, tag_format: str) -> Column:
        tag_names = F.reverse(F.regexp_extract_all("outline", F.lit(unmatched_pattern)))
        return F.array_join(
            F.transform(tag_names, lambda name: F.format_string(tag_format, name)), ""
        )

    opening_tags = build_balancing_tags("</([^>]+)>", "<%s>")
    closing_tags = build_balancing_tags("<([^/>]+)>", "</%s>")
    # The first chunk may contain the XML declaration, so it cannot be wrapped in a synthetic root element.
    first_chunk = F.concat(
        "text",
        F.when(F.col("outline") == "", ELEMENT_PLACEHOLDER).otherwise(closing_tags),
    )
    wrapped_chunk = F.concat(
        F.lit("<_>"), opening_tags, "text", closing_tags, F.lit("</_>")
    )
    document = F.when(F.col("purchase_no") == 0, first_chunk).otherwise(wrapped_chunk)
    parsed = chunks.withColumn("outline", extract_xml_outline("text")).withColumn(
        "xml", layout.read(document)
    )
    records = F.posexplode_outer("xml.records").alias("place", "record")
    parsed = parsed.select("file_key", "purchase_no", "outline", "xml.error", records)
    return parsed.withColumn(
        "outline", F.when(coalesce_zero("place") == 0, F.col("outline"))
    )


def _add_malformed_reason(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add a `reason` for each malformed file. Outlines are merged in two stages to limit the number per task."""
    parse_error = F.when(F.col("error").isNotNull(), F.struct("purchase_no", "error"))
    merge_group = F.floor(F.col("purchase_no") / _PURCHASES_PER_MERGE)
    merged = parsed.filter(F.col("outline").isNotNull()).withColumns(
        {"fault": parse_error, "run": merge_group}
    )
    for keys in (["file_key", "run"], ["file_key"]):
        min_aggs = [F.min(name).alias(name) for name in ("purchase_no", "fault")]
        merged = (
            merged.groupBy(keys)
            .agg(*min_aggs, _concat_in_order("outline"))
            .withColumn("outline", extract_xml_outline("outline"))
        )
    first_error_message = F.format_string(
        "%s, counted from purchase %d", "fault.error", "fault.purchase_no"
    )
    reason = (
        F.when(F.col("fault").isNotNull(), first_error_message)
        .when(F.coalesce("outline", F.lit("")) == "", "no element found")
        .when(
            F.col("outline") != ELEMENT_PLACEHOLDER,
            F.concat(F.lit("not a single element, but "), "outline"),
        )
    )
    return files.join(merged, "file_key", "left").select(
        *files.columns, reason.alias("reason")
    )


def _nesting_depth_delta() -> Column:
    """Return the number of purchase start tags minus end tags in a chunk's `outline`."""
    start_tag_count, end_tag_count = (
        F.regexp_count("outline", F.lit(f"<{slash}{_PURCHASE_NAME_PATTERN}>"))
        for slash in ("", "/")
    )
    return start_tag_count - end_tag_count


def _reparse_nested_purchases(
    parsed: DataFrame, chunks: DataFrame, layout: FeedLayout
) -> DataFrame:
    """Concatenate and reparse the chunks spanned by any purchase that contains nested purchases."""
    depth_changes = parsed.select(
        "file_key", "purchase_no", _nesting_depth_delta().alias("step")
    ).filter(F.col("step") != 0)
    if depth_changes.isEmpty():
        return parsed
    running_window = Window.partitionBy("file_key").orderBy("purchase_no")
    depth_changes = depth_changes.withColumn(
        "is_outermost", F.sum("step").over(running_window) == F.col("step")
    )
    depth_changes = depth_changes.withColumn(
        "first",
        F.max(F.when(F.col("is_outermost"), F.col("purchase_no"))).over(running_window),
    )
    nested_ranges = materialize(
        depth_changes.groupBy("file_key", "first")
        .max("purchase_no")
        .toDF("of_file", "first", "last"),
        "nests",
    )
    in_range = (F.col("file_key") == F.col("of_file")) & F.col("purchase_no").between(
        F.col("first"), F.col("last")
    )
    merged_chunks = (
        chunks.join(nested_ranges, in_range)
        .groupBy("file_key", "first")
        .agg(_concat_in_order("text"))
    )
    return parsed.join(nested_ranges, in_range, "left_anti").union(
        _parse_chunks(merged_chunks.toDF(*chunks.columns), layout)
    )
