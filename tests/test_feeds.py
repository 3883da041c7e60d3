"""Tests for the XML readers against the plain-Python reference parser. All malformed XML here is synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import plain_feeds as plain
from tests.awkward import write_tables
from tests.support import feed, values
from tillfold.jobs import ingest
from tillfold.jobs import queries as jobs
from tillfold.sources import queries
from tillfold.sources.feeds import read_discounts, read_receipt_lines
from tillfold.sources.files import read_feed_files
from tillfold.sources.layouts import DISCOUNTS, RECEIPTS, Attribute, AttributeSource
from tillfold.sources.salvage import salvage_receipts
from tillfold.sources.tables import Tables


def purchase(number, header_attrs="", position_attrs=""):
    return f'<purchase number="{number}" {header_attrs}><positions><position {position_attrs}/></positions></purchase>'


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_lines_match_reference(spark, data_dir):
    files = plain.files(data_dir, "receipt_feed")
    expected = Counter(
        (file["file_id"], *row)
        for file in files
        for row in plain.line_rows(file["xml_text"])
    )
    assert collect_row_counts(jobs.receipt_feed_ingest(spark, data_dir)) == expected


def test_quarantine_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], purchase_no, file["file_name"], fragment)
        for file in plain.files(data_dir, "receipt_feed")
        for purchase_no, fragment in enumerate(
            plain.split_fragments(file["xml_text"]), 1
        )
        if plain.purchases(fragment) is None
    ]
    quarantine_df = jobs.receipt_feed_quarantine(spark, data_dir)
    assert values(quarantine_df.filter("reason <> ''").drop("reason")) == sorted(
        expected
    )


def test_headers_match_reference(spark, data_dir):
    expected = Counter(
        (file["file_id"], *plain.header(element), len(plain.positions(element)))
        for file in plain.files(data_dir, "receipt_feed")
        for element in plain.purchases(file["xml_text"]) or []
    )
    assert (
        collect_row_counts(jobs.receipt_feed_strict_read(spark, data_dir)) == expected
    )


def test_discounts_match_reference(spark, data_dir):
    files = plain.files(data_dir, "discount_feed")
    expected = Counter(
        (file["file_id"], *row)
        for file in files
        for row in plain.discount_rows(file["xml_text"])
    )
    assert collect_row_counts(jobs.discount_feed_ingest(spark, data_dir)) == expected


def test_delivery_check_matches_reference(spark, data_dir):
    expected = []
    for feed_name, table in (
        ("receipts", "receipt_feed"),
        ("discounts", "discount_feed"),
    ):
        first_id_by_text = {"": None}
        for file in sorted(
            plain.files(data_dir, table),
            key=lambda file: (file["received_at"], file["file_id"]),
        ):
            text = file["xml_text"]
            purchases = plain.purchases(file["xml_text"])
            result = (
                ("ok", len(purchases))
                if purchases is not None
                else ("malformed" if text else "empty", None)
            )
            expected.append(
                (
                    feed_name,
                    file["file_id"],
                    len(text.encode()),
                    *result,
                    first_id_by_text.get(text),
                )
            )
            first_id_by_text.setdefault(text, file["file_id"])
    assert values(queries.feed_delivery_check(spark, data_dir)) == sorted(expected)


def test_attribute_profile_matches_reference(spark, data_dir):
    occurrences = defaultdict(list)
    for name, table in (("receipts", "receipt_feed"), ("discounts", "discount_feed")):
        for file in plain.files(data_dir, table):
            purchases = plain.purchases(file["xml_text"]) or []
            for element in [
                node
                for parent in purchases
                for node in (parent, *parent.getElementsByTagName("*"))
            ]:
                for attribute, value in element.attributes.items():
                    occurrences[name, element.tagName, attribute].append(
                        (value, file["file_id"], file["received_at"])
                    )
    expected = [
        (*key, len(texts), texts.count(""), len(set(file_ids)), min(timestamps))
        for key, (texts, file_ids, timestamps) in (
            (key, zip(*records)) for key, records in occurrences.items()
        )
    ]
    assert values(queries.feed_attribute_census(spark, data_dir)) == sorted(expected)


def test_malformed_purchase_does_not_affect_others():
    bare_ampersand = purchase(2, "a='&'")
    truncated = purchase(4)[:-20]
    result = read_receipt_lines(
        feed(
            f"<purchases><purchase/>{purchase(1)}{bare_ampersand}{purchase(3)}{truncated} \n"
        )
    )
    assert values(result.accepted, "receipt_no") == [(1,), (3,)]
    assert values(result.rejected, "purchase_no", "fragment") == [
        (3, bare_ampersand),
        (5, truncated),
    ]


def test_fuzzed_xml_splitting_matches_reference():
    rng = random.Random(3)
    valid_xml = (
        "<purchases>"
        + "\n".join(purchase(i, "note='a>b'", f'order="{i}"') for i in range(6))
        + "</purchases>"
    )
    fuzz_tokens = [
        "",
        "&",
        "<",
        ">",
        "'",
        '"',
        "</purchase>",
        "<purchase/>",
        "<purchase ",
        "<!--",
        "-->",
        "\x01",
        "я",
    ]
    texts = []
    for _ in range(500):
        text = valid_xml
        for offset in rng.sample(range(len(valid_xml)), 3):
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.choice([0, 0, 1, 12, 999]) :]
            )
        texts.append(text)

    result = read_receipt_lines(feed(*texts)).parsed_once()
    files = list(enumerate(texts, 1))
    malformed = [
        (i, part)
        for i, text in files
        for part in plain.split_fragments(text)
        if plain.purchases(part) is None
    ]
    assert values(result.rejected, "file_id", "fragment") == sorted(malformed)
    expected = Counter((i, *row) for i, text in files for row in plain.line_rows(text))
    assert collect_row_counts(result.accepted.drop("received_at")) == expected
    assert salvage_receipts(result.rejected).select(
        "file_id", "purchase_no"
    ).distinct().count() == len(malformed)


def test_long_purchase_is_not_truncated():
    text = (
        "<purchase><positions>"
        + '<position amount="1"/><!-- -->' * 30_000
        + "</positions></purchase>"
    )
    assert read_receipt_lines(feed(text)).accepted.count() == 30_000


def test_large_file_is_parsed_across_partitions(monkeypatch):
    monkeypatch.setattr("tillfold.sources.feeds.LARGE_FILE_BYTES", 1000)
    files_df = feed(purchase(1) * 4, purchase(2) * 100).withColumn(
        "size_bytes", F.octet_length("xml_text")
    )
    lines_df = read_receipt_lines(files_df).accepted
    tasks_by_file = lines_df.select(
        "file_id", F.spark_partition_id().alias("task")
    ).groupBy("file_id")
    assert values(tasks_by_file.agg(F.count("*"), F.count_distinct("task") > 1)) == [
        (1, 4, False),
        (2, 100, True),
    ]


def test_layouts_can_be_extended():
    layout = RECEIPTS.extended(
        Attribute("lot", "lot.mark", carrier=AttributeSource.EITHER)
    )
    files_df = feed(
        purchase(1, 'lot.mark="a"')
        + purchase(2, 'lot.mark="a"', 'lot.mark=""')
        + purchase(3)
    )
    assert values(
        read_receipt_lines(files_df, layout).accepted, "receipt_no", "lot"
    ) == [(1, "a"), (2, ""), (3, None)]
    discount_layout = DISCOUNTS.extended(Attribute("own_amount", "amount"))
    result = read_discounts(
        feed('<purchase><discount amount="5"/></purchase>'), discount_layout
    )
    assert values(result.accepted, "own_amount") == [("5",)]


def test_quarantine_is_idempotent(tmp_path):
    malformed = purchase(1, "a='&'")
    for files_df in (feed(malformed), feed(malformed), feed(malformed, malformed)):
        quarantine_df = ingest.quarantine_purchases(
            read_receipt_lines(files_df).rejected, str(tmp_path)
        )
    assert values(quarantine_df, "file_id") == [(1,), (2,)]


def test_rejected_files_are_reported_or_fail_the_job(spark, tmp_path, caplog):
    files_df = feed("<purchase><discount/></purchase>", "<purchase><discount/>", "")
    assert values(ingest.ingest_discounts(files_df, str(tmp_path)), "file_id") == [(1,)]
    assert values(
        spark.read.parquet(f"{tmp_path}/discounts_refused_files"), "file_id"
    ) == [(2,), (3,)]
    assert "2 file(s) refused" in caplog.text
    with pytest.raises(ingest.RejectedFilesError):
        ingest.ingest_discounts(files_df, str(tmp_path), fail_on_refusal=True)


def test_empty_file_on_disk_is_rejected(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sound 1.xml").write_text("<purchase><discount/></purchase>")
    (tmp_path / "in" / "lost 50%.xml").touch()
    files_df = read_feed_files(spark, f"{tmp_path}/in")
    assert values(read_discounts(files_df).rejected, "file_name") == [("lost 50%.xml",)]
    with pytest.raises(ingest.RejectedFilesError):
        ingest.ingest_discounts(files_df, str(tmp_path), fail_on_refusal=True)


@pytest.fixture(scope="module")
def namespaced_dirs(tmp_path_factory):
    """Write three variants of one document: no namespace, default namespaces, and prefixes declared only on the root."""
    template = """<{p}purchases{root}><{p}purchase number="1" x:note="a"{own}><{p}discount quantity="2"/><{p}positions>
        <{p}position amount="5"/></{p}positions></{p}purchase><{p}purchase number="2"{own}/></{p}purchases>"""
    variants = [
        ("", "", ""),
        ("", ' xmlns="urn:a"', ' xmlns="urn:b"'),
        ("t:", ' xmlns:t="urn:a" xmlns:x="urn:x"', ""),
    ]
    data_dirs = []
    for prefix, root_ns, purchase_ns in variants:
        files = [
            row.asDict()
            for row in feed(
                template.format(p=prefix, root=root_ns, own=purchase_ns)
            ).collect()
        ]
        data_dirs.append(
            write_tables(
                tmp_path_factory.mktemp("xml"),
                {"receipt_feed": files, "discount_feed": files},
            )
        )
    return data_dirs


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (jobs.receipt_feed_ingest, 1),
        (jobs.receipt_feed_quarantine, 0),
        (jobs.receipt_feed_strict_read, 2),
        (jobs.discount_feed_ingest, 1),
        (queries.feed_delivery_check, 2),
        (queries.feed_attribute_census, 8),
    ],
)
def test_namespaces_do_not_affect_results(spark, namespaced_dirs, query, rows):
    no_ns, default_ns, prefixed_ns = (
        values(query(spark, path).drop("size_bytes")) for path in namespaced_dirs
    )
    assert no_ns == default_ns == prefixed_ns and len(no_ns) == rows


def test_extra_attributes_match_reference_in_both_date_formats(spark, data_dir):
    declared_names = {attribute.name for attribute in RECEIPTS.attributes}
    expected = Counter(
        (
            plain.header(element, position)[0],
            tuple(
                sorted(
                    f"{name}={position[name]}"
                    for name in position.keys() - declared_names
                )
            ),
        )
        for file in plain.files(data_dir, "receipt_feed")
        for fragment in plain.split_fragments(file["xml_text"])
        for element in plain.purchases(fragment) or []
        for position in plain.positions(element)
    )
    files_df = Tables(spark, data_dir).receipt_files
    day_first_df = files_df.withColumn(
        "xml_text",
        F.regexp_replace("xml_text", r"(operDay=.)(\d{4})-(\d\d)-(\d\d)", "$1$4.$3.$2"),
    )
    for input_df, day_format in (
        (files_df, "yyyy-MM-dd"),
        (day_first_df, "dd.MM.yyyy"),
    ):
        lines_df = read_receipt_lines(
            input_df, RECEIPTS.adapted(day_format, keep_extras=True)
        ).accepted
        assert (
            Counter(
                (line.oper_day, tuple(line.line_extras)) for line in lines_df.collect()
            )
            == expected
        )


def test_files_are_read_in_their_declared_encoding(spark, tmp_path):
    text = '<?xml version="1.0" encoding="{}"?><purchase><discount advertType="Чай"/></purchase>'
    for encoding in ("UTF-8", "UTF-16", "windows-1251"):
        (tmp_path / f"{encoding}.xml").write_text(text.format(encoding), encoding)
    (tmp_path / "mislabelled.xml").write_text(text.format("UTF-8"), "windows-1251")
    result = read_discounts(read_feed_files(spark, str(tmp_path)))
    assert values(result.accepted, "advert_type") == [("Чай",)] * 3
    assert values(result.rejected, "file_name") == [("mislabelled.xml",)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            purchase(1, 'amount="5" fiscalDocNum="a & b"', 'amount="5"'),
            [("a & b", None, 5, 0)],
        ),
        (
            purchase(1, "amount='5' fiscalDocNum='a<b\x01'", 'amount="5" amount="6"'),
            [("a<b", None, 5, 0)],
        ),
        (
            purchase(1, 'amount="5"', 'amount="5"').removesuffix("</purchase>"),
            [(None, None, 5, 0)],
        ),
        (
            '<purchase amount="9"><positions><position amount="5"/><position goodsCode="7" amount="4',
            [(None, 7, None, 4), (None, None, 5, 4)],
        ),
        (
            '<purchase amount="9"><positions/><voided><position amount="9"/></voided>',
            [(None, None, None, 9)],
        ),
        ('<purchase fiscalDocNum="F" amount="12', [("F", None, None, None)]),
    ],
)
def test_salvage_keeps_complete_values_only(text, expected):
    salvaged_df = salvage_receipts(read_receipt_lines(feed(text)).rejected)
    assert (
        values(salvaged_df, "fiscal_doc", "goods_code", "line_amount", "missing_amount")
        == expected
    )


def test_salvage_recovers_receipts_missing_only_end_tags(spark, sample_dir):
    files_df = Tables(spark, sample_dir).receipt_files
    stripped_df = files_df.selectExpr(
        "* EXCEPT (xml_text)", "replace(xml_text, '</purchase>', '') AS xml_text"
    )
    salvaged_df = salvage_receipts(read_receipt_lines(stripped_df).rejected).filter(
        "salvaged_lines > 0"
    )
    baseline = read_receipt_lines(files_df)
    recovered_df = salvaged_df.join(
        baseline.rejected, ["file_id", "purchase_no"], "left_anti"
    )
    assert collect_row_counts(
        recovered_df.select("file_id", *RECEIPTS.columns)
    ) == collect_row_counts(baseline.accepted.drop("received_at"))
