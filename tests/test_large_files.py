"""Split reads of large files return the same rows as whole-file reads. The malformed XML is synthetic."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_feeds as plain
from tests.support import get_executed_plan, settings, table, values
from tillfold.functions.xml import extract_xml_outline
from tillfold.sources import large_files
from tillfold.sources.feeds import (
    read_discounts,
    read_receipt_headers,
    read_receipt_lines,
)
from tillfold.sources.files import read_feed_files
from tillfold.sources.large_files import LargeFiles, open_feed
from tillfold.sources.splits import RecordSyntax, read_records

PURCHASE = '<purchase shop="{0}"><positions><position amount="{0}"/></positions><discount quantity="{0}"/></purchase>'
WELL_FORMED_FRAGMENTS = [
    "<purchase/>",
    "<p:purchase shop='>'/>",
    "<!-- <purchase/> ]]> <![CDATA[ -->",
    "<![CDATA[<!-- <purchase/>]]>",
    "<?note <!-- <purchase/> ?>",
    "<!---->",
    " \r\n",
    "я &amp; --&gt;",
    "<purchases/>",
]
MALFORMED_FRAGMENTS = [
    *"& < <!-- <![CDATA[ ]]> </a> <a> </purchase>".split(),
    "<purchase ",
    "<?xml version='1.0'?>",
    "</_><_>",
]


def content(rng, depth):
    parts = []
    for _ in range(rng.randint(0, 5)):
        draw = rng.random()
        if draw < 0.3 and depth:
            tag = rng.choice(["a", "b", "день", "purchase"])
            parts.append(
                f"<{tag} note='/>'>{content(rng, depth - 1)}<discount/></{tag} >"
            )
        else:
            parts.append(
                PURCHASE.format(rng.randrange(99))
                if draw < 0.65
                else rng.choice(WELL_FORMED_FRAGMENTS)
            )
    return "".join(parts)


def document(rng):
    prolog = rng.choice(
        [
            "",
            "\ufeff",
            "<?xml version='1.0'?>\n",
            "<!DOCTYPE a [<!ELEMENT a ANY>]><!-- c -->",
        ]
    )
    text = f"{prolog}<a>{content(rng, 3)}</a>{rng.choice(['', '', ' <!-- end -->', '<purchase/>', 'x', '<'])}"
    offset = rng.randrange(len(text))
    return rng.choice(
        [
            text,
            text,
            text,
            text[:offset],
            text[:offset] + rng.choice(MALFORMED_FRAGMENTS) + text[offset:],
        ]
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, awkward_dir):
    rng = random.Random(6)
    feed_dir = tmp_path_factory.mktemp("large files")
    texts = [
        file["xml_text"]
        for name in ("receipt_feed", "discount_feed")
        for file in plain.files(awkward_dir, name)
    ]
    texts += [
        "<",
        " ",
        PURCHASE.format(1),
        PURCHASE.format(1) * 2,
        "<a/><purchase/>",
        "<!--><purchase/>",
    ]
    for i, text in enumerate(
        [*dict.fromkeys(texts), *[document(rng) for _ in range(120)]]
    ):
        (feed_dir / f"{i}.xml").write_bytes(text.encode())
    cp1251_xml = (
        '<?xml version="1.0" encoding="windows-1251"?><a>'
        + PURCHASE.replace("shop", "fiscalDocNum") * 3
        + "</a>"
    )
    (feed_dir / "code page.xml").write_bytes(cp1251_xml.format("Чай").encode("cp1251"))
    return str(feed_dir)


def collect_parse_result(result):
    result = result.numbered().parsed_once()
    return [
        Counter(df.collect())
        for df in (result.accepted, result.rejected.drop("reason"), result.purchases)
    ]


@pytest.mark.parametrize(
    ("read", "block_bytes"),
    [
        (read_receipt_lines, 9),
        (read_receipt_lines, 300),
        (read_discounts, 9),
        (read_receipt_headers, 300),
    ],
)
def test_split_read_matches_whole_file_rows_and_rejections(
    spark, folder, monkeypatch, read, block_bytes
):
    monkeypatch.setattr(large_files, "_PURCHASES_PER_STRETCH", 2)
    monkeypatch.setattr(large_files, "_PURCHASES_PER_MERGE", 4)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.maxPartitionNum": "5",
        }
    ):
        result = read(LargeFiles(spark, folder, block_bytes))
    actual = collect_parse_result(result)
    expected = collect_parse_result(read(read_feed_files(spark, folder)))
    assert (
        all(expected)
        and [(left - right, right - left) for left, right in zip(actual, expected)]
        == [({}, {})] * 3
    )


def test_single_line_is_split_losslessly_across_partitions(spark, tmp_path):
    text = (
        "start"
        + "".join(f"<r {i}>" + "<(hidden<r)" * (i % 3) for i in range(300))
        + "<(open<r<"
    )
    (tmp_path / "one").write_text(text)
    syntax = RecordSyntax(b"<", b"<r", ((rb"<\(", rb".*?\)"),))
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_records(spark, str(tmp_path), syntax, block_bytes=100).records
    rows = values(records_df.select("record_no", "text", F.spark_partition_id()))
    assert [record_no for record_no, _, _ in rows] == list(range(302)) and len(
        {partition for _, _, partition in rows}
    ) > 2
    assert b"".join(record for _, record, _ in rows).decode() == text


def test_xml_outline_keeps_only_unmatched_tags():
    expected = {
        " <!-- <a> --> ": "",
        "<a x='>'><b/>text</a>": "<_/>",
        "<a/><a/>": "...",
        "x</a><b/></c> <d><e></e><f >": "</a></c><d><f>",
        "</a><![CDATA[<b>]]>": "</a>...",
        "<r><a></b></r>": "<a></b>",
    }
    assert (
        dict(
            values(
                table("text string", zip(expected)).select(
                    "text", extract_xml_outline("text")
                )
            )
        )
        == expected
    )


def test_split_read_rejects_utf_16(spark, tmp_path):
    (tmp_path / "wide.xml").write_text(PURCHASE, "utf-16")
    with pytest.raises(ValueError, match="UTF-16"):
        read_receipt_lines(LargeFiles(spark, str(tmp_path)))


@pytest.mark.parametrize(
    ("small_file", "is_shared"),
    [
        (f"<a>{PURCHASE.format(7)}</a>".encode(), True),
        (f"<a>{PURCHASE.format(7)}</a>".encode("utf-16"), False),
        (
            f"<!DOCTYPE a [<!ENTITY n '7'>]><a>{PURCHASE.format('&n;')}</a>".encode(),
            False,
        ),
    ],
    ids=["plain", "utf-16", "entity"],
)
def test_open_feed_splits_large_files_only_if_no_rows_are_lost(
    spark, tmp_path, small_file, is_shared
):
    (tmp_path / "large.xml").write_text(f"<a>{PURCHASE.format(1) * 20}</a>")
    (tmp_path / "small.xml").write_bytes(small_file)
    assert not isinstance(open_feed(spark, str(tmp_path)), LargeFiles)
    source = open_feed(spark, str(tmp_path), max_whole_bytes=1000)
    assert isinstance(source, LargeFiles) == is_shared
    assert values(read_discounts(source).accepted, "shop") == [(1,)] * 20 + [(7,)]


def test_read_records_avoids_sort_merge_join_with_auto_broadcast_disabled(
    spark, tmp_path
):
    (tmp_path / "rows.txt").write_text("".join(f"{i}\n" for i in range(100)))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = read_records(
            spark, str(tmp_path), RecordSyntax(b"\n", b"\n", ()), block_bytes=50
        ).records
        assert (
            get_executed_plan(records_df).count("Join")
            == get_executed_plan(records_df).count("BroadcastHashJoin")
            == 2
        )
        texts = [text for _, text in values(records_df, "record_no", "text")]
    assert b"".join(texts) == (tmp_path / "rows.txt").read_bytes()
