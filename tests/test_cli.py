"""End-to-end CLI tests, from input files to output tables."""

import pytest

from tests.support import discounts, values
from tillfold.cli import main
from tillfold.jobs.history import get_line_history
from tillfold.jobs.ingest import RejectedFilesError
from tillfold.streaming.spend_alerts import read_spend_alerts

RECEIPTS_XML = """<purchases><purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="1" number="1"
    amount="230.00" fiscalDocNum="F1"><positions>
    <position order="1" goodsCode="100" amount="180.00" discountValue="20.00"/>
    <position order="2" goodsCode="200" amount="50.00"/></positions></purchase></purchases>"""
DISCOUNTS_XML = """<purchases><purchase saletime="2025-04-29T10:15:00+03:00" shop="1" cash="1" shift="1" number="1">
    <discount positionId="1" goodCode="100" quantity="2" AdvertActExternalCode="A"/></purchase></purchases>"""
DICTIONARY_CSV = (
    "goods_code,promo_code,promo_name,mechanic,product_name\n100,A,Fair,percent,Tea\n"
)


@pytest.fixture
def run(tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in (
        ("receipts_1.xml", RECEIPTS_XML),
        ("discounts_1.xml", DISCOUNTS_XML),
        ("names.csv", DICTIONARY_CSV),
    ):
        (tmp_path / "in" / name).write_text(text)
    return lambda command: main(
        [
            *command.replace("IN/", f"{tmp_path}/in/").split(),
            "--output",
            f"{tmp_path}/out",
        ]
    )


def test_close_history_processes_each_large_file_once(spark, run, tmp_path):
    (tmp_path / "in" / "receipts [2].xml").write_text(
        RECEIPTS_XML.replace('number="1"', 'number="2"')
    )
    for _ in range(2):
        run(
            "close-history --receipts IN/r*.xml --discounts IN/d*.xml --dictionary IN/names.csv --large-files"
        )
    assert values(spark.read.parquet(f"{tmp_path}/out/lines/rows"), "receipt_no") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/promo_day_totals/rows"),
        "promo_sales",
        "last_run",
    ) == [(180, 1)]


def test_merge_receipts_is_idempotent_across_large_file_modes(spark, run, tmp_path):
    for flag in ("--large-files", "--no-large-files"):
        run(f"merge-receipts --receipts IN/r*.xml {flag}")
        assert values(
            get_line_history(spark, f"{tmp_path}/out").read(), "goods_code"
        ) == [(100,), (200,)]


def test_erase_cards_removes_stored_card_numbers(spark, run, awkward_dir, tmp_path):
    run(f"store-cards --data {awkward_dir}")
    with pytest.raises(SystemExit, match="either"):
        main(f"erase-cards --store {tmp_path}/out".split())
    main(f"erase-cards --store {tmp_path}/out --unused-since 2026-01-01".split())
    assert (
        spark.read.parquet(f"{tmp_path}/out/line_discounts/rows")
        .filter("card_number != ''")
        .isEmpty()
    )


def test_strict_ingest_fails_on_empty_file(run, tmp_path):
    (tmp_path / "in" / "discounts_2.xml").touch()
    with pytest.raises(RejectedFilesError, match="discounts_2.xml"):
        run("ingest-discounts --discounts IN/discounts_*.xml --strict")


def test_follow_receipts_loads_only_new_files(spark, run, tmp_path):
    run("follow-receipts --receipts IN/receipts_*.xml")
    (tmp_path / "in" / "receipts_2.xml").write_text(
        RECEIPTS_XML.replace('number="1"', 'number="2"')
    )
    run("follow-receipts --receipts IN/receipts_*.xml")
    assert values(spark.read.parquet(f"{tmp_path}/out/lines/rows"), "receipt_no") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_heartbeat_flushes_pending_streaming_output(spark, run, tmp_path):
    discounts({"promo_code": "A", "discount_amount": 1000}).write.parquet(
        f"{tmp_path}/in/discounts"
    )
    run("follow --job spend-alerts --inbox IN/")
    assert read_spend_alerts(spark, f"{tmp_path}/out").isEmpty()
    main(
        [
            "heartbeat",
            "--inbox",
            f"{tmp_path}/in",
            "--loaded-through",
            "2025-03-05T00:00",
        ]
    )
    run("follow --job spend-alerts --inbox IN/")
    assert values(read_spend_alerts(spark, f"{tmp_path}/out"), "spend_level") == [
        (1000,)
    ]


def test_query_output_path_uses_query_name(spark, run, awkward_dir, tmp_path):
    run(f"query --name project_overview --data {awkward_dir}")
    assert spark.read.parquet(f"{tmp_path}/out/project_overview").count() == 3


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "report-by-code --receipts {0}/receipt_feed.parquet --discounts IN/discounts_1.xml --corrected",
            "a/detail",
        ),
        ("ingest-receipts --receipts IN/receipts_*.xml", "lines"),
        ("ingest-discounts --discounts IN/discounts_*.xml --strict", "discounts"),
        ("merge-receipts --receipts IN/receipts_*.xml", "lines/rows"),
        (
            "close-history --receipts IN/r*.xml --discounts IN/d*.xml --dictionary IN/names.csv",
            "promo_day_totals/rows",
        ),
        ("split-journal --export {0}/promo_journal.parquet", "conflicts"),
        ("profile-journal --export {0}/promo_journal.parquet", "profile"),
        (
            "publish-calendar --export {0}/promo_journal.parquet --as-of 2025-04-29",
            "project_outline",
        ),
        ("publish-shops --data {0}", "by_shop"),
        ("snapshot --data {0} --run-date 2025-04-29", "29_04_2025/a/rows"),
        ("backfill --data {0} --before 2025-03-02", "summaries/rows"),
        ("refresh-totals --data {0}", "item_day_totals/rows"),
        ("refresh-dictionary --data {0}", "dictionary/rows"),
        (
            "release-shops --data {0} --run-date 2025-04-29 --no-bom",
            "29_04_2025/a/by_shop",
        ),
        ("restate-turnover --data {0}", "totals/rows"),
        ("query --name approx_promo_reach --data {0}", "reach_sketches"),
    ],
)
def test_job_writes_output_table(spark, run, awkward_dir, tmp_path, command, table):
    run(command.format(awkward_dir))
    assert not spark.read.parquet(f"{tmp_path}/out/{table}").isEmpty()


def test_lists_queries_and_rejects_unknown_names(capsys):
    main(["list"])
    assert "promo_summary: How much each promotion sold" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name", "nothing", "--data", "anywhere"])
