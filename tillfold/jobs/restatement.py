"""Incremental shop sales totals that match a full recompute while processing only the shop-days with new rows.

Each fiscal number is counted once, for the earliest shop-day that uses it, so a late-arriving receipt can change an
otherwise unrelated shop-day. To track this, a narrow index stores one "claim" per fiscal number and shop-day. Each
run retracts the stale claims of its shop-days and adds the new ones. For the affected fiscal numbers only, it compares
the owner (the earliest shop-day with a claim) before and after, and moves the receipt amount between their totals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, MONEY_TOTAL, RECEIPT_KEY, SHOP_DAY_KEY
from tillfold.functions.dates import is_on_days
from tillfold.functions.numbers import sum_money, coalesce_zero, sum_if
from tillfold.functions.predicates import all_not_null, ascending
from tillfold.operators.joins import join_lookup, join_null_safe
from tillfold.operators.ranking import first_per_group
from tillfold.report.enrichment import align_discounts, enrich
from tillfold.sinks.commits import CommitLog, AppendOnlyRunTables
from tillfold.sinks.files import Location
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import StoredTable, collect_distinct_days

_LINE_COLUMNS = (*LINE_KEY, "fiscal_doc", "receipt_amount")
_CLAIM_KEY = ("fiscal_doc", *SHOP_DAY_KEY, "receipt_amount")
_CLAIMS_SCHEMA = "fiscal_doc string, oper_day date, shop bigint, receipt_amount decimal(18,2), sign bigint"
# `numbers` also counts the null fiscal number, which gives a shop-day a row without adding to its receipt count.
_TOTALS_SCHEMA = "shop bigint, oper_day date, shop_sales decimal(28,2), shop_receipts bigint, numbers bigint"
_CHANGES_SCHEMA = f"{_TOTALS_SCHEMA}, change string, sales_before decimal(28,2), receipts_before bigint, indirect boolean"


def _compute_net_claims(signed_claims: DataFrame) -> DataFrame:
    """Return the claims whose additions (`sign` 1) and retractions (-1) do not cancel out."""
    return (
        signed_claims.groupBy(*_CLAIM_KEY)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def _with_sign(claims: DataFrame, sign: int) -> DataFrame:
    return claims.select(*_CLAIM_KEY, F.lit(sign).cast("long").alias("sign"))


def _resolve_claim_owners(claims: DataFrame) -> DataFrame:
    return first_per_group(claims, ["fiscal_doc"], ascending(*SHOP_DAY_KEY)).filter(
        all_not_null(*SHOP_DAY_KEY)
    )


class ShopTotals:
    """Persists `shop_day_totals` in a folder, along with the claims index and a change log.

    A run writes its claims and changes, commits them atomically, and only then updates the totals. A run that fails
    before the commit has no effect; one that fails after the commit is completed by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = AppendOnlyRunTables(spark, folder)
        self._applied = CommitLog(Location(spark, folder) / "applied")
        self._totals = StoredTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, "oper_day"
        )

    def has_run(self) -> bool:
        """Return whether any run has been committed."""
        return bool(self._runs.commits.last())

    def totals(self) -> DataFrame:
        """Return sales and receipt counts per shop and day."""
        return self._totals.read().drop("numbers")

    def change_log(self) -> DataFrame:
        """Return the shop-days inserted, updated or deleted by each run, with their new and previous values.

        A change is `indirect` if the run's input had no rows for that shop-day.
        """
        changes = self._runs.read("changes", _CHANGES_SCHEMA).filter(
            F.col("change").isNotNull()
        )
        value_columns = (
            "shop_sales",
            "shop_receipts",
            "sales_before",
            "receipts_before",
        )
        return changes.select(
            "run_no", "shop", "oper_day", "change", *value_columns, "indirect"
        )

    def take(
        self, lines: DataFrame, discounts: DataFrame, dictionary: DataFrame
    ) -> None:
        """Append a batch of lines and discounts, for any days and in any order, then `restate` the totals.

        Re-ingesting rows has no effect. The dictionary is applied only to the shop-days in this batch.
        """
        run_no = self._runs.commits.last() + 1
        batch_tables = {
            "lines": lines.select(*_LINE_COLUMNS),
            "discounts": align_discounts(discounts).select(
                *LINE_KEY, "promo_code", "promo_qty"
            ),
        }
        write_steps = {
            name: partial(self._runs.write, name, run_no, df, sort_by=SHOP_DAY_KEY)
            for name, df in batch_tables.items()
        }
        written = run_concurrently(lines.sparkSession, write_steps)
        affected_keys = (
            written["lines"]
            .select(*SHOP_DAY_KEY)
            .union(written["discounts"].select(*SHOP_DAY_KEY))
        )
        affected_keys = materialize(affected_keys.distinct(), "shop-days")
        is_affected_day = is_on_days(
            "oper_day", collect_distinct_days(affected_keys, "oper_day")
        )

        def read_affected_rows(name: str) -> DataFrame:
            stored_df = self._runs.read(
                name, written[name].schema, through=run_no
            ).filter(is_affected_day)
            return join_lookup(
                stored_df, affected_keys, SHOP_DAY_KEY, LINE_KEY, "left_semi"
            )

        enriched_df = enrich(
            read_affected_rows("lines"),
            read_affected_rows("discounts"),
            dictionary,
            line_columns=_LINE_COLUMNS,
        )
        self.restate(enriched_df, affected_keys)

    def restate(self, enriched_df: DataFrame, affected_keys: DataFrame) -> None:
        """Commit a run that restates the totals for the shop-days in `affected_keys`.

        `affected_keys` must be materialized, and `enriched_df` must contain all current rows for those shop-days.
        """
        self._apply_last_run()
        run_no = self._runs.commits.last() + 1
        claims_index = self._runs.read("claims", _CLAIMS_SCHEMA).drop("run_no")

        dedup_order = ascending(*RECEIPT_KEY, "line_no", "receipt_amount")
        new_claims = first_per_group(
            enriched_df, ["fiscal_doc", *SHOP_DAY_KEY], dedup_order
        )
        old_claims = claims_index.filter(
            is_on_days("oper_day", collect_distinct_days(affected_keys, "oper_day"))
        )
        old_claims = join_lookup(
            old_claims, affected_keys, SHOP_DAY_KEY, ["fiscal_doc"], "left_semi"
        )
        claim_deltas = _compute_net_claims(
            _with_sign(new_claims, 1).union(
                old_claims.withColumn("sign", -F.col("sign"))
            )
        )
        claim_deltas = self._runs.write(
            "claims", run_no, claim_deltas, sort_by=SHOP_DAY_KEY
        )

        # A fiscal number has at most one claim per shop-day, however many receipts use it.
        related_claims = materialize(
            join_null_safe(
                claims_index,
                claim_deltas.select("fiscal_doc"),
                ["fiscal_doc"],
                "left_semi",
            ),
            "claims",
        )
        owner_deltas = _with_sign(
            _resolve_claim_owners(
                _compute_net_claims(related_claims.union(claim_deltas))
            ),
            1,
        ).union(
            _with_sign(_resolve_claim_owners(_compute_net_claims(related_claims)), -1)
        )
        self._runs.write("changes", run_no, self._changes(owner_deltas, affected_keys))
        self._runs.commits.add(run_no)
        self._apply_last_run()

    def _changes(self, owner_deltas: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Return the new totals and change type for each shop-day with a non-zero net delta."""
        net_deltas = owner_deltas.groupBy(*SHOP_DAY_KEY).agg(
            sum_money(F.col("receipt_amount") * F.col("sign").cast("byte")).alias(
                "more_sales"
            ),
            sum_if(F.col("fiscal_doc").isNotNull(), "sign").alias("more_receipts"),
            F.sum("sign").alias("more_numbers"),
        )
        totals_changed = (F.col("more_sales") != 0) | (F.col("more_receipts") != 0)
        net_deltas = materialize(
            net_deltas.filter(totals_changed | (F.col("more_numbers") != 0)), "gains"
        )
        joined_df = join_null_safe(
            net_deltas, self._totals.read_around(net_deltas), SHOP_DAY_KEY, "left"
        )
        joined_df = join_null_safe(
            joined_df,
            affected_keys.withColumn("direct", F.lit(True)),
            SHOP_DAY_KEY,
            "left",
        )
        fiscal_doc_count = coalesce_zero("numbers") + F.col("more_numbers")
        change_type = (
            F.when(F.col("numbers").isNull(), "insert")
            .when(fiscal_doc_count == 0, "delete")
            .when(totals_changed, "update")
        )
        return joined_df.select(
            "shop",
            "oper_day",
            F.when(
                fiscal_doc_count > 0, coalesce_zero("shop_sales") + F.col("more_sales")
            )
            .cast(MONEY_TOTAL)
            .alias("shop_sales"),
            F.when(
                fiscal_doc_count > 0,
                coalesce_zero("shop_receipts") + F.col("more_receipts"),
            ).alias("shop_receipts"),
            fiscal_doc_count.alias("numbers"),
            change_type.alias("change"),
            F.col("shop_sales").alias("sales_before"),
            F.col("shop_receipts").alias("receipts_before"),
            F.col("direct").isNull().alias("indirect"),
        )

    def _apply_last_run(self) -> None:
        """Apply the last committed run to the totals. Idempotent, as changes store new values rather than deltas."""
        run_no = self._runs.commits.last()
        if run_no > self._applied.last():
            changes = self._runs.read("changes", _CHANGES_SCHEMA).filter(
                F.col("run_no") == run_no
            )
            self._totals.replace_groups(
                changes.select(*SHOP_DAY_KEY), changes.filter(F.col("numbers") > 0)
            )
            self._applied.add(run_no)
