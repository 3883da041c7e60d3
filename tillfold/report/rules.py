"""Business rules that control how report metrics are calculated."""

from dataclasses import dataclass, replace

from tillfold.domain import (
    RECEIPT_KEY,
    ROUNDING_CODE,
    ROUNDING_NAME,
    TICKET_CODE,
    TICKET_NAME,
)


@dataclass(frozen=True)
class ReportRules:
    """Configuration for identifying promotions and counting receipts, lines and quantities.

    The defaults reproduce the existing report, which can double-count lines; see `corrected`.

    Attributes:
        promo_col: The column that identifies a promotion, `promo_name` or `promo_code`.
        excluded: Promotions filtered out before aggregation, such as cash rounding.
        unranked: Promotions excluded from the promotion rankings only, such as the repeat-purchase ticket.
        receipt_key: The columns that identify a receipt.
        qty_col: The quantity column to sum: discounted units (`promo_qty`) or all units (`line_qty`).
        count_lines_once: If true, count each line once, using its latest delivery. Otherwise, count it once per
            delivery and discount.
    """

    promo_col: str = "promo_name"
    excluded: tuple[str, ...] = (ROUNDING_NAME,)
    unranked: tuple[str, ...] = (TICKET_NAME,)
    receipt_key: tuple[str, ...] = ("fiscal_doc",)
    qty_col: str = "promo_qty"
    count_lines_once: bool = False

    def corrected(self) -> "ReportRules":
        """Return a copy that deduplicates lines, identifies receipts by their full key and sums all units."""
        return replace(
            self, receipt_key=RECEIPT_KEY, qty_col="line_qty", count_lines_once=True
        )


BY_NAME = ReportRules()
BY_CODE = ReportRules(
    promo_col="promo_code", excluded=(ROUNDING_CODE,), unranked=(TICKET_CODE,)
)
