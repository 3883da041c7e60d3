"""Data quality audits of receipts, discounts, the promotion dictionary and the plan, with report impact."""
