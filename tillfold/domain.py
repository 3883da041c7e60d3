"""Key columns, data types and reserved promotions shared by all jobs."""

from pyspark.sql.types import DecimalType

# Money and quantities use decimals so that totals do not depend on summation order.
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)
MONEY_TOTAL = DecimalType(28, 2)
QUANTITY_TOTAL = DecimalType(28, 3)

SHOP_DAY_KEY = ("oper_day", "shop")
RECEIPT_KEY = (*SHOP_DAY_KEY, "till", "shift", "receipt_no")
LINE_KEY = (*RECEIPT_KEY, "line_no", "goods_code")
DICTIONARY_KEY = ("goods_code", "promo_code")
DICTIONARY_NAME_COLUMNS = ("promo_name", "mechanic", "product_name")

# Codes and dictionary names of discounts that tills apply automatically, outside the promotion plan.
ROUNDING_CODE = "ROUND"
TICKET_CODE = "TICKET"
MARKDOWN_CODE = "MARKDOWN"
TILL_CODES = (ROUNDING_CODE, TICKET_CODE, MARKDOWN_CODE)
ROUNDING_NAME = "Rounding"
TICKET_NAME = "Ticket"

# Journal type in the promotion plan for cardholder-only discounts.
CARD_ONLY_KIND = "CARD"
