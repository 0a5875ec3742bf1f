"""SQL expressions for sales measures, shared by the mart, reports and streaming jobs.

Sales lines are classified in two ways that do not always agree. Unit and monetary measures use the sign of
``quantity``; ``SALE_TYPE`` uses the first letter of ``saleid``.
"""

SALE_TYPE = """
    CASE WHEN left(saleid, 1) IN ('S', 's') THEN 'sale'
         WHEN left(saleid, 1) IN ('R', 'r') THEN 'return'
         WHEN left(saleid, 1) IN ('D', 'd') THEN 'surcharge'
         ELSE 'other' END
"""
IS_SALE = f"({SALE_TYPE} = 'sale')"
IS_RETURN = f"({SALE_TYPE} = 'return')"

UNITS_SOLD = "sum(greatest(quantity, 0))"
UNITS_RETURNED = "abs(sum(least(quantity, 0)))"
NET_UNITS = "coalesce(sum(quantity), 0)"


def money_total(amount: str) -> str:
    """Return SQL for the exact decimal sum of ``amount``, or 0 if there are no non-null values."""
    return f"cast(coalesce(sum({amount}), 0) AS decimal(38,2))"


def money_mean(price: str) -> str:
    """Return SQL for the mean of the non-null prices. Summing decimals keeps it independent of row order."""
    return f"try_divide(double(sum({price})), count({price}))"


def value_sold(price: str) -> str:
    return money_total(f"if(quantity > 0, quantity * {price}, NULL)")


def value_returned(price: str) -> str:
    """Return SQL for the value of returns. Their prices are usually negative too, so ``abs`` applies after summing."""
    return f"abs({money_total(f'if(quantity < 0, quantity * {price}, NULL)')})"


def mean_price_per_sale_line(price: str) -> str:
    """Return SQL for the unweighted mean price of positive-quantity lines. Null prices count in the denominator."""
    return (
        f"try_divide(double(sum(if(quantity > 0, {price}, 0))), count_if(quantity > 0))"
    )
