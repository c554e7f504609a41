"""Currency conversions that make totals independent of summation order.

Amounts are summed as decimal paise and cast to double only at the end. An amount or total of
10**32 rupees or more overflows and fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

PAISE_TYPE = "decimal(38,4)"


def to_paise(amount_col: str) -> Column:
    """Convert rupees to paise with four decimal places, treating null as 0."""
    rounded_paise = f"rint({amount_col} * 100)"
    # Spark casts double to decimal via a string. Whole paise can use a fast path via bigint.
    return expr(
        f"CASE WHEN {rounded_paise} / 100 = {amount_col} AND abs({amount_col}) < 1e13 "
        f"THEN CAST(bigint({rounded_paise}) AS {PAISE_TYPE}) "
        f"ELSE CAST(coalesce({amount_col}, 0) * 100 AS {PAISE_TYPE}) END"
    )


def to_rupees(total_paise: Column | str) -> Column:
    """Convert a total in paise to rupees rounded to two decimal places, treating null as 0."""
    return coalesce((F.round(total_paise) / 100).cast("double"), lit(0.0))
