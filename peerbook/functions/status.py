"""Order status reference data and the status-priority expression.

The priority ranks how far an order has progressed; the silver table keeps
the observation with the highest rank.  An unlisted or NULL status ranks 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses: (status_key, status_code, status_name, status_category,
# is_final_state, priority).  Keys and priorities are part of the data model.
ORDER_STATUSES = [
    (1, "COMPLETED", "Completed", "Successful", True, 8),
    (2, "CANCELLED", "Cancelled", "Failed", True, 2),
    (3, "CANCELLED_BY_SYSTEM", "Cancelled by System", "Failed", True, 1),
    (4, "IN_APPEAL", "In Appeal", "Pending", False, 7),
    (5, "DISTRIBUTING", "Distributing", "Processing", False, 6),
    (6, "BUYER_PAYED", "Buyer Payed", "Processing", False, 5),
    (7, "TRADING", "Trading", "Processing", False, 4),
    (8, "PENDING", "Pending", "Pending", False, 3),
    (9, "UNKNOWN", "Unknown", "Unknown", False, 0),
]

DEFAULT_PRIORITY = {code: prio for _, code, _, _, _, prio in ORDER_STATUSES if prio > 0}

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"


def status_priority(status: Column | str, ranking: dict[str, int] | None = None) -> Column:
    """Rank of an order status; exact text match, anything else ranks 0."""
    ranking = DEFAULT_PRIORITY if ranking is None else ranking
    col = F.col(status) if isinstance(status, str) else status
    expr = F.lit(0)
    cases = None
    for code, prio in ranking.items():
        cases = (F.when(col == code, F.lit(prio)) if cases is None
                 else cases.when(col == code, F.lit(prio)))
    if cases is not None:
        expr = cases.otherwise(F.lit(0))
    return expr.cast("int")
