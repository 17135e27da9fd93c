"""Lineitem configuration: the trip operators applied to order lines.

Raw keeps every column; base keeps lines with a ship time and price and adds
the ship day; curated keeps non-negative prices and quantities; enriched is
revenue per ship day and return flag (the flag as stored, NULL its own group).
"""

from __future__ import annotations

from terrace.operators.rules import Rule
from terrace.operators.standardize import DayOf
from terrace.operators.summarize import Measure
from terrace.plans.spec import LayerNames, LayerSpec

LINEITEM_NAMES = LayerNames.of("raw.lineitem", "base.lineitem", "curated.lineitem", "enriched.daily_lineitem_revenue")

DAILY_LINEITEM_REVENUE_SQL = """
SELECT
    ship_date,
    l_returnflag,
    count(*) AS line_count,
    sum(l_quantity) AS total_quantity,
    sum(l_extendedprice) AS total_revenue,
    avg(l_extendedprice) AS average_price,
    current_timestamp() AS _enriched_processed_at
FROM {curated}
GROUP BY ship_date, l_returnflag
"""

LINEITEM = LayerSpec(
    source_system="tpch",
    names=LINEITEM_NAMES,
    base_fields=None,
    base_added=(DayOf("ship_date", "l_shipdate"),),
    base_rules=(
        Rule("missing_ship_time", "l_shipdate", "not_null"),
        Rule("missing_price", "l_extendedprice", "not_null"),
    ),
    curated_rules=(
        Rule("negative_price", "l_extendedprice", "non_negative"),
        Rule("negative_quantity", "l_quantity", "non_negative"),
    ),
    report_keys=("ship_date", "l_returnflag"),
    measures=(
        Measure("line_count", "count"),
        Measure("total_quantity", "sum", "l_quantity"),
        Measure("total_revenue", "sum", "l_extendedprice"),
        Measure("average_price", "avg", "l_extendedprice"),
    ),
    model_sql=DAILY_LINEITEM_REVENUE_SQL,
    source_checks=("ship_date",),
    model_checks=("ship_date", "line_count", "total_revenue"),
)
