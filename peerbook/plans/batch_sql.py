"""Reference SQL (DuckDB dialect) for the batch jobs, used to test them.

Each constant computes, from the raw input tables registered as views under
their own names, exactly what the matching job in ``peerbook.plans.jobs``
returns with its default parameters.  The SQL takes the straightforward
route (window ``row_number`` de-duplication, exact integer arithmetic for
rounded averages) so it checks the Spark plans by an independent path.
"""

from __future__ import annotations

# Local time is UTC+7: 25,200,000 ms ahead of UTC.
_LOCAL_OFFSET_MS = 25_200_000

_LANDING_TEXT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "order_number", "adv_no", "trade_type", "asset", "fiat", "fiat_symbol", "amount",
        "total_price", "unit_price", "order_status", "CAST(create_time AS VARCHAR)", "commission",
        "counter_part_nick_name", "advertisement_role", "batch_id"])

_TRADE_TIME = (f"make_timestamp((create_time - ((create_time % 1000) + 1000) % 1000 "
               f"+ {_LOCAL_OFFSET_MS}) * 1000)")

_PRIORITY = """CASE {col} WHEN 'COMPLETED' THEN 8 WHEN 'IN_APPEAL' THEN 7 WHEN 'DISTRIBUTING' THEN 6
  WHEN 'BUYER_PAYED' THEN 5 WHEN 'TRADING' THEN 4 WHEN 'PENDING' THEN 3 WHEN 'CANCELLED' THEN 2
  WHEN 'CANCELLED_BY_SYSTEM' THEN 1 ELSE 0 END"""

BRONZE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *,
    CAST({_TRADE_TIME} AS DATE) AS trade_date,
    row_number() OVER (PARTITION BY batch_id, order_number ORDER BY {_LANDING_TEXT_ORDER}) AS rn
  FROM trade_observations)
WHERE rn = 1
"""

BRONZE_LOAD_SQL = f"""
SELECT order_number, adv_no, trade_type, asset, fiat, fiat_symbol, amount, total_price, unit_price,
  order_status, create_time, commission, counter_part_nick_name, advertisement_role, batch_id,
  trade_date, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
  CAST(day(trade_date) AS INTEGER) AS day
FROM ({BRONZE_SQL})
"""

SILVER_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
conformed AS (
  SELECT order_number, adv_no, upper(trade_type) AS trade_type, lower(asset) AS asset,
    lower(fiat) AS fiat, fiat_symbol,
    TRY_CAST(amount AS DECIMAL(18,8)) AS amount,
    TRY_CAST(total_price AS DECIMAL(18,2)) AS total_price,
    TRY_CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
    order_status,
    TRY_CAST(commission AS DECIMAL(18,8)) AS commission,
    counter_part_nick_name, advertisement_role,
    {_TRADE_TIME} AS trade_time,
    {_PRIORITY.format(col="order_status")} AS status_priority,
    batch_id
  FROM bronze WHERE order_number IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY status_priority DESC, batch_id) AS rn
  FROM conformed)
SELECT order_number, adv_no, trade_type, asset, fiat, fiat_symbol, amount, total_price, unit_price,
  order_status, commission, counter_part_nick_name, advertisement_role,
  CAST(trade_time AS DATE) AS trade_date,
  CAST(year(trade_time) AS INTEGER) AS year, CAST(month(trade_time) AS INTEGER) AS month,
  CAST(day(trade_time) AS INTEGER) AS day,
  trade_time,
  CAST(CASE WHEN trade_type = 'BUY' THEN amount - commission
            WHEN trade_type = 'SELL' THEN -(amount + commission) ELSE 0 END AS DECIMAL(19,8)) AS net_volume,
  total_price AS total_vnd,
  CAST(status_priority AS INTEGER) AS status_priority
FROM ranked WHERE rn = 1
"""

TRADE_TIME_LOCAL_SQL = f"""
SELECT order_number, batch_id, create_time, tt AS trade_time, CAST(tt AS DATE) AS trade_date,
  CAST(year(tt) AS INTEGER) AS year, CAST(month(tt) AS INTEGER) AS month, CAST(day(tt) AS INTEGER) AS day,
  CAST(year(tt) * 10000 + month(tt) * 100 + day(tt) AS INTEGER) AS date_key
FROM (SELECT *, {_TRADE_TIME} AS tt FROM trade_observations)
"""

DIM_ASSET_SQL = f"""
SELECT asset AS asset_code, CAST(row_number() OVER (ORDER BY asset) AS INTEGER) AS asset_key,
  asset AS asset_name, asset = 'usdt' AS is_stablecoin,
  TIMESTAMPTZ '{{as_of_utc}}+00' AS created_at
FROM (SELECT DISTINCT asset FROM ({SILVER_SQL}) WHERE asset IS NOT NULL)
"""

DIM_FIAT_SQL = f"""
SELECT fiat AS fiat_code, CAST(row_number() OVER (ORDER BY fiat) AS INTEGER) AS fiat_key,
  fiat AS fiat_name, CASE WHEN fiat = 'vnd' THEN '₫' ELSE '$' END AS currency_symbol,
  fiat = 'vnd' AS is_local
FROM (SELECT DISTINCT fiat FROM ({SILVER_SQL}) WHERE fiat IS NOT NULL)
"""

DIM_DATE_SQL = f"""
SELECT d AS full_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
  monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  dayofweek(d) IN (0, 6) AS is_weekend, CAST(year(d) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT trade_date AS d FROM ({SILVER_SQL}) WHERE trade_date IS NOT NULL)
"""

DIM_DATE_BASIC_SQL = f"""
SELECT full_date, date_key, day_of_week, month, quarter, year, is_weekend, fiscal_year
FROM ({DIM_DATE_SQL})
"""

DATE_PROFILE_SQL = f"""
SELECT max(trade_date) AS max_trade_date, count(trade_date) AS dated_orders FROM ({SILVER_SQL})
"""


def _units(x: str, scale: int) -> str:
    """An integer count of ``10**-scale`` units as an exact ``DECIMAL(38, scale)``."""
    return f"CAST(CAST({x} AS VARCHAR) || 'e-{scale}' AS DECIMAL(38,{scale}))"


def _round_div(num: str, den: str, factor: int) -> str:
    """HALF_UP rounding of ``num * factor / den`` in exact integer arithmetic."""
    return (f"(sign({num}) * sign({den}) * ((abs({num}) * {2 * factor} + abs({den})) "
            f"// (2 * abs({den}))))")


DAILY_FACT_SQL = f"""
WITH silver AS ({SILVER_SQL}),
dim_asset AS (SELECT asset_code, asset_key FROM ({DIM_ASSET_SQL})),
dim_fiat AS (SELECT fiat_code, fiat_key FROM ({DIM_FIAT_SQL})),
agg AS (
  SELECT trade_date, asset, fiat,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'BUY' THEN amount ELSE 0 END END) AS buy_volume,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'SELL' THEN amount ELSE 0 END END) AS sell_volume,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'BUY' THEN total_vnd ELSE 0 END END) AS buy_total_vnd,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'SELL' THEN total_vnd ELSE 0 END END) AS sell_total_vnd,
    sum(CASE WHEN order_status = 'COMPLETED' THEN net_volume END) AS daily_net_volume,
    sum(CASE WHEN order_status = 'COMPLETED' THEN commission END) AS total_commission,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CAST(CAST(commission AS DECIMAL(38,8)) * 100000000 AS HUGEINT) END) AS comm_units,
    count(CASE WHEN order_status = 'COMPLETED' THEN commission END) AS comm_n,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'BUY' THEN CAST(CAST(unit_price AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(amount AS DECIMAL(38,8)) * 100000000 AS HUGEINT) ELSE 0 END END) AS bw,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'SELL' THEN CAST(CAST(unit_price AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(amount AS DECIMAL(38,8)) * 100000000 AS HUGEINT) ELSE 0 END END) AS sw,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'BUY' THEN CAST(CAST(amount AS DECIMAL(38,8)) * 100000000 AS HUGEINT) ELSE 0 END END) AS ba,
    sum(CASE WHEN order_status = 'COMPLETED' THEN CASE WHEN trade_type = 'SELL' THEN CAST(CAST(amount AS DECIMAL(38,8)) * 100000000 AS HUGEINT) ELSE 0 END END) AS sa,
    count(*) FILTER (WHERE order_status = 'COMPLETED') AS completed_orders,
    count(*) AS total_orders,
    count(*) FILTER (WHERE order_status = 'CANCELLED') AS canceled_orders
  FROM silver GROUP BY trade_date, asset, fiat
  HAVING count(*) FILTER (WHERE order_status = 'COMPLETED') > 0),
priced AS (
  SELECT *,
    CASE WHEN ba IS NULL OR ba = 0 THEN NULL ELSE {_round_div('bw', 'ba', 10_000)} END AS bp_units,
    CASE WHEN sa IS NULL OR sa = 0 THEN NULL ELSE {_round_div('sw', 'sa', 10_000)} END AS sp_units
  FROM agg)
SELECT
  CAST(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) AS INTEGER) AS date_key,
  a.asset_key, f.fiat_key, trade_date, asset, fiat,
  CAST(buy_volume AS DECIMAL(28,8)) AS buy_volume, CAST(sell_volume AS DECIMAL(28,8)) AS sell_volume,
  CAST(buy_total_vnd AS DECIMAL(28,2)) AS buy_total_vnd, CAST(sell_total_vnd AS DECIMAL(28,2)) AS sell_total_vnd,
  CAST(daily_net_volume AS DECIMAL(29,8)) AS daily_net_volume,
  CAST(sell_total_vnd - buy_total_vnd AS DECIMAL(29,2)) AS daily_net_vnd,
  CAST(total_commission AS DECIMAL(28,8)) AS total_commission,
  CAST({_units(f"CASE WHEN comm_n = 0 THEN NULL ELSE {_round_div('comm_units', 'comm_n', 10_000)} END", 12)}
       AS DECIMAL(22,12)) AS avg_commission,
  {_units('bp_units', 6)} AS avg_unit_buy_price,
  {_units('sp_units', 6)} AS avg_unit_sell_price,
  {_units('sp_units - bp_units', 6)} AS price_spread,
  completed_orders, total_orders, canceled_orders,
  completed_orders / total_orders * 100 AS completed_rate,
  canceled_orders / total_orders * 100 AS cancel_rate,
  CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
  CAST(day(trade_date) AS INTEGER) AS day,
  TIMESTAMPTZ '{{as_of_utc}}+00' AS last_updated
FROM priced
LEFT JOIN dim_asset a ON lower(priced.asset) = a.asset_code
LEFT JOIN dim_fiat f ON lower(priced.fiat) = f.fiat_code
"""

NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('order_number', 1, (SELECT count(*) FROM trade_observations WHERE order_number IS NULL)),
  ('trade_type', 2, (SELECT count(*) FROM trade_observations WHERE trade_type IS NULL)),
  ('asset', 3, (SELECT count(*) FROM trade_observations WHERE asset IS NULL)),
  ('fiat', 4, (SELECT count(*) FROM trade_observations WHERE fiat IS NULL)),
  ('order_status', 5, (SELECT count(*) FROM trade_observations WHERE order_status IS NULL)),
  ('create_time', 6, (SELECT count(*) FROM trade_observations WHERE create_time IS NULL)),
  ('amount', 7, (SELECT count(*) FROM trade_observations WHERE amount IS NULL))
) AS t(column_name, position, null_count)
"""

DUPLICATE_BATCH_KEYS_SQL = """
SELECT batch_id, order_number, count(*) AS occurrences
FROM trade_observations GROUP BY batch_id, order_number HAVING count(*) > 1
"""

_RULES_SQL = """
  (order_number IS NULL) AS r1,
  (trade_type IS NOT NULL AND trade_type NOT IN ('BUY', 'SELL')) AS r2,
  coalesce(TRY_CAST(amount AS DECIMAL(38,8)) < 0, false) AS r3,
  coalesce(TRY_CAST(total_price AS DECIMAL(38,8)) < 0, false) AS r4,
  coalesce(TRY_CAST(unit_price AS DECIMAL(38,8)) < 0, false) AS r5,
  coalesce(TRY_CAST(commission AS DECIMAL(38,8)) < 0, false) AS r6,
  coalesce(length(asset) > 16, false) AS r7,
  coalesce(length(fiat) > 16, false) AS r8,
  coalesce(length(fiat_symbol) > 16, false) AS r9
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT order_number, adv_no, trade_type, asset, fiat, fiat_symbol, amount, total_price, unit_price,
  order_status, create_time, commission, counter_part_nick_name, advertisement_role, batch_id,
  list_filter([CASE WHEN r1 THEN 'order_number_null' END, CASE WHEN r2 THEN 'trade_type_invalid' END,
    CASE WHEN r3 THEN 'amount_negative' END, CASE WHEN r4 THEN 'total_price_negative' END,
    CASE WHEN r5 THEN 'unit_price_negative' END, CASE WHEN r6 THEN 'commission_negative' END,
    CASE WHEN r7 THEN 'asset_too_long' END, CASE WHEN r8 THEN 'fiat_too_long' END,
    CASE WHEN r9 THEN 'fiat_symbol_too_long' END], lambda x: x IS NOT NULL) AS violations
FROM (SELECT *, {_RULES_SQL} FROM trade_observations)
WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9
"""

CONSTRAINT_SUMMARY_SQL = f"""
WITH flagged AS (SELECT order_number, {_RULES_SQL} FROM trade_observations),
rules(rule, rule_order) AS (VALUES ('order_number_null', 1), ('trade_type_invalid', 2),
  ('amount_negative', 3), ('total_price_negative', 4), ('unit_price_negative', 5),
  ('commission_negative', 6), ('asset_too_long', 7), ('fiat_too_long', 8), ('fiat_symbol_too_long', 9)),
hits AS (
  SELECT 1 AS rule_order, order_number FROM flagged WHERE r1 UNION ALL
  SELECT 2, order_number FROM flagged WHERE r2 UNION ALL
  SELECT 3, order_number FROM flagged WHERE r3 UNION ALL
  SELECT 4, order_number FROM flagged WHERE r4 UNION ALL
  SELECT 5, order_number FROM flagged WHERE r5 UNION ALL
  SELECT 6, order_number FROM flagged WHERE r6 UNION ALL
  SELECT 7, order_number FROM flagged WHERE r7 UNION ALL
  SELECT 8, order_number FROM flagged WHERE r8 UNION ALL
  SELECT 9, order_number FROM flagged WHERE r9)
SELECT rule, rule_order, count(h.rule_order) AS violating_rows,
  count(DISTINCT h.order_number) AS violating_orders
FROM rules LEFT JOIN hits h USING (rule_order)
GROUP BY rule, rule_order
"""


def time_range_sql(start_ms: int | None, end_ms: int | None) -> str:
    """Observations with a non-NULL time within inclusive epoch-ms bounds."""
    cond = ["create_time IS NOT NULL"]
    if start_ms is not None:
        cond.append(f"create_time >= {int(start_ms)}")
    if end_ms is not None:
        cond.append(f"create_time <= {int(end_ms)}")
    return f"SELECT * FROM trade_observations WHERE {' AND '.join(cond)}"
