"""SQL statements (DuckDB dialect) that state what the jobs return.

Each constant computes one job's result directly from the raw tables,
registered as views named ``raw_prices``, ``raw_ratios``, ``target_weights``
and ``trials``.  They are written for clarity, not speed (one machine, no
partitioning), and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pitfolio.sources.raw import RATIO_COLUMNS

_DATE_RE = "[0-9]{1,2}[A-Za-z]{3}[0-9]{4}"
_RET_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _month_end(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_DATE_RE}') THEN CAST(last_day(try_strptime({col}, '%d%b%Y')) AS DATE) END"


def _ret(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_RET_RE}') THEN CAST({t} AS DOUBLE) END"


def _kept(c: str) -> str:
    return f"((SELECT {c} FROM ratio_nulls) <= 20000)"


_RATIO_VALUES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in RATIO_COLUMNS)
_NULL_COUNTS = ", ".join(f"count(*) - count({c}) AS {c}" for c in RATIO_COLUMNS)
_COMPLETE_COLS = ", ".join(f"CASE WHEN {_kept(c)} THEN {c} END AS {c}" for c in RATIO_COLUMNS)
_COMPLETE_COND = " AND ".join(f"({c} IS NOT NULL OR NOT {_kept(c)})" for c in RATIO_COLUMNS)

# Shared steps: parsed rows, clean prices (no cutoff and default cutoff),
# sectors, clean ratios and the decision calendar.
PANEL_CTES = f"""
price_rows AS (
  SELECT permno, date AS date_text, {_month_end('date')} AS date, ret AS ret_text, {_ret('ret')} AS ret,
         sic2, ticker, comnam, prc, shrout, vol, loaded_at
  FROM raw_prices),
clean_prices_all AS (
  SELECT permno, date, ret, ticker, comnam, prc, shrout, vol, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY loaded_at DESC, (ret IS NOT NULL) DESC,
      ret DESC NULLS LAST, ticker DESC NULLS LAST, comnam DESC NULLS LAST, prc DESC NULLS LAST,
      shrout DESC NULLS LAST, vol DESC NULLS LAST) AS rn
    FROM price_rows WHERE date IS NOT NULL) WHERE rn = 1),
clean_prices AS (SELECT * FROM clean_prices_all WHERE date <= DATE '2023-01-01'),
sectors AS (
  SELECT permno, (list(sic2 ORDER BY date, sic2) FILTER (WHERE sic2 IS NOT NULL))[1] AS sic2
  FROM price_rows WHERE date IS NOT NULL GROUP BY permno),
ratio_rows AS (
  SELECT permno, public_date, {_month_end('public_date')} AS date, {_RATIO_VALUES} FROM raw_ratios),
valid_ratio_rows AS (SELECT * FROM ratio_rows WHERE date IS NOT NULL),
ratio_nulls AS (SELECT count(*) AS n_rows, {_NULL_COUNTS} FROM valid_ratio_rows),
complete_rows AS (
  SELECT permno, public_date, date, {_COMPLETE_COLS} FROM valid_ratio_rows WHERE {_COMPLETE_COND}),
unique_ratio_rows AS (
  SELECT * FROM (SELECT DISTINCT * EXCLUDE (public_date) FROM complete_rows)
  QUALIFY count(*) OVER (PARTITION BY permno, date) = 1),
clean_ratios_all AS (SELECT u.*, s.sic2 FROM unique_ratio_rows u JOIN sectors s USING (permno)),
clean_ratios AS (SELECT * FROM clean_ratios_all WHERE date <= DATE '2023-01-01'),
calendar AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT date FROM clean_ratios)),
price_dates AS (SELECT DISTINCT date FROM clean_prices),
market AS (SELECT date, avg(ret) AS market_ret, count(*) AS assets FROM clean_prices GROUP BY date)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in (PANEL_CTES, *ctes) if c.strip())


def _schedule(n_prices: int, n_ratios: int, frequency: int) -> str:
    w = max(n_prices, n_ratios)
    return f"""
buys AS (SELECT date AS buy_date, idx FROM calendar WHERE idx >= {w} AND (idx - {w}) % {frequency} = 0),
periods AS (SELECT * FROM (SELECT buy_date, idx, lead(buy_date) OVER (ORDER BY buy_date) AS sell_date FROM buys)
            WHERE sell_date IS NOT NULL),
price_lb AS (
  SELECT b.buy_date, p.permno, p.date, p.ret, b.idx - c.idx AS lag
  FROM buys b JOIN calendar c ON c.idx BETWEEN b.idx - {n_prices} AND b.idx - 1
  JOIN clean_prices p ON p.date = c.date),
ratio_lb AS (
  SELECT b.buy_date, r.permno, r.date, r.sic2
  FROM buys b JOIN calendar c ON c.idx BETWEEN b.idx - {n_ratios} AND b.idx - 1
  JOIN clean_ratios r ON r.date = c.date),
price_ok AS (SELECT buy_date, permno, count(*) AS rows, count(ret) AS priced,
                    coalesce(product(1 + ret), 1.0) AS momentum
             FROM price_lb GROUP BY ALL HAVING count(*) = {n_prices}),
ratio_ok AS (SELECT buy_date, permno, max_by(sic2, date) AS sic2, max(date) AS ratio_date
             FROM ratio_lb GROUP BY ALL HAVING count(*) = {n_ratios}),
elig AS (SELECT p.*, r.sic2, r.ratio_date FROM price_ok p JOIN ratio_ok r USING (buy_date, permno))
"""


def _holding(weights_cte: str) -> str:
    return f"""
hold AS (SELECT pr.buy_date, d.date FROM periods pr JOIN price_dates d ON d.date > pr.buy_date AND d.date <= pr.sell_date),
port AS (
  SELECT h.date, coalesce(sum(w.weight * coalesce(p.ret, 0)), 0) AS ret
  FROM hold h LEFT JOIN {weights_cte} w ON w.buy_date = h.buy_date
  LEFT JOIN clean_prices p ON p.permno = w.permno AND p.date = h.date
  GROUP BY h.date),
curve AS (
  SELECT date, ret, product(1 + ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth FROM port)
"""


_CURVE_SELECT = """
SELECT date, ret, wealth,
       (wealth - max(wealth) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING))
       / max(wealth) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS drawdown
FROM curve"""

_EQUAL_WEIGHTS = "ew AS (SELECT buy_date, permno, 1.0 / count(*) OVER (PARTITION BY buy_date) AS weight FROM elig)"

MONTH_END_DATES_SQL = _with() + "\nSELECT permno, date_text, date FROM price_rows"
PARSE_RETURNS_SQL = _with() + "\nSELECT permno, ret_text, ret FROM price_rows"
CLEAN_PRICES_SQL = _with() + "\nSELECT * FROM clean_prices"
TIME_CUTOFF_SQL = _with() + "\nSELECT permno, date, ret FROM clean_prices_all WHERE date <= DATE '2017-01-01'"
FIRST_SECTOR_SQL = _with() + "\nSELECT permno, sic2 FROM sectors"
CLEAN_RATIOS_SQL = _with() + "\nSELECT * FROM clean_ratios"
COMPLETE_RATIO_ROWS_SQL = _with() + "\nSELECT permno, date FROM complete_rows"
ATTACH_SECTOR_SQL = _with() + "\nSELECT permno, date, sic2 FROM clean_ratios_all"
SPARSE_COLUMN_PROFILE_SQL = _with() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {c} AS nulls, n_rows AS rows, {c} <= 20000 AS kept FROM ratio_nulls" for c in RATIO_COLUMNS
)
DUPLICATE_KEY_REPORT_SQL = _with() + f"""
SELECT * RENAME (mdate AS date) FROM (
SELECT permno, {_month_end('date')} AS mdate, count(*) AS rows,
       count(DISTINCT (permno, date, ret, sic2, year, month, ticker, comnam, prc, shrout, vol, loaded_at)) AS distinct_rows,
       count(DISTINCT loaded_at) AS versions,
       count(DISTINCT ret) + max(CASE WHEN ret IS NULL THEN 1 ELSE 0 END) AS distinct_returns,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_prices WHERE {_month_end('date')} IS NOT NULL
GROUP BY permno, mdate HAVING count(*) >= 2)"""
LATE_ROW_REPORT_SQL = _with() + """
, lags AS (SELECT permno, date, loaded_at,
                 CAST(floor(epoch(loaded_at - CAST(date AS TIMESTAMP)) / 86400) AS INTEGER) AS lag_days
          FROM price_rows WHERE date IS NOT NULL)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lag_days > 31) AS late_rows, max(lag_days) AS max_lag_days,
       (SELECT count(*) FROM (SELECT permno FROM lags l2 WHERE l2.date = lags.date GROUP BY permno
                              HAVING count(DISTINCT loaded_at) >= 2)) AS restated_keys
FROM lags GROUP BY date"""
TRADING_CALENDAR_SQL = _with() + "\nSELECT date, idx FROM calendar"
REBALANCE_DATES_SQL = _with(_schedule(9, 1, 7)) + "\nSELECT buy_date, idx FROM buys"
HOLDING_PERIODS_SQL = _with(_schedule(9, 1, 7)) + "\nSELECT buy_date, sell_date FROM periods"
LOOKBACK_JOIN_SQL = _with(_schedule(3, 1, 1)) + "\nSELECT buy_date, permno, date, ret FROM price_lb"
COMPLETE_HISTORY_SQL = _with(_schedule(3, 1, 1)) + "\nSELECT buy_date, permno, rows FROM price_ok"
MATCH_UNIVERSE_SQL = _with(_schedule(3, 1, 1)) + "\nSELECT buy_date, permno FROM elig"
POINT_IN_TIME_SNAPSHOT_SQL = _with(_schedule(3, 1, 1)) + """
SELECT l.buy_date, l.permno, l.date, l.ret, e.ratio_date, e.sic2
FROM price_lb l JOIN elig e USING (buy_date, permno)"""
MOMENTUM_SQL = _with(_schedule(3, 1, 1)) + "\nSELECT buy_date, permno, momentum, rows AS months, priced FROM elig"
TOP_N_PER_CLUSTER_SQL = _with(_schedule(3, 1, 1)) + """
SELECT buy_date, sic2, permno, momentum, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY buy_date, sic2 ORDER BY round(momentum, 10) DESC, permno) AS rank
  FROM elig WHERE sic2 IS NOT NULL) WHERE rank <= 2"""
EQUAL_WEIGHT_UNIVERSE_SQL = _with(_schedule(1, 1, 1), _EQUAL_WEIGHTS) + "\nSELECT buy_date, permno, weight FROM ew"
EQUAL_WEIGHT_BACKTEST_SQL = _with(_schedule(1, 1, 1), _EQUAL_WEIGHTS, _holding("ew")) + _CURVE_SELECT
MARKET_RETURNS_SQL = _with() + "\nSELECT date, market_ret, assets FROM market"

_SERIES = _with(_schedule(1, 1, 1), _EQUAL_WEIGHTS, _holding("ew")) + """,
series AS (SELECT 'strategy' AS series, date, ret FROM curve
           UNION ALL SELECT 'market', date, market_ret FROM market),
wealth AS (SELECT series, date, CASE WHEN ret IS NOT NULL THEN
             product(1 + ret) OVER (PARTITION BY series ORDER BY date ROWS UNBOUNDED PRECEDING) END AS wealth
           FROM series)"""
CUMULATIVE_RETURNS_SQL = _SERIES + "\nSELECT series, date, wealth FROM wealth"
DRAWDOWN_CURVES_SQL = _SERIES + """
SELECT series, date, wealth, peak, (wealth - peak) / peak AS drawdown FROM (
  SELECT *, max(wealth) OVER (PARTITION BY series ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
  FROM wealth WHERE wealth IS NOT NULL)"""
ROLLING_SHARPE_SQL = _SERIES + """
SELECT series, date, CASE WHEN n = 12 AND nn = 12 AND sd > 0 THEN sqrt(12) * mu / sd END AS sharpe FROM (
  SELECT series, date,
         count(*) OVER w AS n, count(ret) OVER w AS nn, avg(ret) OVER w AS mu, stddev_samp(ret) OVER w AS sd
  FROM series WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))"""
_MOMENTS = """
moments AS (
  SELECT series, count(ret) AS m, avg(ret) AS mu, stddev_samp(ret) AS sd,
         avg(power(ret - mu0, 2)) AS m2, avg(power(ret - mu0, 3)) AS m3, avg(power(ret - mu0, 4)) AS m4
  FROM (SELECT *, avg(ret) OVER (PARTITION BY series) AS mu0 FROM series WHERE ret IS NOT NULL) GROUP BY series)"""
RETURN_METRICS_SQL = _SERIES + "," + _MOMENTS + """
SELECT series, m AS months, round_even(mu, 3) AS mean, round_even(sd, 3) AS std,
       round_even(CASE WHEN sd > 0 THEN sqrt(12) * mu / sd END, 3) AS sharpe,
       round_even(CASE WHEN m < 3 THEN NULL WHEN m2 = 0 THEN 0 ELSE m3 / power(m2, 1.5) * sqrt(m * (m - 1)) / (m - 2) END, 3) AS skew,
       round_even(CASE WHEN m < 4 THEN NULL WHEN m2 = 0 THEN 0
                  ELSE ((m + 1) * (m4 / (m2 * m2) - 3) + 6) * (m - 1) / ((m - 2) * (m - 3)) END, 3) AS kurtosis
FROM moments"""
MARKET_BETA_SQL = _SERIES + """
SELECT 'strategy' AS series, count(*) AS dates,
       round_even(CASE WHEN count(*) >= 2 AND (SELECT var_samp(market_ret) FROM market) <> 0
                  THEN covar_samp(c.ret, m.market_ret) / (SELECT var_samp(market_ret) FROM market) END, 3) AS beta
FROM curve c JOIN market m USING (date) WHERE c.ret IS NOT NULL AND m.market_ret IS NOT NULL"""
BENCHMARK_RECONCILIATION_SQL = _SERIES + """
SELECT date, c.ret AS strategy_ret, m.market_ret, c.ret - m.market_ret AS diff, c.wealth AS strategy_wealth,
       product(1 + m.market_ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS market_wealth,
       c.wealth - product(1 + m.market_ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth_gap
FROM curve c LEFT JOIN market m USING (date)"""
ASSET_GAPS_SQL = _with() + """
SELECT permno, min(date) AS first_date, max(date) AS last_date, count(*) AS months,
       (year(max(date)) * 12 + month(max(date))) - (year(min(date)) * 12 + month(min(date))) + 1 - count(*) AS missing,
       count(*) - count(ret) AS null_returns
FROM clean_prices GROUP BY permno"""
PANEL_COVERAGE_SQL = _with() + """
SELECT coalesce(p.date, r.date) AS date, count(p.permno) AS priced, count(p.ret) AS with_return,
       count(r.permno) AS with_ratios, count(CASE WHEN p.permno IS NOT NULL AND r.permno IS NOT NULL THEN 1 END) AS both
FROM clean_prices p FULL OUTER JOIN clean_ratios r ON p.permno = r.permno AND p.date = r.date
GROUP BY 1"""
ASSET_RETURN_STATS_SQL = _with() + """
SELECT permno, count(*) AS months, count(ret) AS priced, avg(ret) AS mean, stddev_samp(ret) AS std,
       min(ret) AS min_ret, max(ret) AS max_ret,
       CASE WHEN stddev_samp(ret) > 0 THEN sqrt(12) * avg(ret) / stddev_samp(ret) END AS sharpe,
       min(date) AS first_date, max(date) AS last_date
FROM clean_prices GROUP BY permno"""
ASSET_DRAWDOWNS_SQL = _with() + """
, w AS (SELECT permno, date, product(1 + ret) OVER (PARTITION BY permno ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth
        FROM clean_prices WHERE ret IS NOT NULL),
d AS (SELECT *, (wealth - max(wealth) OVER (PARTITION BY permno ORDER BY date ROWS UNBOUNDED PRECEDING))
               / max(wealth) OVER (PARTITION BY permno ORDER BY date ROWS UNBOUNDED PRECEDING) AS dd FROM w)
SELECT permno, count(*) AS months, min(dd) AS max_drawdown, arg_min(date, (dd, date)) AS trough_date,
       arg_max(wealth, date) AS final_wealth
FROM d GROUP BY permno"""
SECTOR_RETURNS_SQL = _with() + """
SELECT s.sic2, p.date, count(*) AS assets, count(p.ret) AS priced, avg(p.ret) AS ret
FROM clean_prices p JOIN sectors s USING (permno) WHERE s.sic2 IS NOT NULL GROUP BY ALL"""
SECTOR_YEAR_ROLLUP_SQL = _with() + """
SELECT CASE grouping(s.sic2, year(p.date)) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
       s.sic2, CAST(year(p.date) AS INTEGER) AS year, count(*) AS rows, count(p.ret) AS priced,
       count(DISTINCT p.permno) AS assets, avg(p.ret) AS mean_ret, stddev_samp(p.ret) AS std_ret
FROM clean_prices p JOIN sectors s USING (permno) WHERE s.sic2 IS NOT NULL
GROUP BY ROLLUP (s.sic2, year(p.date))"""
HOLDINGS_COUNT_SQL = """
WITH w AS (SELECT strategy, buy_date, permno, sum(weight) AS weight
           FROM (SELECT DISTINCT * FROM target_weights WHERE weight IS NOT NULL) GROUP BY ALL)
SELECT d.strategy, d.buy_date, count(w.permno) AS positions, count(*) FILTER (WHERE w.weight > 0) AS long,
       count(*) FILTER (WHERE w.weight < 0) AS short
FROM (SELECT DISTINCT strategy, buy_date FROM target_weights) d
LEFT JOIN w USING (strategy, buy_date) GROUP BY ALL"""
_USER = """
uw AS (SELECT strategy, buy_date, permno, sum(weight) AS weight
       FROM (SELECT DISTINCT * FROM target_weights WHERE weight IS NOT NULL) GROUP BY ALL),
up AS (SELECT * FROM (SELECT strategy, buy_date, lead(buy_date) OVER (PARTITION BY strategy ORDER BY buy_date) AS sell_date
                      FROM (SELECT DISTINCT strategy, buy_date FROM target_weights)) WHERE sell_date IS NOT NULL),
uh AS (SELECT up.strategy, up.buy_date, d.date FROM up JOIN price_dates d ON d.date > up.buy_date AND d.date <= up.sell_date),
hr AS (SELECT uh.strategy, uh.buy_date, uw.permno, uh.date, uw.weight, p.ret
       FROM uh JOIN uw USING (strategy, buy_date) LEFT JOIN clean_prices p ON p.permno = uw.permno AND p.date = uh.date),
ur AS (SELECT uh.strategy, uh.date, coalesce(sum(hr.weight * coalesce(hr.ret, 0)), 0) AS ret
       FROM (SELECT DISTINCT strategy, date FROM uh) uh LEFT JOIN hr USING (strategy, date) GROUP BY ALL)"""
HOLDING_RETURNS_SQL = _with(_USER) + "\nSELECT strategy, buy_date, permno, date, weight, ret FROM hr"
PORTFOLIO_RETURNS_SQL = _with(_USER) + "\nSELECT strategy, date, ret FROM ur"
PORTFOLIO_TURNOVER_SQL = _with(_USER) + """
, d AS (SELECT strategy, buy_date, lag(buy_date) OVER (PARTITION BY strategy ORDER BY buy_date) AS prev
        FROM (SELECT DISTINCT strategy, buy_date FROM target_weights)),
pairs AS (
  SELECT d.strategy, d.buy_date, n.permno AS pn, n.weight AS wn, o.permno AS po, o.weight AS wo
  FROM d LEFT JOIN uw n ON n.strategy = d.strategy AND n.buy_date = d.buy_date
  FULL OUTER JOIN uw o ON o.strategy = d.strategy AND o.buy_date = d.prev AND o.permno = n.permno)
SELECT d.strategy, d.buy_date,
  coalesce((SELECT sum(abs(coalesce(n.weight, 0) - coalesce(o.weight, 0))) / 2
            FROM (SELECT permno, weight FROM uw WHERE uw.strategy = d.strategy AND uw.buy_date = d.buy_date) n
            FULL OUTER JOIN (SELECT permno, weight FROM uw WHERE uw.strategy = d.strategy AND uw.buy_date = d.prev) o
            USING (permno)), 0) AS turnover,
  (SELECT count(*) FROM uw n WHERE n.strategy = d.strategy AND n.buy_date = d.buy_date
     AND NOT EXISTS (SELECT 1 FROM uw o WHERE o.strategy = d.strategy AND o.buy_date = d.prev AND o.permno = n.permno)) AS added,
  (SELECT count(*) FROM uw o WHERE o.strategy = d.strategy AND o.buy_date = d.prev
     AND NOT EXISTS (SELECT 1 FROM uw n WHERE n.strategy = d.strategy AND n.buy_date = d.buy_date AND n.permno = o.permno)) AS dropped
FROM d"""
ASOF_RATIO_JOIN_SQL = _with() + """
SELECT p.permno, p.date, p.ret, r.date AS ratio_date,
       CAST((year(p.date) * 12 + month(p.date)) - (year(r.date) * 12 + month(r.date)) AS INTEGER) AS months_stale,
       r.sic2
FROM clean_prices p ASOF LEFT JOIN clean_ratios r ON p.permno = r.permno AND p.date > r.date"""
YEARLY_RETURNS_SQL = _SERIES + "," + _USER + """
, allseries AS (SELECT series, date, ret FROM series UNION ALL SELECT strategy, date, ret FROM ur)
SELECT series, CAST(year(date) AS INTEGER) AS year, coalesce(product(1 + ret), 1) - 1 AS ret, count(ret) AS months
FROM allseries GROUP BY series, year(date)
UNION ALL
SELECT series, NULL, coalesce(product(1 + ret), 1) - 1, count(ret) FROM allseries GROUP BY series"""


WEIGHT_VALIDATION_SQL = _with() + """
, raw AS (SELECT strategy, buy_date, count(*) AS rows, count(*) FILTER (WHERE weight IS NULL) AS null_weights
          FROM target_weights GROUP BY ALL),
dist AS (SELECT strategy, buy_date, count(*) AS distinct_rows, coalesce(sum(weight), 0) AS weight_sum,
                count(*) FILTER (WHERE weight < 0) AS negative
         FROM (SELECT DISTINCT * FROM target_weights) GROUP BY ALL),
ids AS (SELECT DISTINCT strategy, buy_date, permno FROM target_weights),
known AS (SELECT DISTINCT permno FROM clean_prices),
flags AS (SELECT i.strategy, i.buy_date, count(*) FILTER (WHERE k.permno IS NULL) AS unknown_ids,
                 count(*) FILTER (WHERE p.permno IS NULL) AS unpriced_next
          FROM ids i LEFT JOIN known k ON k.permno = i.permno
          LEFT JOIN clean_prices p ON p.permno = i.permno AND p.date = CAST(last_day(i.buy_date + INTERVAL 1 MONTH) AS DATE)
          GROUP BY ALL)
SELECT strategy, buy_date, rows, rows - distinct_rows AS repeated_rows, null_weights, weight_sum, negative,
       unknown_ids, unpriced_next,
       (null_weights = 0 AND rows - distinct_rows = 0 AND unknown_ids = 0 AND round(weight_sum, 9) BETWEEN 0.999999 AND 1.000001) AS valid
FROM raw JOIN dist USING (strategy, buy_date) JOIN flags USING (strategy, buy_date)"""
_DECILES = """
deciles AS (
  SELECT e.buy_date, CAST(ntile(10) OVER (PARTITION BY e.buy_date ORDER BY round(e.momentum, 10), e.permno) AS INTEGER) AS decile,
         e.momentum, p.ret AS next_ret
  FROM elig e JOIN periods pr USING (buy_date)
  LEFT JOIN clean_prices p ON p.permno = e.permno AND p.date = pr.sell_date),
dec AS (SELECT buy_date, decile, count(*) AS assets, avg(momentum) AS mean_momentum, avg(next_ret) AS mean_ret
        FROM deciles GROUP BY ALL)"""
MOMENTUM_DECILES_SQL = _with(_schedule(3, 1, 1), _DECILES) + "\nSELECT * FROM dec"
LONG_SHORT_SPREAD_SQL = _with(_schedule(3, 1, 1), _DECILES) + """
, s AS (SELECT h.buy_date, h.mean_ret - l.mean_ret AS spread FROM dec h JOIN dec l USING (buy_date)
        WHERE h.decile = 10 AND l.decile = 1 AND h.mean_ret IS NOT NULL AND l.mean_ret IS NOT NULL)
SELECT buy_date, spread, product(1 + spread) OVER (ORDER BY buy_date ROWS UNBOUNDED PRECEDING) AS wealth FROM s"""
_LONG = "long AS (UNPIVOT (SELECT permno, date, " + ", ".join(RATIO_COLUMNS) + " FROM clean_ratios) ON " + ", ".join(RATIO_COLUMNS) + " INTO NAME feature VALUE value)"
RATIO_ZSCORES_SQL = _with(_LONG) + """
SELECT permno, date, feature, value,
       CASE WHEN count(value) OVER w >= 2 AND stddev_samp(value) OVER w <> 0
            THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS z
FROM long WINDOW w AS (PARTITION BY date, feature)"""
RATIO_RETURN_CORRELATION_SQL = _with(_LONG) + """
, pairs AS (SELECT l.date, l.feature, l.value, p.ret AS next_ret FROM long l
            JOIN clean_prices p ON p.permno = l.permno AND p.date = CAST(last_day(l.date + INTERVAL 1 MONTH) AS DATE)
            WHERE p.ret IS NOT NULL),
agg AS (SELECT date, feature, count(*) AS pairs, corr(value, next_ret) AS c, var_samp(value) AS vx, var_samp(next_ret) AS vy
        FROM pairs GROUP BY ALL)
SELECT k.date, k.feature, coalesce(a.pairs, 0) AS pairs,
       CASE WHEN a.pairs >= 3 AND a.vx > 0 AND a.vy > 0 THEN a.c END AS ic
FROM (SELECT DISTINCT date, feature FROM long) k LEFT JOIN agg a USING (date, feature)"""
ROLLING_ASSET_BETA_SQL = _with() + """
, rows AS (SELECT p.permno, p.date, p.ret, m.market_ret, year(p.date) * 12 + month(p.date) AS mnum,
                  (p.ret IS NOT NULL AND m.market_ret IS NOT NULL) AS has_both
           FROM clean_prices p LEFT JOIN market m USING (date)),
w AS (SELECT permno, date,
             count(*) FILTER (WHERE has_both) OVER win AS pairs,
             covar_samp(CASE WHEN has_both THEN ret END, CASE WHEN has_both THEN market_ret END) OVER win AS cov,
             var_samp(CASE WHEN has_both THEN market_ret END) OVER win AS var
      FROM rows WINDOW win AS (PARTITION BY permno ORDER BY mnum RANGE BETWEEN 35 PRECEDING AND CURRENT ROW))
SELECT permno, date, pairs, CASE WHEN pairs >= 24 AND var <> 0 THEN cov / var END AS beta FROM w"""
_PAIRS = """
sel AS (SELECT buy_date, permno, sic2, momentum FROM (
          SELECT *, row_number() OVER (PARTITION BY buy_date, sic2 ORDER BY round(momentum, 10) DESC, permno) AS rk
          FROM elig WHERE sic2 IS NOT NULL) WHERE rk <= 2),
r AS (SELECT l.buy_date, l.permno, l.date, l.ret FROM price_lb l JOIN sel USING (buy_date, permno) WHERE l.ret IS NOT NULL),
pairs AS (SELECT a.buy_date, a.permno AS permno_a, b.permno AS permno_b FROM sel a JOIN sel b
          ON a.buy_date = b.buy_date AND a.permno <= b.permno),
st AS (SELECT x.buy_date, x.permno AS permno_a, y.permno AS permno_b, count(*) AS shared, covar_samp(x.ret, y.ret) AS cov
       FROM r x JOIN r y ON x.buy_date = y.buy_date AND x.date = y.date AND x.permno <= y.permno GROUP BY ALL),
cov AS (SELECT p.buy_date, p.permno_a, p.permno_b, coalesce(st.shared, 0) AS shared,
               CASE WHEN st.shared >= 2 THEN st.cov END AS cov
        FROM pairs p LEFT JOIN st USING (buy_date, permno_a, permno_b))"""
RETURN_COVARIANCE_SQL = _with(_schedule(3, 1, 1), _PAIRS) + "\nSELECT * FROM cov"
PORTFOLIO_SHARPE_SQL = _with(_schedule(3, 1, 1), _PAIRS) + """
, tot AS (SELECT buy_date, sum(CASE WHEN permno_a = permno_b THEN cov ELSE 2 * cov END) AS q,
                 bool_or(cov IS NULL) AS any_null FROM cov GROUP BY buy_date),
mn AS (SELECT s.buy_date, count(*) AS assets, avg(a.mean_ret) AS mean FROM sel s
       JOIN (SELECT buy_date, permno, avg(ret) AS mean_ret FROM price_lb GROUP BY ALL) a USING (buy_date, permno)
       GROUP BY s.buy_date)
SELECT mn.buy_date, assets, mean,
       CASE WHEN NOT any_null AND q > 0 THEN sqrt(q) / assets END AS vol,
       CASE WHEN NOT any_null AND q > 0 THEN mean / (sqrt(q) / assets) END AS sharpe
FROM mn JOIN tot USING (buy_date)"""

# Jobs stated by the SQL above, by job name.
SQL_BY_JOB = {
    "month_end_dates": MONTH_END_DATES_SQL,
    "parse_returns": PARSE_RETURNS_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "time_cutoff": TIME_CUTOFF_SQL,
    "first_sector": FIRST_SECTOR_SQL,
    "clean_ratios": CLEAN_RATIOS_SQL,
    "complete_ratio_rows": COMPLETE_RATIO_ROWS_SQL,
    "attach_sector": ATTACH_SECTOR_SQL,
    "sparse_column_profile": SPARSE_COLUMN_PROFILE_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "rebalance_dates": REBALANCE_DATES_SQL,
    "holding_periods": HOLDING_PERIODS_SQL,
    "lookback_join": LOOKBACK_JOIN_SQL,
    "complete_history": COMPLETE_HISTORY_SQL,
    "match_universe": MATCH_UNIVERSE_SQL,
    "point_in_time_snapshot": POINT_IN_TIME_SNAPSHOT_SQL,
    "momentum": MOMENTUM_SQL,
    "top_n_per_cluster": TOP_N_PER_CLUSTER_SQL,
    "equal_weight_universe": EQUAL_WEIGHT_UNIVERSE_SQL,
    "equal_weight_backtest": EQUAL_WEIGHT_BACKTEST_SQL,
    "market_returns": MARKET_RETURNS_SQL,
    "cumulative_returns": CUMULATIVE_RETURNS_SQL,
    "drawdown_curves": DRAWDOWN_CURVES_SQL,
    "rolling_sharpe": ROLLING_SHARPE_SQL,
    "return_metrics": RETURN_METRICS_SQL,
    "market_beta": MARKET_BETA_SQL,
    "benchmark_reconciliation": BENCHMARK_RECONCILIATION_SQL,
    "asset_gaps": ASSET_GAPS_SQL,
    "panel_coverage": PANEL_COVERAGE_SQL,
    "asset_return_stats": ASSET_RETURN_STATS_SQL,
    "asset_drawdowns": ASSET_DRAWDOWNS_SQL,
    "sector_returns": SECTOR_RETURNS_SQL,
    "sector_year_rollup": SECTOR_YEAR_ROLLUP_SQL,
    "holdings_count": HOLDINGS_COUNT_SQL,
    "holding_returns": HOLDING_RETURNS_SQL,
    "portfolio_returns": PORTFOLIO_RETURNS_SQL,
    "portfolio_turnover": PORTFOLIO_TURNOVER_SQL,
    "asof_ratio_join": ASOF_RATIO_JOIN_SQL,
    "yearly_returns": YEARLY_RETURNS_SQL,
    "weight_validation": WEIGHT_VALIDATION_SQL,
    "momentum_deciles": MOMENTUM_DECILES_SQL,
    "long_short_spread": LONG_SHORT_SPREAD_SQL,
    "ratio_zscores": RATIO_ZSCORES_SQL,
    "ratio_return_correlation": RATIO_RETURN_CORRELATION_SQL,
    "rolling_asset_beta": ROLLING_ASSET_BETA_SQL,
    "return_covariance": RETURN_COVARIANCE_SQL,
    "portfolio_sharpe": PORTFOLIO_SHARPE_SQL,
}
