"""Plain SQL statements of what the jobs return, for checking them.

Each constant is a DuckDB query over views named after the tables
(``visits``, ``outlets``, ``key_account_times``, ``sub_channel_times``,
``key_account_aliases``, ``planned_overrides``).  They are written step by
step, the way the original analysis scripts proceed: the planned-time lookup
splits visits into a chain branch and a fallback branch and unions them, the
outlet report builds separate totals, volume, attribute, count and plan
tables and joins them.  The Spark jobs fold those steps into one aggregation,
so agreement of the two checks that rewrite.

Durations are added as whole microseconds and divided once, and report
columns as decimals, in both engines, so results agree to the last bit.
"""

from __future__ import annotations

from . import schemas

TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
NUMBER_PATTERN = r"-?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{TIMESTAMP_LAYOUT}') "
        f"THEN TRY_CAST(substr({col}, 1, 26) AS TIMESTAMP) END"
    )


ACCOUNT_ID = "TRY_CAST(NULLIF(regexp_extract({c}, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT)"
VOLUME_NUMBER = (
    "TRY_CAST(replace(NULLIF(regexp_extract({c}, '" + NUMBER_PATTERN + "', 0), ''), ',', '') AS DOUBLE)"
)
CLEAN_LOCATION = (
    "CASE WHEN instr({c}, '  FL') > 0 THEN substr({c}, 1, instr({c}, '  FL') - 1) "
    "|| substr({c}, instr({c}, '  FL') + 4) ELSE {c} END"
)
VISIT_CLASS = (
    "CASE WHEN right({c}, 1) IN ('0','1','2','3','4','5','6','7','8','9') THEN 'ZR' "
    "WHEN right({c}, 1) IN ('M', 'm') THEN 'M' WHEN right({c}, 1) IN ('X', 'x') THEN 'X' "
    "ELSE right({c}, 1) END"
)
EXCLUDED = "({c} IS NULL OR right({c}, 1) IN ('b','G','j','k','l','L'))"


def micros(col: str) -> str:
    return f"CAST(round({col} * 60000000) AS BIGINT)"


def minutes_sum(col: str) -> str:
    return f"(CAST(sum({micros(col)}) AS DOUBLE) / 60000000)"


def strict_minutes_sum(col: str) -> str:
    return f"CASE WHEN count(*) = count({col}) THEN {minutes_sum(col)} END"


def decimal_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,12))) AS DOUBLE)"


def strict_decimal_sum(col: str) -> str:
    return f"CASE WHEN count(*) = count({col}) THEN {decimal_sum(col)} END"


# Visits after the report predicates, typed.
TIMED = f"""
timed AS (
  SELECT visit_code, visit_type, account, {ACCOUNT_ID.format(c='account')} AS customer,
         account_name, planned_start, planned_end,
         {_ts('execution_start')} AS execution_start,
         {_ts('execution_end')} AS execution_end,
         status, source, loaded_at
  FROM visits
  WHERE status = 'FINAL' AND source = 'INT'
    AND planned_start >= TIMESTAMP '2019-06-01 00:00:00'
    AND planned_end <= TIMESTAMP '2019-11-01 00:00:00'
)"""

SELECTED = f"""{TIMED},
selected AS (
  SELECT visit_code, visit_type, account, customer, account_name, planned_start, planned_end,
         execution_start, execution_end,
         CAST(date_diff('microsecond', execution_start, execution_end) AS DOUBLE) / 60000000 AS minutes,
         CAST(execution_start AS DATE) AS visit_date, status, source, loaded_at
  FROM timed WHERE visit_type IN ('ZR', 'MERCH')
)"""

ENRICHED = f"""{SELECTED},
enriched AS (
  SELECT s.*, o.name, o.volume, o.location, o.key_account, o.channel, o.sub_channel
  FROM selected s LEFT JOIN outlets o ON s.customer IS NOT DISTINCT FROM o.customer
)"""

# Chain branch and fallback branch, then their union.
RESOLVED = f"""{ENRICHED},
repaired AS (
  SELECT e.*, CASE WHEN a.hit = 1 THEN a.full_name ELSE e.key_account END AS repaired_key_account
  FROM enriched e
  LEFT JOIN (SELECT raw_name, full_name, 1 AS hit FROM key_account_aliases) a
    ON e.key_account IS NOT DISTINCT FROM a.raw_name
),
chain_looked_up AS (
  SELECT r.*, k.minutes AS chain_minutes
  FROM repaired r LEFT JOIN key_account_times k
    ON r.repaired_key_account IS NOT DISTINCT FROM k.key_account
),
chain_branch AS (
  SELECT * EXCLUDE (chain_minutes), chain_minutes AS standard_minutes, 'key_account' AS standard_source
  FROM chain_looked_up WHERE chain_minutes IS NOT NULL
),
fallback_branch AS (
  SELECT c.* EXCLUDE (chain_minutes), coalesce(t.minutes, 20e0) AS standard_minutes,
         CASE WHEN t.minutes IS NULL THEN 'default' ELSE 'sub_channel' END AS standard_source
  FROM chain_looked_up c LEFT JOIN sub_channel_times t ON c.sub_channel IS NOT DISTINCT FROM t.sub_channel
  WHERE c.chain_minutes IS NULL
),
resolved AS (SELECT * FROM chain_branch UNION ALL SELECT * FROM fallback_branch)"""

PLANNED = f"""{RESOLVED},
planned AS (
  SELECT r.*, CAST(trunc(coalesce(p.minutes, r.standard_minutes)) AS INTEGER) AS planned_minutes,
         CASE WHEN p.minutes IS NOT NULL THEN 'override' ELSE r.standard_source END AS planned_source
  FROM resolved r LEFT JOIN planned_overrides p ON r.customer = p.customer
  WHERE r.customer IS NOT NULL
)"""


def _outlet_report_body(src: str, keys: str = "") -> str:
    """The outlet report from a table of planned visits, keyed by ``keys``
    (extra grouping columns, each followed by a comma) and customer."""
    k = keys
    on = " AND ".join(
        [f"h.{c.strip()} IS NOT DISTINCT FROM x.{c.strip()}" for c in k.split(",") if c.strip()]
        + ["h.customer IS NOT DISTINCT FROM x.customer"]
    )
    return f"""WITH
trimmed AS (SELECT * FROM {src} WHERE minutes <= 600),
totals AS (
  SELECT {k} customer, sum(planned_minutes) AS planned_minutes,
         {minutes_sum('minutes')} AS actual_minutes
  FROM trimmed WHERE minutes > 0 GROUP BY ALL
),
volumes AS (
  SELECT {k} customer, avg({VOLUME_NUMBER.format(c='volume')}) AS volume
  FROM trimmed WHERE minutes < 360 AND minutes > 0 GROUP BY ALL
),
hours AS (
  SELECT t.*, v.volume FROM totals t JOIN volumes v
    ON {on.replace('h.', 't.').replace('x.', 'v.')}
),
info AS (SELECT DISTINCT {k} customer, name, key_account, location FROM {src}),
tally AS (SELECT {k} customer, count(*) AS visit_count FROM trimmed GROUP BY ALL),
plans AS (SELECT DISTINCT {k} customer, planned_minutes FROM trimmed)
SELECT {', '.join('h.' + c.strip() for c in k.split(',') if c.strip()) + (', ' if k else '')}
       h.customer, CAST(h.planned_minutes AS BIGINT) AS planned_minutes, h.actual_minutes, h.volume,
       i.name, i.key_account, {CLEAN_LOCATION.format(c='i.location')} AS location,
       CAST(h.planned_minutes AS DOUBLE) / 60 AS planned_hours,
       h.actual_minutes / 60 AS actual_hours,
       CAST(h.planned_minutes AS DOUBLE) / 60 - h.actual_minutes / 60 AS hours_difference,
       c.visit_count,
       h.actual_minutes / c.visit_count AS actual_visit_minutes,
       h.volume / NULLIF(CAST(h.planned_minutes AS DOUBLE) / 60, 0) AS planned_volume_per_hour,
       h.volume / NULLIF(h.actual_minutes / 60, 0) AS actual_volume_per_hour,
       p.planned_minutes AS planned_visit_minutes
FROM hours h
LEFT JOIN info i ON {on.replace('x.', 'i.')}
LEFT JOIN tally c ON {on.replace('x.', 'c.')}
LEFT JOIN plans p ON {on.replace('x.', 'p.')}"""


OUTLET_REPORT_SQL = f"WITH {PLANNED}, report AS ({_outlet_report_body('planned')}) SELECT * FROM report"


def _report_rollup(by: str) -> str:
    return (
        f"WITH {PLANNED}, report AS ({_outlet_report_body('planned')}) "
        f"SELECT {by}, {strict_decimal_sum('planned_hours')} AS planned_hours, "
        f"{strict_decimal_sum('actual_hours')} AS actual_hours, "
        f"{strict_decimal_sum('volume')} AS volume FROM report GROUP BY {by}"
    )


LOCATION_HOURS_ROLLUP_SQL = _report_rollup("location")
KEY_ACCOUNT_HOURS_ROLLUP_SQL = _report_rollup("key_account")

# The outlet report under its display labels.
OUTLET_REPORT_CSV_SQL = (
    f"WITH {PLANNED}, report AS ({_outlet_report_body('planned')}) SELECT "
    + ", ".join(f'{c} AS "{label}"' for c, label in schemas.OUTLET_REPORT_LABELS.items())
    + " FROM report"
)

OVER_PLAN_OUTLETS_SQL = (
    f"WITH {PLANNED}, report AS ({_outlet_report_body('planned')}) "
    "SELECT DISTINCT customer, name, key_account, location, planned_hours, actual_hours, "
    "hours_difference FROM report WHERE hours_difference < 0"
)

# Each month's report is its own run with the month as the period, both bounds included.
MONTHLY_OUTLET_REPORT_SQL = (
    f"WITH {PLANNED}, months AS (SELECT CAST(unnest(generate_series(DATE '2019-06-01', DATE '2019-10-01', "
    "INTERVAL 1 MONTH)) AS DATE) AS month), monthly AS (SELECT planned.*, month FROM planned JOIN months "
    "ON planned_start >= month AND planned_end <= month + INTERVAL 1 MONTH), "
    f"report AS ({_outlet_report_body('monthly', 'month,')}) SELECT * FROM report"
)

OUTLET_TOTALS_SQL = f"""WITH {PLANNED},
trimmed AS (SELECT * FROM planned WHERE minutes <= 600)
SELECT customer,
       CAST(coalesce(sum(CASE WHEN minutes > 0 THEN planned_minutes END), 0) AS BIGINT) AS planned_minutes,
       coalesce(CAST(sum(CASE WHEN minutes > 0 THEN {micros('minutes')} END) AS DOUBLE) / 60000000, 0e0)
         AS actual_minutes,
       count(*) AS visit_count,
       avg(CASE WHEN minutes > 0 AND minutes < 360 THEN {VOLUME_NUMBER.format(c='volume')} END) AS volume,
       count(CASE WHEN minutes > 0 AND minutes < 360 THEN 1 END) AS core_visits
FROM trimmed GROUP BY customer"""

CLASSIFIED = f"""{SELECTED},
classified AS (
  SELECT visit_code, {VISIT_CLASS.format(c='visit_code')} AS class, visit_type, customer, account_name,
         execution_start, minutes, visit_date
  FROM selected WHERE NOT {EXCLUDED.format(c='visit_code')}
)"""

DISTINCT_CLASSIFIED = f"""{CLASSIFIED},
distinct_visits AS (
  SELECT DISTINCT c.class, c.visit_type, c.customer, c.execution_start, c.account_name, c.visit_date,
         c.minutes, o.location, o.key_account, o.sub_channel
  FROM classified c LEFT JOIN outlets o ON c.customer IS NOT DISTINCT FROM o.customer
),
visit_info AS (
  SELECT DISTINCT customer, account_name, location, key_account, sub_channel FROM distinct_visits
)"""

TIME_SHARE = f"""{DISTINCT_CLASSIFIED},
class_totals AS (
  SELECT customer, class,
         CASE WHEN count(*) = count(minutes) THEN sum({micros('minutes')}) END AS total_us
  FROM distinct_visits GROUP BY customer, class
),
wide AS (
  SELECT customer,
         coalesce(max(CASE WHEN class = 'M' THEN total_us END), 0) AS m,
         coalesce(max(CASE WHEN class = 'X' THEN total_us END), 0) AS x,
         coalesce(max(CASE WHEN class = 'ZR' THEN total_us END), 0) AS z
  FROM class_totals GROUP BY customer
),
time_share AS (
  SELECT w.customer,
         CAST(m AS DOUBLE) / 3600000000 AS no_order_hours,
         CAST(x AS DOUBLE) / 3600000000 AS second_hours,
         CAST(z AS DOUBLE) / 3600000000 AS sales_hours,
         CAST(m + x + z AS DOUBLE) / 60000000 AS total_minutes,
         CAST(m AS DOUBLE) * 100 / NULLIF(m + x + z, 0) AS no_order_pct,
         CAST(x AS DOUBLE) * 100 / NULLIF(m + x + z, 0) AS second_pct,
         CAST(z AS DOUBLE) * 100 / NULLIF(m + x + z, 0) AS sales_pct,
         i.account_name, i.location, i.key_account, i.sub_channel
  FROM wide w LEFT JOIN visit_info i ON w.customer IS NOT DISTINCT FROM i.customer
)"""

VISIT_TIME_SHARE_REPORT_SQL = f"WITH {TIME_SHARE} SELECT * FROM time_share"


# The time-share report under its display labels.
VISIT_TIME_SHARE_CSV_SQL = (
    f"WITH {TIME_SHARE} SELECT "
    + ", ".join(f'{c} AS "{label}"' for c, label in schemas.TIME_SHARE_LABELS.items())
    + " FROM time_share"
)


def _time_share_rollup(by: str) -> str:
    parts = ["no_order_hours", "second_hours", "sales_hours", "total_minutes"]
    sums = ", ".join(f"{decimal_sum(p)} AS {p}" for p in parts)
    pct = ", ".join(
        f"{p} * 6000 / NULLIF(total_minutes, 0) AS {n}"
        for p, n in zip(parts[:3], ["no_order_pct", "second_pct", "sales_pct"], strict=True)
    )
    return (
        f"WITH {TIME_SHARE}, rolled AS (SELECT {by}, {sums} FROM time_share GROUP BY {by}) "
        f"SELECT {by}, {', '.join(parts)}, {pct} FROM rolled"
    )


KEY_ACCOUNT_TIME_SHARE_SQL = _time_share_rollup("key_account")
LOCATION_TIME_SHARE_SQL = _time_share_rollup("location")
SUB_CHANNEL_TIME_SHARE_SQL = _time_share_rollup("sub_channel")

# Days with a second visit; sales visits are folded into first visits.
SECOND_VISIT_DAYS = f"""{DISTINCT_CLASSIFIED},
second_days AS (SELECT DISTINCT customer, visit_date FROM distinct_visits WHERE class = 'X'),
two_visit_rows AS (
  SELECT d.* FROM distinct_visits d
  WHERE EXISTS (SELECT 1 FROM second_days s
                WHERE s.customer IS NOT DISTINCT FROM d.customer AND s.visit_date = d.visit_date)
),
daily AS (
  SELECT customer, visit_date, CASE WHEN class = 'ZR' THEN 'M' ELSE class END AS class,
         {strict_minutes_sum('minutes')} AS daily
  FROM two_visit_rows GROUP BY ALL
),
day_wide AS (
  SELECT customer, visit_date,
         max(CASE WHEN class = 'M' THEN daily END) AS first_minutes,
         max(CASE WHEN class = 'X' THEN daily END) AS second_minutes
  FROM daily GROUP BY customer, visit_date
)"""

SECOND_VISIT_DAY_COMPARISON_SQL = f"""WITH {SECOND_VISIT_DAYS}
SELECT w.customer, w.visit_date, i.account_name, i.location, i.key_account, i.sub_channel,
       w.first_minutes, w.second_minutes
FROM day_wide w JOIN visit_info i ON w.customer IS NOT DISTINCT FROM i.customer
ORDER BY w.customer NULLS LAST, w.visit_date NULLS LAST"""

SECOND_VISIT_DAYS_SQL = f"WITH {SECOND_VISIT_DAYS} SELECT * FROM two_visit_rows"

OUTLET_SECOND_VISIT_SUMMARY_SQL = f"""WITH {SECOND_VISIT_DAYS}
SELECT customer, count(DISTINCT visit_date) AS second_visit_days,
       count(*) FILTER (WHERE first_minutes IS NULL) AS days_without_first,
       {minutes_sum('second_minutes')} AS second_minutes,
       {minutes_sum('second_minutes')} / count(second_minutes) AS mean_second_minutes
FROM (SELECT DISTINCT customer, visit_date, first_minutes, second_minutes FROM day_wide)
GROUP BY customer"""

SELECT_VISITS_SQL = f"WITH {SELECTED} SELECT * FROM selected"

ENRICH_VISITS_SQL = f"""WITH {ENRICHED}
SELECT visit_code, visit_type, customer, account_name, planned_start, execution_start, execution_end,
       minutes, visit_date, name, volume, location, key_account, channel, sub_channel
FROM enriched"""

RESOLVE_PLANNED_TIME_SQL = f"""WITH {RESOLVED}
SELECT visit_code, customer, minutes, visit_date, key_account, sub_channel, repaired_key_account,
       standard_minutes
FROM resolved"""

APPLY_OVERRIDES_SQL = f"""WITH {PLANNED}
SELECT visit_code, customer, minutes, visit_date, name, volume, location, key_account, sub_channel,
       planned_minutes
FROM planned"""

CLASSIFY_VISITS_SQL = f"WITH {CLASSIFIED} SELECT * FROM classified"

DISTINCT_CLASSIFIED_VISITS_SQL = f"WITH {DISTINCT_CLASSIFIED} SELECT * FROM distinct_visits"

OUTLET_VISIT_ATTRIBUTES_SQL = f"WITH {DISTINCT_CLASSIFIED} SELECT * FROM visit_info"

OUTLET_PLANNED_MINUTES_SQL = (
    f"WITH {PLANNED} SELECT DISTINCT customer, planned_minutes FROM planned WHERE minutes <= 600"
)

VISIT_TIMING_SQL = f"""SELECT visit_code, execution_start, execution_end,
       CAST(date_diff('microsecond', execution_start, execution_end) AS DOUBLE) / 60000000 AS minutes,
       CAST(execution_start AS DATE) AS visit_date
FROM (SELECT visit_code, {_ts('execution_start')} AS execution_start,
             {_ts('execution_end')} AS execution_end FROM visits)"""

ACCOUNT_IDS_SQL = f"""SELECT account, {ACCOUNT_ID.format(c='account')} AS customer, count(*) AS rows
FROM visits WHERE account IS NOT NULL GROUP BY account"""

OUTLET_VOLUME_PARSE_SQL = (
    f"SELECT customer, volume, {VOLUME_NUMBER.format(c='volume')} AS volume_number FROM outlets"
)

LOCATION_CLEAN_SQL = (
    f"SELECT location, {CLEAN_LOCATION.format(c='location')} AS clean_location "
    "FROM (SELECT DISTINCT location FROM outlets)"
)

KEY_ACCOUNT_REPAIR_SQL = """SELECT o.key_account,
       CASE WHEN a.hit = 1 THEN a.full_name ELSE o.key_account END AS repaired, o.outlets
FROM (SELECT key_account, count(*) AS outlets FROM outlets GROUP BY key_account) o
LEFT JOIN (SELECT raw_name, full_name, 1 AS hit FROM key_account_aliases) a
  ON o.key_account IS NOT DISTINCT FROM a.raw_name"""

VISIT_CLASS_DOMAIN_SQL = f"""WITH {SELECTED},
kept AS (SELECT visit_code FROM selected WHERE NOT {EXCLUDED.format(c='visit_code')})
SELECT DISTINCT 'ending' AS stage,
       CASE right(visit_code, 1) WHEN 'm' THEN 'M' WHEN 'x' THEN 'X' ELSE right(visit_code, 1) END AS code
FROM kept
UNION
SELECT DISTINCT 'class' AS stage, {VISIT_CLASS.format(c='visit_code')} AS code FROM kept"""

LOOKUP_FANOUT_CHECK_SQL = f"""WITH {ENRICHED},
repaired AS (
  SELECT e.*, CASE WHEN a.hit = 1 THEN a.full_name ELSE e.key_account END AS repaired_key_account
  FROM enriched e
  LEFT JOIN (SELECT raw_name, full_name, 1 AS hit FROM key_account_aliases) a
    ON e.key_account IS NOT DISTINCT FROM a.raw_name
),
joined AS (
  SELECT k.minutes FROM repaired r LEFT JOIN key_account_times k
    ON r.repaired_key_account IS NOT DISTINCT FROM k.key_account
),
counts AS (
  SELECT (SELECT count(*) FROM enriched) AS visits,
         count(*) FILTER (WHERE minutes IS NOT NULL) AS chain_rows,
         count(*) FILTER (WHERE minutes IS NULL) AS fallback_rows
  FROM joined
)
SELECT visits, chain_rows, fallback_rows, chain_rows + fallback_rows = visits AS reconciled FROM counts"""

TRIMMED_MEAN_DURATION_SQL = f"""WITH {ENRICHED}
SELECT count(*) AS visits, {minutes_sum('minutes')} / NULLIF(count(*), 0) AS mean_minutes
FROM enriched WHERE minutes <= 600"""

OUTLET_VISIT_COUNTS_SQL = f"""WITH {ENRICHED}
SELECT customer, count(*) AS visit_count FROM enriched WHERE minutes <= 600 GROUP BY customer"""

PLANNED_TIME_SOURCE_COUNTS_SQL = f"""WITH {PLANNED}
SELECT s.source, count(p.planned_source) AS visits
FROM (VALUES ('override'), ('key_account'), ('sub_channel'), ('default')) s(source)
LEFT JOIN planned p ON p.planned_source = s.source
GROUP BY s.source"""

VISIT_TYPE_CLASS_CROSSTAB_SQL = f"""WITH {CLASSIFIED}
SELECT visit_type, class, count(*) AS visits FROM classified GROUP BY visit_type, class"""

OVERRIDE_COVERAGE_SQL = f"""WITH {SELECTED}
SELECT p.customer, p.minutes,
       EXISTS (SELECT 1 FROM outlets o WHERE o.customer = p.customer) AS in_master,
       (SELECT count(*) FROM selected s WHERE s.customer = p.customer) AS visits
FROM planned_overrides p"""

SUB_CHANNELS_WITHOUT_STANDARD_SQL = """SELECT o.sub_channel, count(*) AS outlets
FROM outlets o
WHERE NOT EXISTS (SELECT 1 FROM sub_channel_times t
                  WHERE t.sub_channel IS NOT DISTINCT FROM o.sub_channel AND t.minutes IS NOT NULL)
GROUP BY o.sub_channel"""

OUTLET_DAILY_LOAD_SQL = f"""WITH {DISTINCT_CLASSIFIED}
SELECT customer, visit_date, count(*) AS visits,
       count(*) FILTER (WHERE class = 'ZR') AS sales_visits,
       count(*) FILTER (WHERE class = 'M') AS no_order_visits,
       count(*) FILTER (WHERE class = 'X') AS second_visits,
       {minutes_sum('minutes')} AS minutes
FROM distinct_visits GROUP BY customer, visit_date"""

DAILY_CLASS_SUMMARY_SQL = f"""WITH {DISTINCT_CLASSIFIED}
SELECT visit_date, class, count(*) AS visits, count(DISTINCT customer) AS outlets,
       {minutes_sum('minutes')} AS minutes, count(*) FILTER (WHERE minutes IS NULL) AS null_minutes
FROM distinct_visits GROUP BY visit_date, class"""

VISIT_EXTRACT_LOAD_SQL = """SELECT visit_code, visit_type, account, account_name, planned_start,
       execution_start, execution_end, status, source
FROM visits
WHERE status = 'FINAL' AND source = 'INT'
  AND planned_start >= TIMESTAMP '2019-06-01 00:00:00'
  AND planned_end <= TIMESTAMP '2019-11-01 00:00:00'"""

VISIT_QUARANTINE_SQL = f"""WITH {SELECTED},
raw AS (
  SELECT v.visit_code, v.account, v.execution_start AS execution_start_text,
         v.execution_end AS execution_end_text, v.loaded_at,
         {ACCOUNT_ID.format(c='v.account')} AS customer,
         date_diff('microsecond', {_ts('v.execution_start')}, {_ts('v.execution_end')}) AS us
  FROM visits v
  WHERE v.status = 'FINAL' AND v.source = 'INT' AND v.visit_type IN ('ZR', 'MERCH')
    AND v.planned_start >= TIMESTAMP '2019-06-01 00:00:00'
    AND v.planned_end <= TIMESTAMP '2019-11-01 00:00:00'
)
SELECT visit_code, account, execution_start_text, execution_end_text, loaded_at,
       CASE WHEN customer IS NULL AND us IS NULL THEN 'both'
            WHEN customer IS NULL THEN 'account' ELSE 'duration' END AS reason
FROM raw WHERE customer IS NULL OR us IS NULL"""

VISIT_QUALITY_COUNTS_SQL = f"""WITH typed AS (
  SELECT *, {ACCOUNT_ID.format(c='account')} AS customer,
         {_ts('execution_start')} AS s, {_ts('execution_end')} AS e
  FROM visits
), checked AS (
  SELECT *, CAST(date_diff('microsecond', s, e) AS DOUBLE) / 60000000 AS minutes FROM typed
), repeats AS (
  SELECT coalesce(sum(n - 1), 0) AS n FROM (
    SELECT count(*) AS n FROM visits
    GROUP BY visit_code, visit_type, account, account_name, planned_start, planned_end,
             execution_start, execution_end, status, source)
)
SELECT 'account' AS "check", count(*) FILTER (WHERE customer IS NULL) AS rows FROM checked
UNION ALL SELECT 'start', count(*) FILTER (WHERE s IS NULL) FROM checked
UNION ALL SELECT 'end', count(*) FILTER (WHERE e IS NULL) FROM checked
UNION ALL SELECT 'negative', count(*) FILTER (WHERE minutes < 0) FROM checked
UNION ALL SELECT 'over_600', count(*) FILTER (WHERE minutes > 600) FROM checked
UNION ALL SELECT 'dropped_code', count(*) FILTER (WHERE {EXCLUDED.format(c='visit_code')}) FROM checked
UNION ALL SELECT 'unknown_outlet', count(*) FILTER (
    WHERE customer IS NOT NULL AND customer NOT IN (SELECT customer FROM outlets WHERE customer IS NOT NULL))
  FROM checked
UNION ALL SELECT 'repeat', CAST(n AS BIGINT) FROM repeats"""

RULE_TABLE_KEY_CHECK_SQL = """SELECT 'key_account_times' AS "table", key_account AS key, count(*) AS rows
FROM key_account_times GROUP BY key_account HAVING count(*) > 1
UNION ALL SELECT 'sub_channel_times', sub_channel, count(*) FROM sub_channel_times
  GROUP BY sub_channel HAVING count(*) > 1
UNION ALL SELECT 'key_account_aliases', raw_name, count(*) FROM key_account_aliases
  GROUP BY raw_name HAVING count(*) > 1
UNION ALL SELECT 'planned_overrides', CAST(customer AS VARCHAR), count(*) FROM planned_overrides
  GROUP BY customer HAVING count(*) > 1"""

MASTER_DUPLICATE_OUTLETS_SQL = """SELECT customer, count(*) AS rows,
       count(DISTINCT (name, volume, location, key_account, channel, sub_channel)) AS variants
FROM outlets GROUP BY customer HAVING count(*) > 1"""

VISIT_REPEAT_ROWS_SQL = """SELECT visit_code, account, execution_start, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM visits
GROUP BY visit_code, visit_type, account, account_name, planned_start, planned_end,
         execution_start, execution_end, status, source
HAVING count(*) > 1"""

UNKNOWN_OUTLET_VISITS_SQL = f"""WITH {SELECTED}
SELECT customer, count(*) AS visits, min(visit_date) AS first_visit_date, max(visit_date) AS last_visit_date
FROM selected
WHERE customer IS NOT NULL
  AND customer NOT IN (SELECT customer FROM outlets WHERE customer IS NOT NULL)
GROUP BY customer"""

UNMATCHED_KEY_ACCOUNTS_SQL = f"""WITH repaired AS ({KEY_ACCOUNT_REPAIR_SQL})
SELECT key_account, repaired, outlets FROM repaired r
WHERE NOT EXISTS (SELECT 1 FROM key_account_times k
                  WHERE k.key_account IS NOT DISTINCT FROM r.repaired AND k.minutes IS NOT NULL)"""

DURATION_BAND_COUNTS_SQL = f"""WITH {SELECTED}
SELECT b.band, count(s.band) AS visits
FROM (VALUES ('null'), ('not_positive'), ('core'), ('long'), ('over_600')) b(band)
LEFT JOIN (
  SELECT CASE WHEN minutes IS NULL THEN 'null' WHEN minutes <= 0 THEN 'not_positive'
              WHEN minutes < 360 THEN 'core' WHEN minutes <= 600 THEN 'long' ELSE 'over_600' END AS band
  FROM selected) s ON s.band = b.band
GROUP BY b.band"""

LONG_VISIT_OUTLIERS_SQL = f"""WITH {SELECTED}
SELECT customer, count(*) AS long_visits, max(minutes) AS max_minutes, {minutes_sum('minutes')} AS long_minutes
FROM selected WHERE minutes > 600 GROUP BY customer"""

LATE_VISIT_ROWS_SQL = """SELECT visit_code, account, planned_start, loaded_at,
       CAST(date_diff('day', CAST(planned_start AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM visits
WHERE planned_start IS NOT NULL
  AND date_diff('day', CAST(planned_start AS DATE), CAST(loaded_at AS DATE)) > 1"""

PLANNED_VS_ACTUAL_BY_SUB_CHANNEL_SQL = f"""WITH {PLANNED}
SELECT sub_channel, count(*) AS visits, CAST(sum(planned_minutes) AS BIGINT) AS planned_minutes,
       {minutes_sum('minutes')} AS actual_minutes,
       {minutes_sum('minutes')} / NULLIF(CAST(sum(planned_minutes) AS DOUBLE), 0) AS actual_to_planned
FROM planned WHERE minutes > 0 AND minutes <= 600 GROUP BY sub_channel"""

STANDARD_TIME_ESTIMATE_SQL = f"""WITH {ENRICHED},
per_channel AS (
  SELECT sub_channel, count(*) AS visits, {minutes_sum('minutes')} / count(*) AS mean_minutes
  FROM enriched WHERE customer IS NOT NULL AND minutes > 0 AND minutes <= 600 GROUP BY sub_channel
)
SELECT p.sub_channel, p.visits, p.mean_minutes, t.minutes AS standard_minutes
FROM per_channel p LEFT JOIN sub_channel_times t ON p.sub_channel IS NOT DISTINCT FROM t.sub_channel"""

STANDARD_TIME_SNAPSHOT_SQL = """SELECT 'key_account_times' AS "table", key_account AS name, minutes
FROM key_account_times
UNION ALL SELECT 'sub_channel_times', sub_channel, minutes FROM sub_channel_times"""

VISIT_INCREMENTAL_LOAD_SQL = "SELECT * FROM visits"

VISIT_CODE_UPSERT_SQL = """SELECT visit_code, visit_type, account, account_name, planned_start, planned_end,
       execution_start, execution_end, status, source, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY visit_code
    ORDER BY loaded_at DESC,
             visit_type DESC NULLS LAST, account DESC NULLS LAST, account_name DESC NULLS LAST,
             CAST(planned_start AS VARCHAR) DESC NULLS LAST, CAST(planned_end AS VARCHAR) DESC NULLS LAST,
             execution_start DESC NULLS LAST, execution_end DESC NULLS LAST,
             status DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM visits WHERE visit_code IS NOT NULL)
WHERE rn = 1"""

OUTLET_MASTER_CSV_LOAD_SQL = (
    "SELECT customer, name, volume, location, key_account, channel, sub_channel FROM outlets"
)

CHANNEL_HOURS_ROLLUP_SQL = f"""WITH {PLANNED}, report AS ({_outlet_report_body('planned')}),
channels AS (
  SELECT DISTINCT customer, name, key_account, location AS full_location, channel FROM planned
),
totals AS (SELECT DISTINCT customer, planned_hours, actual_hours, volume, planned_visit_minutes FROM report)
SELECT channel, {strict_decimal_sum('planned_hours')} AS planned_hours,
       {strict_decimal_sum('actual_hours')} AS actual_hours, {strict_decimal_sum('volume')} AS volume
FROM totals JOIN channels USING (customer) GROUP BY channel"""

NO_ORDER_FOLLOW_UP_SQL = f"""WITH {SELECTED},
classed AS (
  SELECT DISTINCT customer, execution_start, {VISIT_CLASS.format(c='visit_code')} AS class FROM selected
  WHERE NOT {EXCLUDED.format(c='visit_code')} AND customer IS NOT NULL AND execution_start IS NOT NULL
)
SELECT m.customer, m.execution_start, min(x.execution_start) AS second_start,
       CAST(date_diff('microsecond', m.execution_start, min(x.execution_start)) AS DOUBLE) / 60000000 AS wait_minutes,
       coalesce(CAST(min(x.execution_start) AS DATE) = CAST(m.execution_start AS DATE), false) AS same_day
FROM classed m LEFT JOIN classed x
  ON x.class = 'X' AND x.customer = m.customer AND x.execution_start > m.execution_start
WHERE m.class = 'M' GROUP BY m.customer, m.execution_start"""

_RESTATED_TOTALS = f"""SELECT customer, count(*) AS visit_count,
       CAST(coalesce(sum(planned_minutes) FILTER (minutes > 0), 0) AS BIGINT) AS planned_minutes,
       coalesce(CAST(sum({micros('minutes')}) FILTER (minutes > 0) AS DOUBLE) / 60000000, 0) AS actual_minutes"""
OUTLET_REPORT_RESTATEMENT_SQL = f"""WITH {PLANNED},
state_now AS ({_RESTATED_TOTALS} FROM planned WHERE minutes <= 600 GROUP BY customer),
state_first AS ({_RESTATED_TOTALS} FROM planned
  WHERE minutes <= 600 AND loaded_at <= TIMESTAMP '2019-11-02 00:00:00' GROUP BY customer)
SELECT n.customer, coalesce(f.visit_count, 0) AS first_visit_count, n.visit_count,
       coalesce(f.planned_minutes, 0) AS first_planned_minutes, n.planned_minutes,
       coalesce(f.actual_minutes, 0) AS first_actual_minutes, n.actual_minutes
FROM state_now n LEFT JOIN state_first f USING (customer)
WHERE n.visit_count > coalesce(f.visit_count, 0)"""

# Minutes in progress: each stretch between two neighbouring visit bounds of a day that some visit covers.
OUTLET_TIME_ON_SITE_SQL = f"""WITH {SELECTED},
days AS (
  SELECT customer, execution_start, execution_end,
         unnest(generate_series(CAST(execution_start AS DATE), CAST(execution_end AS DATE), INTERVAL 1 DAY)) AS day
  FROM selected WHERE customer IS NOT NULL AND minutes > 0 AND minutes <= 600
),
parts AS (
  SELECT customer, day, greatest(execution_start, day) AS s, least(execution_end, day + INTERVAL 1 DAY) AS e
  FROM days WHERE greatest(execution_start, day) < least(execution_end, day + INTERVAL 1 DAY)
),
bounds AS (SELECT customer, day, s AS t FROM parts UNION SELECT customer, day, e FROM parts),
stretches AS (
  SELECT customer, day, t, lead(t) OVER (PARTITION BY customer, day ORDER BY t) AS until FROM bounds
),
on_site AS (
  SELECT customer, day, sum(date_diff('microsecond', t, until)) AS us FROM stretches b
  WHERE until IS NOT NULL AND EXISTS (
    SELECT 1 FROM parts p WHERE p.customer = b.customer AND p.day = b.day AND p.s <= b.t AND p.e >= b.until)
  GROUP BY customer, day
)
SELECT p.customer, CAST(p.day AS DATE) AS day, count(*) AS visits,
       CAST(sum(date_diff('microsecond', p.s, p.e)) AS DOUBLE) / 60000000 AS visit_minutes,
       CAST(any_value(o.us) AS DOUBLE) / 60000000 AS on_site_minutes
FROM parts p JOIN on_site o ON o.customer = p.customer AND o.day = p.day GROUP BY p.customer, p.day"""

# The visit log without rows that differ from another in nothing but their landing.
_ONCE = """visits AS (
  SELECT visit_code, visit_type, account, account_name, planned_start, planned_end,
         execution_start, execution_end, status, source, min(loaded_at) AS loaded_at
  FROM main.visits {where} GROUP BY ALL
),"""

# For each start of a day, the visits that have begun by then and not ended.
PEAK_VISITS_IN_PROGRESS_SQL = f"""WITH {_ONCE.format(where='')} {SELECTED},
days AS (
  SELECT execution_start, execution_end,
         unnest(generate_series(CAST(execution_start AS DATE), CAST(execution_end AS DATE), INTERVAL 1 DAY)) AS day
  FROM selected WHERE minutes > 0 AND minutes <= 600
),
parts AS (
  SELECT day, greatest(execution_start, day) AS s, least(execution_end, day + INTERVAL 1 DAY) AS e
  FROM days WHERE greatest(execution_start, day) < least(execution_end, day + INTERVAL 1 DAY)
),
starts AS (SELECT day, s, count(*) AS n FROM parts GROUP BY day, s),
level AS (
  SELECT t.day, t.s, count(*) AS running FROM starts t JOIN parts p ON p.day = t.day AND p.s <= t.s AND p.e > t.s
  GROUP BY t.day, t.s
)
SELECT CAST(day AS DATE) AS day, (SELECT count(*) FROM parts p WHERE p.day = l.day) AS visits,
       max(running) AS peak_visits, arg_max(s, (running, -epoch_us(s))) AS peak_start
FROM level l GROUP BY day"""

# Every day of the period without a visit belongs to the stretch after the last visited day.
OUTLET_COVERAGE_GAPS_SQL = f"""WITH {SELECTED},
calendar AS (SELECT CAST(unnest(generate_series(DATE '2019-06-01', DATE '2019-10-31', INTERVAL 1 DAY)) AS DATE) AS day),
master AS (SELECT DISTINCT customer FROM outlets WHERE customer IS NOT NULL),
visited AS (SELECT DISTINCT customer, visit_date FROM selected),
days AS (
  SELECT m.customer, c.day, v.visit_date,
         count(v.visit_date) OVER (PARTITION BY m.customer ORDER BY c.day) AS stretch
  FROM master m CROSS JOIN calendar c LEFT JOIN visited v ON v.customer = m.customer AND v.visit_date = c.day
),
stretches AS (
  SELECT customer, stretch, count(*) FILTER (WHERE visit_date IS NULL) AS free, max(visit_date) AS visit_date
  FROM days GROUP BY customer, stretch
)
SELECT customer, count(visit_date) AS visit_days, max(visit_date) AS last_visit_date,
       CAST(max(free) AS INTEGER) AS longest_gap_days
FROM stretches GROUP BY customer"""

OUTLET_PLAN_FULFILMENT_SQL = f"""WITH latest AS ({VISIT_CODE_UPSERT_SQL}),
planned AS (
  SELECT {ACCOUNT_ID.format(c='account')} AS customer, status,
         date_diff('microsecond', planned_start, {_ts('execution_start')}) AS delay
  FROM latest
  WHERE source = 'INT' AND visit_type IN ('ZR', 'MERCH')
    AND planned_start >= TIMESTAMP '2019-06-01 00:00:00' AND planned_end <= TIMESTAMP '2019-11-01 00:00:00'
)
SELECT customer, count(*) AS planned_visits, count(*) FILTER (WHERE status = 'FINAL') AS finished_visits,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_visits,
       count(*) FILTER (WHERE status = 'OPEN') AS open_visits,
       CAST(sum(delay) FILTER (WHERE status = 'FINAL') AS DOUBLE)
         / nullif(count(delay) FILTER (WHERE status = 'FINAL'), 0) / 60000000 AS start_delay_minutes
FROM planned GROUP BY customer"""

LATE_LOAD_FORECAST_SQL = f"""WITH {_ONCE.format(where="WHERE loaded_at < TIMESTAMP '2019-11-02 00:00:00'")} {SELECTED},
lags AS (
  SELECT CAST(planned_start AS DATE) AS planned_date,
         greatest(date_diff('day', CAST(planned_start AS DATE), CAST(loaded_at AS DATE)), 0) AS lag,
         date_diff('day', CAST(planned_start AS DATE), DATE '2019-11-01') AS age
  FROM selected WHERE CAST(planned_start AS DATE) <= DATE '2019-11-01'
),
steps AS (SELECT unnest(generate_series(0, (SELECT max(age) FROM lags) - 1)) AS j),
factors AS (
  SELECT j, coalesce(count(*) FILTER (WHERE lag <= j + 1) / nullif(count(*) FILTER (WHERE lag <= j), 0), 1e0) AS f
  FROM steps JOIN lags ON age > j GROUP BY j
)
SELECT planned_date, count(*) AS visits_landed,
       count(*) * coalesce((SELECT product(f) FROM factors WHERE j >= l.age), 1e0) AS expected_visits
FROM lags l GROUP BY planned_date, age"""

# All names are compared with all others, which only small tables allow.
OUTLET_ID_RECOVERY_SQL = f"""WITH {SELECTED},
master AS (SELECT DISTINCT customer FROM outlets WHERE customer IS NOT NULL),
names AS (
  SELECT customer, nullif(trim(lower(name)), '') AS name FROM outlets WHERE customer IS NOT NULL
  UNION
  SELECT customer, nullif(trim(lower(account_name)), '') FROM (
    SELECT DISTINCT {ACCOUNT_ID.format(c='account')} AS customer, account_name FROM visits) JOIN master USING (customer)
),
lost AS (
  SELECT *, nullif(trim(lower(account_name)), '') AS wanted FROM selected
  WHERE customer IS NULL OR customer NOT IN (SELECT customer FROM master)
),
wanted AS (SELECT DISTINCT wanted FROM lost WHERE wanted IS NOT NULL),
same AS (SELECT wanted, count(DISTINCT customer) AS n, min(customer) AS found FROM wanted JOIN names ON name = wanted GROUP BY wanted),
known AS (SELECT DISTINCT name FROM names WHERE name IS NOT NULL),
close AS (
  SELECT wanted, name FROM wanted JOIN known
    ON length(name) BETWEEN length(wanted) - 1 AND length(wanted) + 1
   AND regexp_replace(name, '[^0-9]', '', 'g') = regexp_replace(wanted, '[^0-9]', '', 'g')
  WHERE wanted NOT IN (SELECT wanted FROM same) AND levenshtein(name, wanted) = 1
),
near AS (SELECT wanted, count(DISTINCT customer) AS n, min(customer) AS found FROM close JOIN names USING (name) GROUP BY wanted)
SELECT l.visit_code, l.account, l.account_name, l.minutes,
       CASE WHEN s.n > 0 THEN 'same' WHEN r.n > 0 THEN 'near' ELSE 'none' END AS match,
       coalesce(s.n, r.n, 0) AS candidates, CASE coalesce(s.n, r.n) WHEN 1 THEN coalesce(s.found, r.found) END AS found_customer
FROM lost l LEFT JOIN same s ON s.wanted = l.wanted LEFT JOIN near r ON r.wanted = l.wanted"""

VISIT_TIME_CUBE_SQL = f"""WITH {DISTINCT_CLASSIFIED}
SELECT key_account, location, class, grouping(key_account) = 1 AS all_key_accounts,
       grouping(location) = 1 AS all_locations, grouping(class) = 1 AS all_classes,
       count(*) AS visits, coalesce({minutes_sum('minutes')}, 0) AS minutes
FROM distinct_visits GROUP BY CUBE (key_account, location, class)"""

OUTLET_TIME_FOR_VOLUME_SQL = f"""WITH {ENRICHED},
totals AS (
  SELECT customer, CAST(coalesce(sum({micros('minutes')}) FILTER (minutes > 0), 0) AS DOUBLE) / 60000000 AS actual_minutes,
         count(*) AS visit_count, count(*) FILTER (minutes > 0 AND minutes < 360) AS core_visits,
         avg({VOLUME_NUMBER.format(c='volume')}) FILTER (minutes > 0 AND minutes < 360) AS volume
  FROM enriched WHERE customer IS NOT NULL AND minutes <= 600 GROUP BY customer
),
outlet_rows AS (
  SELECT DISTINCT t.customer, o.sub_channel, t.volume, t.actual_minutes / t.visit_count AS visit_minutes
  FROM totals t JOIN outlets o USING (customer) WHERE t.core_visits > 0 AND t.volume > 0
),
lines AS (
  SELECT sub_channel, regr_slope(visit_minutes, ln(volume)) AS b, regr_intercept(visit_minutes, ln(volume)) AS a
  FROM outlet_rows GROUP BY sub_channel HAVING count(DISTINCT volume) >= 3
)
SELECT r.customer, r.sub_channel, r.volume, r.visit_minutes, l.a + l.b * ln(r.volume) AS expected_minutes
FROM outlet_rows r LEFT JOIN lines l ON l.sub_channel IS NOT DISTINCT FROM r.sub_channel"""

PERIOD_REPORT_RUN_SQL = f"""WITH typed AS (
  SELECT *, {ACCOUNT_ID.format(c='account')} AS customer,
         CAST(date_diff('microsecond', {_ts('execution_start')}, {_ts('execution_end')}) AS DOUBLE) / 60000000 AS minutes
  FROM visits
),
outcomes AS (
  SELECT minutes, CASE
    WHEN status IS DISTINCT FROM 'FINAL' THEN 'status'
    WHEN source IS DISTINCT FROM 'INT' THEN 'source'
    WHEN planned_start IS NULL OR planned_start < TIMESTAMP '2019-06-01 00:00:00'
      OR planned_end IS NULL OR planned_end > TIMESTAMP '2019-11-01 00:00:00' THEN 'period'
    WHEN visit_type IS NULL OR visit_type NOT IN ('ZR', 'MERCH') THEN 'type'
    WHEN customer IS NULL THEN 'account' WHEN minutes IS NULL THEN 'duration'
    WHEN minutes > 600 THEN 'over_600' WHEN minutes <= 0 THEN 'not_positive' ELSE 'counted' END AS outcome
  FROM typed
)
SELECT o.outcome, count(r.outcome) AS rows, coalesce({minutes_sum('r.minutes')}, 0) AS minutes
FROM (VALUES ('status'), ('source'), ('period'), ('type'), ('account'), ('duration'), ('over_600'),
             ('not_positive'), ('counted')) o(outcome)
LEFT JOIN outcomes r ON r.outcome = o.outcome GROUP BY o.outcome"""

# Every query stated here, by job name.
BY_JOB = {
    "channel_hours_rollup": CHANNEL_HOURS_ROLLUP_SQL,
    "no_order_follow_up": NO_ORDER_FOLLOW_UP_SQL,
    "outlet_report_restatement": OUTLET_REPORT_RESTATEMENT_SQL,
    "outlet_time_on_site": OUTLET_TIME_ON_SITE_SQL,
    "outlet_report": OUTLET_REPORT_SQL,
    "outlet_report_csv": OUTLET_REPORT_CSV_SQL,
    "visit_timing": VISIT_TIMING_SQL,
    "account_ids": ACCOUNT_IDS_SQL,
    "outlet_volume_parse": OUTLET_VOLUME_PARSE_SQL,
    "location_clean": LOCATION_CLEAN_SQL,
    "key_account_repair": KEY_ACCOUNT_REPAIR_SQL,
    "visit_class_domain": VISIT_CLASS_DOMAIN_SQL,
    "lookup_fanout_check": LOOKUP_FANOUT_CHECK_SQL,
    "trimmed_mean_duration": TRIMMED_MEAN_DURATION_SQL,
    "outlet_visit_counts": OUTLET_VISIT_COUNTS_SQL,
    "planned_time_source_counts": PLANNED_TIME_SOURCE_COUNTS_SQL,
    "visit_type_class_crosstab": VISIT_TYPE_CLASS_CROSSTAB_SQL,
    "key_account_time_share": KEY_ACCOUNT_TIME_SHARE_SQL,
    "location_time_share": LOCATION_TIME_SHARE_SQL,
    "override_coverage": OVERRIDE_COVERAGE_SQL,
    "sub_channels_without_standard": SUB_CHANNELS_WITHOUT_STANDARD_SQL,
    "outlet_daily_load": OUTLET_DAILY_LOAD_SQL,
    "visit_extract_load": VISIT_EXTRACT_LOAD_SQL,
    "visit_quarantine": VISIT_QUARANTINE_SQL,
    "visit_quality_counts": VISIT_QUALITY_COUNTS_SQL,
    "rule_table_key_check": RULE_TABLE_KEY_CHECK_SQL,
    "master_duplicate_outlets": MASTER_DUPLICATE_OUTLETS_SQL,
    "visit_repeat_rows": VISIT_REPEAT_ROWS_SQL,
    "location_hours_rollup": LOCATION_HOURS_ROLLUP_SQL,
    "visit_time_share_report": VISIT_TIME_SHARE_REPORT_SQL,
    "visit_time_share_csv": VISIT_TIME_SHARE_CSV_SQL,
    "second_visit_day_comparison": SECOND_VISIT_DAY_COMPARISON_SQL,
    "key_account_hours_rollup": KEY_ACCOUNT_HOURS_ROLLUP_SQL,
    "over_plan_outlets": OVER_PLAN_OUTLETS_SQL,
    "monthly_outlet_report": MONTHLY_OUTLET_REPORT_SQL,
    "standard_time_snapshot": STANDARD_TIME_SNAPSHOT_SQL,
    "select_visits": SELECT_VISITS_SQL,
    "enrich_visits": ENRICH_VISITS_SQL,
    "resolve_planned_time": RESOLVE_PLANNED_TIME_SQL,
    "apply_overrides": APPLY_OVERRIDES_SQL,
    "outlet_totals": OUTLET_TOTALS_SQL,
    "classify_visits": CLASSIFY_VISITS_SQL,
    "distinct_classified_visits": DISTINCT_CLASSIFIED_VISITS_SQL,
    "second_visit_days": SECOND_VISIT_DAYS_SQL,
    "outlet_visit_attributes": OUTLET_VISIT_ATTRIBUTES_SQL,
    "outlet_planned_minutes": OUTLET_PLANNED_MINUTES_SQL,
    "unknown_outlet_visits": UNKNOWN_OUTLET_VISITS_SQL,
    "unmatched_key_accounts": UNMATCHED_KEY_ACCOUNTS_SQL,
    "duration_band_counts": DURATION_BAND_COUNTS_SQL,
    "sub_channel_time_share": SUB_CHANNEL_TIME_SHARE_SQL,
    "outlet_second_visit_summary": OUTLET_SECOND_VISIT_SUMMARY_SQL,
    "planned_vs_actual_by_sub_channel": PLANNED_VS_ACTUAL_BY_SUB_CHANNEL_SQL,
    "standard_time_estimate": STANDARD_TIME_ESTIMATE_SQL,
    "late_visit_rows": LATE_VISIT_ROWS_SQL,
    "long_visit_outliers": LONG_VISIT_OUTLIERS_SQL,
    "daily_class_summary": DAILY_CLASS_SUMMARY_SQL,
    "peak_visits_in_progress": PEAK_VISITS_IN_PROGRESS_SQL,
    "outlet_coverage_gaps": OUTLET_COVERAGE_GAPS_SQL,
    "outlet_plan_fulfilment": OUTLET_PLAN_FULFILMENT_SQL,
    "late_load_forecast": LATE_LOAD_FORECAST_SQL,
    "outlet_id_recovery": OUTLET_ID_RECOVERY_SQL,
    "visit_time_cube": VISIT_TIME_CUBE_SQL,
    "outlet_time_for_volume": OUTLET_TIME_FOR_VOLUME_SQL,
    "period_report_run": PERIOD_REPORT_RUN_SQL,
}
