"""DuckDB SQL stating what the payment queries return, over tables
registered as views under their names.  Tests compare the Spark queries
with these statements."""

# Order log lines split as Java's String.split(","): trailing empty fields dropped.
ORDER_LOG_SCAN_SQL = """
WITH s AS (
  SELECT path, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_log
), r AS (
  SELECT path, line_no, f,
    CASE WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
           THEN 'bad_number' END AS reject_reason
  FROM s
)
SELECT path, line_no,
  CASE WHEN reject_reason IS NULL THEN CAST(f[1] AS BIGINT) END AS user_id,
  CASE WHEN reject_reason IS NULL THEN f[2] END AS action,
  CASE WHEN reject_reason IS NULL THEN f[3] END AS or_id,
  CASE WHEN reject_reason IS NULL THEN CAST(f[4] AS BIGINT) END AS ts,
  reject_reason
FROM r
"""

RECEIPT_LOG_SCAN_SQL = """
WITH s AS (
  SELECT path, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM receipt_log
), r AS (
  SELECT path, line_no, f,
    CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
           THEN 'bad_number' END AS reject_reason
  FROM s
)
SELECT path, line_no,
  CASE WHEN reject_reason IS NULL THEN f[1] END AS or_id,
  CASE WHEN reject_reason IS NULL THEN f[2] END AS pay_equipment,
  CASE WHEN reject_reason IS NULL THEN CAST(f[3] AS BIGINT) END AS ts,
  reject_reason
FROM r
"""

PAYMENT_LOG_REJECTS_SQL = f"""
SELECT 'order' AS log, o.path, o.line_no, o.reject_reason AS reason, l.line
FROM ({ORDER_LOG_SCAN_SQL}) o JOIN order_log l USING (path, line_no)
WHERE o.reject_reason IS NOT NULL
UNION ALL
SELECT 'receipt' AS log, r.path, r.line_no, r.reject_reason AS reason, l.line
FROM ({RECEIPT_LOG_SCAN_SQL}) r JOIN receipt_log l USING (path, line_no)
WHERE r.reject_reason IS NOT NULL
"""

PAY_FILTER_SQL = f"""
SELECT path, line_no, user_id, or_id, ts
FROM ({ORDER_LOG_SCAN_SQL}) o
WHERE reject_reason IS NULL AND action = 'pay'
"""

_RECEIPTS = f"""
SELECT path, line_no, or_id, pay_equipment, ts
FROM ({RECEIPT_LOG_SCAN_SQL}) r WHERE reject_reason IS NULL
"""

# Pairs with receipt time from 3 s before to 5 s after the pay, bounds included.
PAY_INTERVAL_JOIN_SQL = f"""
SELECT p.or_id, p.user_id, p.ts AS pay_ts, r.pay_equipment, r.ts AS receipt_ts,
       p.path AS pay_path, p.line_no AS pay_line_no, r.path AS receipt_path, r.line_no AS receipt_line_no
FROM ({PAY_FILTER_SQL}) p JOIN ({_RECEIPTS}) r
  ON p.or_id = r.or_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
"""

PAYMENT_OUTER_INTERVAL_JOIN_SQL = f"""
WITH p AS ({PAY_FILTER_SQL}), r AS ({_RECEIPTS}), j AS ({PAY_INTERVAL_JOIN_SQL})
SELECT * FROM j
UNION ALL
SELECT p.or_id, p.user_id, p.ts, NULL, NULL, p.path, p.line_no, NULL, NULL
FROM p WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.pay_path = p.path AND j.pay_line_no = p.line_no)
UNION ALL
SELECT r.or_id, NULL, NULL, r.pay_equipment, r.ts, NULL, NULL, r.path, r.line_no
FROM r WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.receipt_path = r.path AND j.receipt_line_no = r.line_no)
"""
