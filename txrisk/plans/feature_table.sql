-- The feature table over view `transactions`: complete rows, hour 24 repaired on the same date,
-- exact-form times, customer windows [t - N days, t], terminal frames [b - 168 - 24N, b - 169].
WITH kept AS (
    SELECT * FROM transactions
    WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
      AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
      AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL
      AND tx_fraud_scenario IS NOT NULL
), repaired AS (
    SELECT * REPLACE (
        CASE WHEN substr(tx_datetime, 12, 2) = '24'
             THEN substr(tx_datetime, 1, 11) || '00' || substr(tx_datetime, 14)
             ELSE tx_datetime END AS tx_datetime)
    FROM kept
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(tx_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(tx_datetime, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM repaired
), r AS (
    SELECT *, epoch(ts)::BIGINT AS sec, floor(epoch(ts) / 3600)::BIGINT AS bucket,
           tx_amount AS units
    FROM parsed WHERE ts IS NOT NULL
), cust AS (
    SELECT *,
        count(*) OVER w1 AS c1, sum(units) OVER w1 AS s1,
        count(*) OVER w7 AS c7, sum(units) OVER w7 AS s7,
        count(*) OVER w30 AS c30, sum(units) OVER w30 AS s30
    FROM r
    WINDOW w1 AS (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
), hours AS (
    SELECT terminal_id, bucket, count(*) AS n, sum(tx_fraud) AS f FROM r GROUP BY terminal_id, bucket
), term AS (
    SELECT terminal_id, bucket,
        coalesce(sum(n) OVER t1, 0)::BIGINT AS n1, coalesce(sum(f) OVER t1, 0)::BIGINT AS f1,
        coalesce(sum(n) OVER t7, 0)::BIGINT AS n7, coalesce(sum(f) OVER t7, 0)::BIGINT AS f7,
        coalesce(sum(n) OVER t30, 0)::BIGINT AS n30, coalesce(sum(f) OVER t30, 0)::BIGINT AS f30
    FROM hours
    WINDOW t1 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 192 PRECEDING AND 169 PRECEDING),
           t7 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 336 PRECEDING AND 169 PRECEDING),
           t30 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 888 PRECEDING AND 169 PRECEDING)
)
SELECT c.transaction_id, c.tx_datetime, c.customer_id, c.terminal_id, c.tx_amount, c.tx_time_seconds,
       c.tx_time_days, c.tx_fraud, c.tx_fraud_scenario, c.ts,
       year(c.ts)::INTEGER AS year, month(c.ts)::INTEGER AS month, day(c.ts)::INTEGER AS day,
       CASE WHEN isodow(c.ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(c.ts) <= 6 THEN 1 ELSE 0 END AS is_night,
       c.c1 AS customer_id_nb_tx_1day_window, c.s1::DOUBLE / c.c1 AS customer_id_avg_amount_1day_window,
       c.c7 AS customer_id_nb_tx_7day_window, c.s7::DOUBLE / c.c7 AS customer_id_avg_amount_7day_window,
       c.c30 AS customer_id_nb_tx_30day_window, c.s30::DOUBLE / c.c30 AS customer_id_avg_amount_30day_window,
       t.n1 AS terminal_id_nb_tx_1day_window,
       CASE WHEN t.n1 > 0 THEN t.f1::DOUBLE / t.n1 ELSE 0.0 END AS terminal_id_risk_1day_window,
       t.n7 AS terminal_id_nb_tx_7day_window,
       CASE WHEN t.n7 > 0 THEN t.f7::DOUBLE / t.n7 ELSE 0.0 END AS terminal_id_risk_7day_window,
       t.n30 AS terminal_id_nb_tx_30day_window,
       CASE WHEN t.n30 > 0 THEN t.f30::DOUBLE / t.n30 ELSE 0.0 END AS terminal_id_risk_30day_window
FROM cust c JOIN term t ON c.terminal_id = t.terminal_id AND c.bucket = t.bucket
