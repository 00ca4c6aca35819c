-- Requests of view `requests` validated as the service does: status, failing fields and
-- converted fields. Integers take integers, whole floats or text of either; doubles take
-- numbers or numeric text; ts takes 'yyyy-MM-dd HH:mm:ss' or ISO-8601 text. A bare NaN or
-- Infinity token is not JSON, so such a body counts as not an object.
WITH base AS (
    SELECT *, (method = 'POST' AND path = '/predict/') AS is_predict,
           coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]'), false) AS obj
    FROM requests
), raw AS (
    SELECT *,
        json_extract_string(CASE WHEN obj THEN body END, '$.transaction_id') AS s_transaction_id,
        json_extract_string(CASE WHEN obj THEN body END, '$.ts') AS s_ts,
        json_extract_string(CASE WHEN obj THEN body END, '$.tx_amount') AS s_tx_amount,
        json_extract_string(CASE WHEN obj THEN body END, '$.is_weekend') AS s_is_weekend,
        json_extract_string(CASE WHEN obj THEN body END, '$.is_night') AS s_is_night,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_nb_tx_1day_window') AS s_c1,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_avg_amount_1day_window') AS s_ca1,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_nb_tx_7day_window') AS s_c7,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_avg_amount_7day_window') AS s_ca7,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_nb_tx_30day_window') AS s_c30,
        json_extract_string(CASE WHEN obj THEN body END, '$.customer_id_avg_amount_30day_window') AS s_ca30,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_nb_tx_1day_window') AS s_t1,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_risk_1day_window') AS s_tr1,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_nb_tx_7day_window') AS s_t7,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_risk_7day_window') AS s_tr7,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_nb_tx_30day_window') AS s_t30,
        json_extract_string(CASE WHEN obj THEN body END, '$.terminal_id_risk_30day_window') AS s_tr30,
        json_extract_string(CASE WHEN obj THEN body END, '$.tx_fraud') AS s_tx_fraud
    FROM base
), conv AS (
    SELECT request_id, ts, method, path, is_predict, obj,
        {int:s_transaction_id} AS f_transaction_id,
        coalesce(try_strptime(s_ts, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(s_ts, '%Y-%m-%dT%H:%M:%SZ'),
                 try_strptime(s_ts, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(s_ts, '%Y-%m-%dT%H:%M:%S'),
                 CASE WHEN regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      THEN try_strptime(s_ts, '%Y-%m-%d %H:%M:%S') END) AS f_ts,
        try_cast(s_tx_amount AS DOUBLE) AS f_tx_amount,
        {int:s_is_weekend} AS f_is_weekend, {int:s_is_night} AS f_is_night,
        {int:s_c1} AS f_customer_id_nb_tx_1day_window, try_cast(s_ca1 AS DOUBLE) AS f_customer_id_avg_amount_1day_window,
        {int:s_c7} AS f_customer_id_nb_tx_7day_window, try_cast(s_ca7 AS DOUBLE) AS f_customer_id_avg_amount_7day_window,
        {int:s_c30} AS f_customer_id_nb_tx_30day_window, try_cast(s_ca30 AS DOUBLE) AS f_customer_id_avg_amount_30day_window,
        {int:s_t1} AS f_terminal_id_nb_tx_1day_window, try_cast(s_tr1 AS DOUBLE) AS f_terminal_id_risk_1day_window,
        {int:s_t7} AS f_terminal_id_nb_tx_7day_window, try_cast(s_tr7 AS DOUBLE) AS f_terminal_id_risk_7day_window,
        {int:s_t30} AS f_terminal_id_nb_tx_30day_window, try_cast(s_tr30 AS DOUBLE) AS f_terminal_id_risk_30day_window,
        {int:s_tx_fraud} AS f_tx_fraud
    FROM raw
), checked AS (
    SELECT *,
        CASE WHEN NOT obj THEN ['body'] ELSE list_sort(list_filter([
            CASE WHEN f_transaction_id IS NULL THEN 'transaction_id' END,
            CASE WHEN f_ts IS NULL THEN 'ts' END,
            CASE WHEN f_tx_amount IS NULL THEN 'tx_amount' END,
            CASE WHEN f_is_weekend IS NULL THEN 'is_weekend' END,
            CASE WHEN f_is_night IS NULL THEN 'is_night' END,
            CASE WHEN f_customer_id_nb_tx_1day_window IS NULL THEN 'customer_id_nb_tx_1day_window' END,
            CASE WHEN f_customer_id_avg_amount_1day_window IS NULL THEN 'customer_id_avg_amount_1day_window' END,
            CASE WHEN f_customer_id_nb_tx_7day_window IS NULL THEN 'customer_id_nb_tx_7day_window' END,
            CASE WHEN f_customer_id_avg_amount_7day_window IS NULL THEN 'customer_id_avg_amount_7day_window' END,
            CASE WHEN f_customer_id_nb_tx_30day_window IS NULL THEN 'customer_id_nb_tx_30day_window' END,
            CASE WHEN f_customer_id_avg_amount_30day_window IS NULL THEN 'customer_id_avg_amount_30day_window' END,
            CASE WHEN f_terminal_id_nb_tx_1day_window IS NULL THEN 'terminal_id_nb_tx_1day_window' END,
            CASE WHEN f_terminal_id_risk_1day_window IS NULL THEN 'terminal_id_risk_1day_window' END,
            CASE WHEN f_terminal_id_nb_tx_7day_window IS NULL THEN 'terminal_id_nb_tx_7day_window' END,
            CASE WHEN f_terminal_id_risk_7day_window IS NULL THEN 'terminal_id_risk_7day_window' END,
            CASE WHEN f_terminal_id_nb_tx_30day_window IS NULL THEN 'terminal_id_nb_tx_30day_window' END,
            CASE WHEN f_terminal_id_risk_30day_window IS NULL THEN 'terminal_id_risk_30day_window' END,
            CASE WHEN f_tx_fraud IS NULL THEN 'tx_fraud' END], lambda x: x IS NOT NULL)) END AS bad
    FROM conv
)
SELECT *,
    CASE WHEN is_predict THEN CASE WHEN len(bad) = 0 THEN 200 ELSE 422 END
         WHEN method = 'GET' AND path IN ('/', '/metrics') THEN 200 END::INTEGER AS status,
    CASE WHEN is_predict THEN bad END AS bad_fields
FROM checked
