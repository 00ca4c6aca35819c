"""Reference SQL for the jobs, written against views named after the input tables.

Each statement says independently what a job returns; tests run them on DuckDB and
compare. Jobs over the feature table reuse the feature table statement as a
``features`` relation, and request-log jobs reuse the validation statement as
``validated``.
"""

from __future__ import annotations

from txrisk.plans.sql import load

RAW_COLUMNS_SQL = (
    "transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days, "
    "tx_fraud, tx_fraud_scenario"
)
FEATURE_COLUMNS_SQL = (
    RAW_COLUMNS_SQL + ", ts, year, month, day, is_weekend, is_night, "
    "customer_id_nb_tx_1day_window, customer_id_avg_amount_1day_window, customer_id_nb_tx_7day_window, "
    "customer_id_avg_amount_7day_window, customer_id_nb_tx_30day_window, customer_id_avg_amount_30day_window, "
    "terminal_id_nb_tx_1day_window, terminal_id_risk_1day_window, terminal_id_nb_tx_7day_window, "
    "terminal_id_risk_7day_window, terminal_id_nb_tx_30day_window, terminal_id_risk_30day_window"
)
MODEL_FEATURES_SQL = (
    "tx_amount, is_weekend, is_night, customer_id_nb_tx_1day_window, customer_id_avg_amount_1day_window, "
    "customer_id_nb_tx_7day_window, customer_id_avg_amount_7day_window, customer_id_nb_tx_30day_window, "
    "customer_id_avg_amount_30day_window, terminal_id_nb_tx_1day_window, terminal_id_risk_1day_window, "
    "terminal_id_nb_tx_7day_window, terminal_id_risk_7day_window, terminal_id_nb_tx_30day_window, "
    "terminal_id_risk_30day_window"
)

COMPLETE_ROW = (
    "transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND terminal_id IS NOT NULL "
    "AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL "
    "AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL"
)
REPAIRED_TIME = (
    "CASE WHEN substr(tx_datetime, 12, 2) = '24' THEN substr(tx_datetime, 1, 11) || '00' || substr(tx_datetime, 14) "
    "ELSE tx_datetime END"
)


def parsed_time(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def lenient_int(s: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '\\s*[-+]?\\d+\\s*') THEN try_cast(trim({s}) AS BIGINT) END, "
        f"CASE WHEN isfinite(try_cast({s} AS DOUBLE)) AND try_cast({s} AS DOUBLE) = floor(try_cast({s} AS DOUBLE)) "
        f"THEN try_cast(try_cast({s} AS DOUBLE) AS BIGINT) END)"
    )


def _expand_ints(sql: str) -> str:
    out, i = [], 0
    while True:
        j = sql.find("{int:", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        k = sql.index("}", j)
        out.append(sql[i:j])
        out.append(lenient_int(sql[j + 5:k]))
        i = k + 1


FEATURE_TABLE = load("feature_table")
REQUEST_VALIDATION = _expand_ints(load("request_validation"))


def over_features(body: str) -> str:
    return f"WITH features AS ({FEATURE_TABLE}) {body}"


def over_validated(body: str) -> str:
    return f"WITH validated AS ({REQUEST_VALIDATION}) {body}"


# The rule scorecards: margin, fraud probability and prediction.
LATEST_MARGIN = "(-7.0 + 0.03125 * tx_amount + 8.0 * terminal_id_risk_7day_window)"
STAGING_MARGIN = "(-7.0 + 0.03125 * tx_amount)"


def scored(margin: str = LATEST_MARGIN, where: str = "ts BETWEEN TIMESTAMP '2019-10-28' AND TIMESTAMP '2019-11-05'") -> str:
    return (
        f"SELECT *, 1.0 / (1.0 + exp(-{margin})) AS probability, "
        f"CASE WHEN {margin} > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM features WHERE {where}"
    )


CONFUSION = (
    "count_if(tx_fraud = 1 AND prediction = 1.0) AS tp, count_if(tx_fraud = 0 AND prediction = 1.0) AS fp, "
    "count_if(tx_fraud = 1 AND prediction = 0.0) AS fn, count_if(tx_fraud = 0 AND prediction = 0.0) AS tn, "
    "count(*) AS n_rows"
)
ROC = (
    "(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END) / 2"
)
RECALL = "CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END"

COUNT_ROWS = "SELECT count(*) AS n_rows FROM transactions"

MISSING_VALUE_PROFILE = (
    "SELECT count_if(transaction_id IS NULL) AS transaction_id, count_if(tx_datetime IS NULL) AS tx_datetime, "
    "count_if(customer_id IS NULL) AS customer_id, count_if(terminal_id IS NULL) AS terminal_id, "
    "count_if(tx_amount IS NULL OR isnan(tx_amount)) AS tx_amount, count_if(tx_time_seconds IS NULL) AS tx_time_seconds, "
    "count_if(tx_time_days IS NULL) AS tx_time_days, count_if(tx_fraud IS NULL) AS tx_fraud, "
    "count_if(tx_fraud_scenario IS NULL) AS tx_fraud_scenario FROM transactions"
)

CLEANING_AUDIT = (
    f"WITH t AS (SELECT ({COMPLETE_ROW}) AS complete, {REPAIRED_TIME} AS repaired FROM transactions) "
    f"SELECT count(*) AS rows_in, count_if(complete) AS rows_kept, count_if(NOT complete) AS rows_dropped, "
    f"count_if(complete AND ({parsed_time('repaired')}) IS NULL) AS rows_bad_time FROM t"
)

DROP_INCOMPLETE_ROWS = f"SELECT {RAW_COLUMNS_SQL} FROM transactions WHERE {COMPLETE_ROW}"

DERIVE_TIME_COLUMNS = (
    f"WITH t AS (SELECT transaction_id, tx_datetime, {REPAIRED_TIME} AS repaired FROM transactions "
    f"WHERE tx_datetime IS NOT NULL), p AS (SELECT *, {parsed_time('repaired')} AS ts FROM t) "
    "SELECT transaction_id, tx_datetime, repaired, ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, "
    "day(ts)::INTEGER AS day, CASE WHEN ts IS NULL THEN NULL WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend, "
    "CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) <= 6 THEN 1 ELSE 0 END AS is_night FROM p"
)

FEATURE_REJECTS = (
    f"WITH t AS (SELECT *, {REPAIRED_TIME} AS repaired FROM transactions WHERE {COMPLETE_ROW}) "
    "SELECT transaction_id, tx_datetime, repaired, customer_id, terminal_id, tx_amount, tx_time_seconds, "
    f"tx_time_days, tx_fraud, tx_fraud_scenario FROM t WHERE ({parsed_time('repaired')}) IS NULL"
)

LABEL_COUNTS = "SELECT tx_fraud, tx_fraud_scenario, count(*) AS n FROM transactions GROUP BY ALL"

USABLE_ROWS = (
    f"WITH k AS (SELECT * REPLACE ({REPAIRED_TIME} AS tx_datetime) FROM transactions WHERE {COMPLETE_ROW}), "
    f"u AS (SELECT *, {parsed_time('tx_datetime')} AS ts FROM k) "
)

TERMINAL_HOUR_COUNTS = (
    USABLE_ROWS + "SELECT terminal_id, floor(epoch(ts) / 3600)::BIGINT AS bucket, count(*) AS n_tx, "
    "sum(tx_fraud)::BIGINT AS n_fraud FROM u WHERE ts IS NOT NULL GROUP BY ALL"
)

TERMINAL_TRAILING_LABEL_TOTALS = (
    USABLE_ROWS
    + ", r AS (SELECT transaction_id, terminal_id, ts, floor(epoch(ts) / 3600)::BIGINT AS bucket, tx_fraud FROM u "
    "WHERE ts IS NOT NULL), h AS (SELECT terminal_id, bucket, count(*) AS n, sum(tx_fraud) AS f FROM r GROUP BY ALL), "
    "w AS (SELECT terminal_id, bucket, "
    "sum(f) OVER d0 AS fd, sum(n) OVER d0 AS nd, sum(f) OVER d1 AS f1, sum(n) OVER d1 AS n1, "
    "sum(f) OVER d7 AS f7, sum(n) OVER d7 AS n7, sum(f) OVER d30 AS f30, sum(n) OVER d30 AS n30 FROM h "
    "WINDOW d0 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 168 PRECEDING AND CURRENT ROW), "
    "d1 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 192 PRECEDING AND CURRENT ROW), "
    "d7 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 336 PRECEDING AND CURRENT ROW), "
    "d30 AS (PARTITION BY terminal_id ORDER BY bucket RANGE BETWEEN 888 PRECEDING AND CURRENT ROW)) "
    "SELECT r.transaction_id, r.terminal_id, r.ts, fd::BIGINT AS nb_fraud_delay, nd::BIGINT AS nb_tx_delay, "
    "f1::BIGINT AS nb_fraud_delay_window_1, n1::BIGINT AS nb_tx_delay_window_1, "
    "f7::BIGINT AS nb_fraud_delay_window_7, n7::BIGINT AS nb_tx_delay_window_7, "
    "f30::BIGINT AS nb_fraud_delay_window_30, n30::BIGINT AS nb_tx_delay_window_30 "
    "FROM r JOIN w USING (terminal_id, bucket)"
)

BUILD_FEATURE_TABLE = FEATURE_TABLE
CUSTOMER_SPENDING_WINDOWS = over_features(
    "SELECT transaction_id, customer_id, ts, customer_id_nb_tx_1day_window, customer_id_avg_amount_1day_window, "
    "customer_id_nb_tx_7day_window, customer_id_avg_amount_7day_window, customer_id_nb_tx_30day_window, "
    "customer_id_avg_amount_30day_window FROM features"
)
TERMINAL_DELAYED_RISK = over_features(
    "SELECT transaction_id, terminal_id, ts, terminal_id_nb_tx_1day_window, terminal_id_risk_1day_window, "
    "terminal_id_nb_tx_7day_window, terminal_id_risk_7day_window, terminal_id_nb_tx_30day_window, "
    "terminal_id_risk_30day_window FROM features"
)
INCREMENTAL_FEATURE_REFRESH = over_features(
    f"SELECT {FEATURE_COLUMNS_SQL} FROM features WHERE ts >= TIMESTAMP '2019-11-01'"
)
EXPORT_FEATURE_TABLE = over_features(f"SELECT {FEATURE_COLUMNS_SQL} FROM features")
ORDER_BY_TIME = (
    USABLE_ROWS + "SELECT row_number() OVER (ORDER BY ts, transaction_id, tx_amount) AS position, transaction_id, "
    "ts, tx_amount FROM u WHERE ts IS NOT NULL"
)
PREVIEW_ROWS = over_features(
    f"SELECT row_number() OVER (ORDER BY ts, transaction_id, tx_amount) AS position, {FEATURE_COLUMNS_SQL} "
    "FROM features ORDER BY ts, transaction_id, tx_amount LIMIT 20"
)
READ_ONE_DAY = over_features(
    f"SELECT * EXCLUDE (year, month, day) FROM features WHERE year = 2019 AND month = 11 AND day = 10"
)
SELECT_PERIOD = over_features(
    f"SELECT {FEATURE_COLUMNS_SQL} FROM features WHERE ts BETWEEN TIMESTAMP '2019-10-28' AND TIMESTAMP '2019-11-05'"
)
ASSIGN_SPLIT_PERIODS = over_features(
    "SELECT transaction_id, ts, tx_fraud, CASE "
    "WHEN ts BETWEEN TIMESTAMP '2019-09-21' AND TIMESTAMP '2019-10-13' THEN 'train' "
    "WHEN ts BETWEEN TIMESTAMP '2019-10-21' AND TIMESTAMP '2019-10-27' THEN 'test' "
    "WHEN ts BETWEEN TIMESTAMP '2019-10-28' AND TIMESTAMP '2019-11-05' THEN 'validation' END AS split "
    "FROM features WHERE split IS NOT NULL"
)
SELECT_RECENT_DAYS = over_features(
    f"SELECT {FEATURE_COLUMNS_SQL} FROM features WHERE ts > (SELECT max(ts) FROM features) - INTERVAL 7 DAY"
)
FEATURE_VECTOR = over_features(
    "SELECT transaction_id, tx_fraud, [" + ", ".join(f"{c}::DOUBLE" for c in MODEL_FEATURES_SQL.split(", "))
    + "] AS features FROM features"
)
SCORE_FEATURE_TABLE = over_features(
    f"SELECT transaction_id, ts, tx_fraud, probability, prediction FROM ({scored()})"
)
BALANCED_ACCURACY_ROC = over_features(f"SELECT {ROC} AS roc FROM (SELECT {CONFUSION} FROM ({scored()}))")
FRAUD_RECALL = over_features(
    "SELECT frauds, hits, CASE WHEN frauds > 0 THEN 100.0 * hits / frauds END AS recall_pct FROM ("
    f"SELECT count_if(tx_fraud = 1) AS frauds, count_if(tx_fraud = 1 AND prediction = 1.0) AS hits FROM ({scored()}))"
)
ACCEPTANCE_METRICS = over_features(
    "SELECT tp, fp, fn, tn, precision, fp_share, fn_share, "
    "coalesce(precision >= 0.95 AND fp_share < 0.05 AND fn_share <= 0.02, false) AS passes FROM ("
    "SELECT tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision, "
    "CASE WHEN n_rows > 0 THEN fp::DOUBLE / n_rows END AS fp_share, "
    f"CASE WHEN n_rows > 0 THEN fn::DOUBLE / n_rows END AS fn_share FROM (SELECT {CONFUSION} FROM ({scored()})))"
)
PLAIN_ACCURACY = over_features(
    f"SELECT avg(CASE WHEN prediction = tx_fraud THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({scored()})"
)
COMPARE_MODELS = over_features(
    f"SELECT model, n_rows, {ROC} AS roc, {RECALL} AS recall_pct FROM ("
    f"SELECT 'latest' AS model, {CONFUSION} FROM ({scored(LATEST_MARGIN)}) UNION ALL "
    f"SELECT 'staging' AS model, {CONFUSION} FROM ({scored(STAGING_MARGIN)}))"
)
PROMOTION_VERDICT = (
    f"WITH features AS ({FEATURE_TABLE}), c AS ({COMPARE_MODELS[len(f'WITH features AS ({FEATURE_TABLE}) '):]}) "
    "SELECT coalesce(l.roc > s.roc AND l.recall_pct > s.recall_pct, false) AS promote, l.roc - s.roc AS roc_gain, "
    "l.recall_pct - s.recall_pct AS recall_gain FROM c l, c s WHERE l.model = 'latest' AND s.model = 'staging'"
)
MONTHLY_MISSED_FRAUD_LOSS = over_features(
    "SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, "
    "coalesce(sum(CASE WHEN tx_fraud = 1 AND prediction = 0.0 THEN round(tx_amount * 100)::BIGINT END), 0)::DOUBLE "
    "/ 100.0 AS missed_amount, count_if(tx_fraud = 1 AND prediction = 0.0) AS n_missed, "
    "coalesce(sum(CASE WHEN tx_fraud = 1 AND prediction = 0.0 THEN round(tx_amount * 100)::BIGINT END), 0)::DOUBLE "
    f"/ 100.0 > 500000 AS over_cap FROM ({scored(where='true')}) GROUP BY ALL"
)
MISSED_FRAUD_BY_SCENARIO = over_features(
    "SELECT tx_fraud_scenario, count(*) AS frauds, count_if(prediction = 0.0) AS missed, "
    "coalesce(sum(CASE WHEN prediction = 0.0 THEN round(tx_amount * 100)::BIGINT END), 0)::DOUBLE / 100.0 "
    "AS missed_amount, 100.0 * count_if(prediction = 0.0) / count(*) AS missed_pct "
    f"FROM ({scored()}) WHERE tx_fraud = 1 GROUP BY ALL"
)
MODEL_SAVE_LOAD = over_features(
    f"SELECT transaction_id, prediction AS prediction_before, prediction AS prediction_after FROM ({scored()})"
)


# Landed lines parsed with the fixed schema.
YIELDING_LINES = "line <> '' AND NOT starts_with(line, '#')"


def _field(k: int) -> str:
    raw = f"trim(coalesce(f[{k}], ''))"
    unquoted = f"CASE WHEN len({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') " \
               f"THEN trim({raw}[2:-2]) ELSE {raw} END"
    return f"nullif({unquoted}, '')"


def _int_field(k: int, sql_type: str) -> str:
    """Integer fields take integer text only (no fraction)."""
    return f"CASE WHEN regexp_full_match({_field(k)}, '[-+]?\\d+') THEN try_cast({_field(k)} AS {sql_type}) END"


PARSE_LANDING_LINES = (
    f"WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM landing_lines WHERE {YIELDING_LINES}) "
    f"SELECT file_name, line_no, {_int_field(1, 'BIGINT')} AS transaction_id, {_field(2)} AS tx_datetime, "
    f"{_int_field(3, 'BIGINT')} AS customer_id, {_int_field(4, 'BIGINT')} AS terminal_id, "
    f"try_cast({_field(5)} AS DOUBLE) AS tx_amount, {_int_field(6, 'BIGINT')} AS tx_time_seconds, "
    f"{_int_field(7, 'INTEGER')} AS tx_time_days, {_int_field(8, 'INTEGER')} AS tx_fraud, "
    f"{_int_field(9, 'INTEGER')} AS tx_fraud_scenario FROM l"
)

_FAULTS = ", ".join(
    f"CASE WHEN {c} IS NULL{extra} THEN '{c}' END"
    for c, extra in ((c, {
        "tx_amount": " OR isnan(tx_amount)", "tx_datetime": f" OR ({parsed_time(f'({REPAIRED_TIME})')}) IS NULL"
    }.get(c, "")) for c in RAW_COLUMNS_SQL.split(", "))
)
UNUSABLE_LINES = (
    f"SELECT * FROM (SELECT file_name, line_no, line, list_filter([{_FAULTS}], lambda x: x IS NOT NULL) AS bad_fields "
    f"FROM ({PARSE_LANDING_LINES}) JOIN landing_lines USING (file_name, line_no)) WHERE len(bad_fields) > 0"
)

STORE_FILES = "SELECT DISTINCT name, path, length FROM file_listing WHERE store = '{store}'"
LIST_STORE_FILES = (
    "SELECT row_number() OVER (ORDER BY name) AS position, name, path, length FROM ("
    + STORE_FILES.format(store="landing") + ")"
)
PENDING = (
    "WITH landing AS (" + STORE_FILES.format(store="landing") + "), "
    "ingested AS (SELECT DISTINCT name FROM file_listing WHERE store = 'ingested'), "
    "pending AS (SELECT * FROM landing WHERE name NOT IN (SELECT name FROM ingested)), "
    f"yielded AS (SELECT file_name AS name, count(*) AS n_rows FROM landing_lines WHERE {YIELDING_LINES} GROUP BY ALL) "
)
PENDING_FILES = PENDING + "SELECT row_number() OVER (ORDER BY name) AS rank, name, path, length FROM pending"
INGEST_UNTIL_CAUGHT_UP = (
    PENDING + "SELECT row_number() OVER (ORDER BY name) AS run, name AS file_name, coalesce(n_rows, 0) AS n_rows "
    "FROM pending LEFT JOIN yielded USING (name)"
)
INGEST_NEXT_FILE = (
    f"SELECT * FROM ({PARSE_LANDING_LINES}) WHERE file_name = (" + PENDING + "SELECT min(name) FROM pending)"
)
INGEST_BACKFILL = (
    "WITH landing AS (" + STORE_FILES.format(store="landing") + "), "
    "ingested AS (SELECT DISTINCT name, length FROM file_listing WHERE store = 'ingested'), "
    f"yielded AS (SELECT file_name AS name, count(*) AS n_rows FROM landing_lines WHERE {YIELDING_LINES} GROUP BY ALL), "
    "todo AS (SELECT l.name, l.length, CASE WHEN i.name IS NULL THEN 'missing' WHEN i.length <> l.length "
    "THEN 'changed' END AS reason FROM landing l LEFT JOIN ingested i USING (name)) "
    "SELECT name, length, reason, coalesce(n_rows, 0) AS n_rows FROM todo LEFT JOIN yielded USING (name) "
    "WHERE reason IS NOT NULL"
)

# Topic messages.
# A bare NaN or Infinity token is not JSON; such values count as undecodable.
_IS_OBJECT = (
    "coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' "
    "AND NOT regexp_matches(v, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}\\]]'), false)"
)
_VALID = "CASE WHEN obj THEN v END"


def _json_int(field: str, sql_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN obj AND json_type({_VALID}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string({_VALID}, '$.{field}') AS {sql_type}) END"
    )


def _json_double(field: str) -> str:
    x = f"try_cast(json_extract_string({_VALID}, '$.{field}') AS DOUBLE)"
    return (
        f"CASE WHEN obj AND json_type({_VALID}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({x}) "
        f"THEN {x} END"
    )


def _json_time(field: str) -> str:
    s = f"json_extract_string({_VALID}, '$.{field}')"
    return (
        f"CASE WHEN obj AND json_type({_VALID}, '$.{field}') = 'VARCHAR' THEN coalesce("
        f"try_strptime({s}, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ'), "
        f"try_strptime({s}, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime({s}, '%Y-%m-%dT%H:%M:%S'), "
        f"{parsed_time(s)}) END"
    )


_MESSAGE_FIELDS_SQL = ", ".join(
    [_json_int("transaction_id", "BIGINT") + " AS transaction_id", _json_time("ts") + " AS ts"]
    + [
        (_json_int(c) if c in ("is_weekend", "is_night") or "_nb_tx_" in c else _json_double(c)) + f" AS {c}"
        for c in MODEL_FEATURES_SQL.split(", ")
    ]
    + [_json_int("tx_fraud") + " AS tx_fraud"]
)

DECODED_PAYMENTS = (
    "WITH m AS (SELECT \"partition\", \"offset\", decode(key) AS key, decode(value) AS v FROM messages "
    f"WHERE topic = 'transactions'), o AS (SELECT *, {_IS_OBJECT} AS obj FROM m), "
    f"d AS (SELECT \"partition\", \"offset\", key, obj, {_MESSAGE_FIELDS_SQL} FROM o) "
)
DECODE_TRANSACTION_MESSAGES = (
    DECODED_PAYMENTS + "SELECT \"partition\", \"offset\", transaction_id, ts, "
    + MODEL_FEATURES_SQL + ", tx_fraud FROM d"
)
QUARANTINE_BAD_MESSAGES = (
    DECODED_PAYMENTS + "SELECT \"partition\", \"offset\", key, CASE WHEN NOT obj THEN 'bad_value' ELSE 'bad_feature' "
    "END AS reason FROM d WHERE NOT obj OR "
    + " OR ".join(f"{c} IS NULL OR isnan({c}::DOUBLE)" for c in MODEL_FEATURES_SQL.split(", "))
)

DECODE_RESULT_MESSAGES = (
    "WITH m AS (SELECT \"partition\", \"offset\", decode(key) AS key, decode(value) AS v FROM messages "
    f"WHERE topic = 'results'), o AS (SELECT *, {_IS_OBJECT} AS obj FROM m) "
    "SELECT \"partition\", \"offset\", key, "
    + _json_int("transaction_id", "BIGINT") + " AS transaction_id, " + _json_time("ts") + " AS ts, "
    + _json_int("tx_fraud") + " AS tx_fraud, "
    f"CASE WHEN obj AND json_type({_VALID}, '$.probability.values') = 'ARRAY' "
    f"THEN try_cast(json_extract({_VALID}, '$.probability.values') AS DOUBLE[]) END AS probability, "
    f"CASE WHEN obj AND json_type({_VALID}, '$.prediction') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN try_cast(json_extract_string({_VALID}, '$.prediction') AS DOUBLE) END AS prediction FROM o"
)
RESULT_MESSAGE_COUNTS = (
    "SELECT topic, \"partition\", count(*) AS n_messages, min(\"offset\") AS min_offset, "
    "max(\"offset\") AS max_offset FROM messages GROUP BY ALL"
)

# The request log.
_REQUEST_MARGIN = "(-7.0 + 0.03125 * f_tx_amount + 8.0 * f_terminal_id_risk_7day_window)"
VALIDATE_REQUESTS = over_validated("SELECT request_id, ts, path, status, bad_fields FROM validated")
SCORE_REQUESTS = over_validated(
    "SELECT request_id, ts, status, CASE WHEN status = 200 THEN "
    f"CASE WHEN {_REQUEST_MARGIN} > 0 THEN 1.0 ELSE 0.0 END END AS prediction FROM validated WHERE is_predict"
)
_INTERVAL = "time_bucket(INTERVAL 12 HOUR, ts, TIMESTAMPTZ '2019-01-01 00:00:00+00')"
_PER_INTERVAL = (
    f"SELECT {_INTERVAL} AS window_start, {_INTERVAL} + INTERVAL 12 HOUR AS window_end, "
    f"count_if(is_predict AND status = 200 AND {_REQUEST_MARGIN} > 0) AS n_fraud, "
    "count_if(status = 422) AS n_rejects FROM validated WHERE status IS NOT NULL GROUP BY ALL"
)
FRAUD_PREDICTIONS_PER_INTERVAL = over_validated(
    "SELECT window_start, window_end, n_fraud, sum(n_fraud) OVER (ORDER BY window_start)::BIGINT AS running_total "
    f"FROM ({_PER_INTERVAL})"
)
STREAM_FRAUD_PER_INTERVAL = over_validated(f"SELECT window_start, window_end, n_fraud FROM ({_PER_INTERVAL})")
REJECTS_PER_INTERVAL = over_validated(f"SELECT window_start, window_end, n_rejects FROM ({_PER_INTERVAL})")
REJECT_ALERT = over_validated(
    f"SELECT window_start, window_end, n_rejects FROM ({_PER_INTERVAL}) WHERE n_rejects > 10"
)
REQUESTS_BY_PATH_STATUS = over_validated(
    "SELECT path, status, count(*) AS n FROM validated WHERE status IS NOT NULL GROUP BY ALL"
)

THRESHOLD_CHOICE = over_features(
    "SELECT *, coalesce(fp_share < 0.05, false) AND row_number() OVER (ORDER BY coalesce(fp_share < 0.05, false) DESC, "
    "fn, threshold_pct DESC) = 1 AS chosen FROM (SELECT *, "
    "coalesce(precision >= 0.95 AND fp_share < 0.05 AND fn_share <= 0.02, false) AS passes FROM ("
    "SELECT threshold_pct, tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision, "
    "CASE WHEN n > 0 THEN fp::DOUBLE / n END AS fp_share, CASE WHEN n > 0 THEN fn::DOUBLE / n END AS fn_share FROM ("
    "SELECT t AS threshold_pct, count_if(tx_fraud = 1 AND probability > t / 100.0::DOUBLE) AS tp, "
    "count_if(tx_fraud = 0 AND probability > t / 100.0::DOUBLE) AS fp, "
    "count_if(tx_fraud = 1 AND probability <= t / 100.0::DOUBLE) AS fn, "
    "count_if(tx_fraud = 0 AND probability <= t / 100.0::DOUBLE) AS tn, count(probability) AS n "
    f"FROM range(100) AS r(t) LEFT JOIN ({scored()}) ON true GROUP BY t)))"
)
REVIEW_QUEUE = over_features(
    "SELECT ts::DATE AS review_date, row_number() OVER (PARTITION BY ts::DATE ORDER BY abs(probability - 0.5), "
    "transaction_id) AS position, transaction_id, ts, probability FROM ("
    f"SELECT * FROM ({scored()}) QUALIFY row_number() OVER (PARTITION BY ts::DATE, transaction_id "
    "ORDER BY abs(probability - 0.5), ts, probability) = 1) "
    "QUALIFY position <= 100"
)
TERMINAL_RISK_BY_DAY = over_features(
    "SELECT d.*, "
    + ", ".join(
        f"count(f.ts) FILTER (WHERE {w}) AS terminal_id_nb_tx_{n}day_window, "
        f"coalesce(avg(f.tx_fraud) FILTER (WHERE {w}), 0.0) AS terminal_id_risk_{n}day_window"
        for n in (1, 7, 30)
        for w in [f"f.ts::DATE BETWEEN d.tx_date - {n + 7} AND d.tx_date - 8"]
    )
    + " FROM (SELECT terminal_id, ts::DATE AS tx_date, count(*) AS n_tx, sum(tx_fraud) AS n_fraud FROM features "
    "GROUP BY ALL) d LEFT JOIN features f ON f.terminal_id = d.terminal_id AND f.ts::DATE BETWEEN d.tx_date - 37 "
    "AND d.tx_date - 8 GROUP BY ALL"
)
SCORING_RECONCILIATION = (
    f"WITH rejected AS ({QUARANTINE_BAD_MESSAGES}), k AS (SELECT decode(m.key) AS key, m.topic = 'transactions' AS sent, "
    "m.timestamp AS seen, r.reason IS NULL AS good FROM messages m LEFT JOIN rejected r ON m.topic = 'transactions' AND "
    "r.partition = m.partition AND r.offset = m.offset WHERE m.key IS NOT NULL AND m.topic IN ('transactions', 'results')) "
    "SELECT key, count_if(sent) AS n_sent, count_if(NOT sent) AS n_results, min(seen) FILTER (WHERE sent) AS first_sent, "
    "min(seen) FILTER (WHERE NOT sent) AS first_result, "
    "(epoch_us(min(seen) FILTER (WHERE NOT sent)) - epoch_us(min(seen) FILTER (WHERE sent))) / 1e6 AS delay_seconds, "
    "CASE WHEN count_if(sent) = 0 THEN 'unknown' WHEN count_if(NOT sent) > 0 THEN 'scored' "
    "WHEN count_if(sent AND good) > 0 THEN 'lost' ELSE 'rejected' END AS state FROM k GROUP BY key"
)


def _served(entity: str, value: str, age: str, least: int, per_day: int) -> str:
    frames = ", ".join(
        f"count(*) FILTER (age <= {least // per_day * per_day + n * per_day}) AS nb_tx_{n}day, "
        f"coalesce(sum({value}) FILTER (age <= {least // per_day * per_day + n * per_day}), 0)::DOUBLE AS total_{n}day"
        for n in (1, 7, 30)
    )
    return (
        f"SELECT '{entity}' AS entity, {entity}_id AS entity_id, {frames} FROM (SELECT *, {age} AS age FROM features) "
        f"WHERE age BETWEEN {least} AND {least // per_day * per_day + 30 * per_day} GROUP BY ALL"
    )


_AS_OF = "epoch(TIMESTAMP '2019-11-15 12:30:00')::BIGINT"
SERVING_FEATURES = over_features(
    _served("customer", "tx_amount", f"{_AS_OF} - epoch(ts)::BIGINT", 0, 86400) + " UNION ALL "
    + _served("terminal", "tx_fraud", f"{_AS_OF} // 3600 - floor(epoch(ts) / 3600)::BIGINT", 169, 24)
)
