"""Small tables built inside tests."""

from __future__ import annotations

import datetime as dt

from txrisk.schemas import MESSAGE_FIELDS, RAW_SCHEMA

EPOCH_2019_08_22 = dt.datetime(2019, 8, 22)


def text_time(seconds: int) -> str:
    return (EPOCH_2019_08_22 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def raw_rows(spark, rows):
    """Raw payments from (id, seconds, customer, terminal, amount, fraud) tuples."""
    full = [
        (i, text_time(s), c, t, a, s, s // 86400, f, 1 if f else 0)
        for (i, s, c, t, a, f) in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMA)


def payment_body(**overrides) -> dict:
    """A complete scoring-request body; field values are invented for the test."""
    body = {name: 1 for name in MESSAGE_FIELDS}
    body.update(
        transaction_id=126321480, ts="2019-11-10 00:02:19", tx_amount=32.7,
        customer_id_avg_amount_1day_window=40.3425, terminal_id_risk_7day_window=1.0,
    )
    body.update(overrides)
    return body
