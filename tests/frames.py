"""Small hand-made payment frames for edge-case tests (all values made up)."""

import datetime as dt

from txmon.schema import PAYMENT_SCHEMA

T0 = dt.datetime(2024, 1, 1, 9, 0)


def payments(spark, rows):
    """Rows as dicts; missing columns are null, ``txn_id`` defaults to the
    position and ``timestamp`` to one minute apart."""
    full = []
    for i, r in enumerate(rows):
        base = {c.name: None for c in PAYMENT_SCHEMA.fields}
        base.update({"txn_id": i, "timestamp": T0 + dt.timedelta(minutes=i), "from_account": "A", "from_bank": 1,
                     "payment_currency": "US Dollar", "receiving_currency": "US Dollar", "is_laundering": 0,
                     "payment_format": "ACH"})
        base.update(r)
        full.append(tuple(base[c.name] for c in PAYMENT_SCHEMA.fields))
    return spark.createDataFrame(full, PAYMENT_SCHEMA)
