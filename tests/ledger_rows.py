"""Small ledgers and amounts for the tests."""

from datetime import timedelta
from decimal import Decimal

from ledgerlens.sources.ledger import Ledger, conform
from ledgerlens.sources.schemas import LEDGER_SCHEMAS


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def make_ledger(spark, clients=(), projects=(), invoices=(), work=()):
    """A ledger from lists of dicts; missing columns get their defaults or NULL."""

    def frame(rows, table):
        schema = LEDGER_SCHEMAS[table]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return conform(spark.createDataFrame(full, schema), table)

    return Ledger(frame(clients, "client_accounts"), frame(projects, "projects"), frame(invoices, "invoices"),
                  frame(work, "unbilled_work"))


def days_before(as_of, n):
    return as_of - timedelta(days=n)
