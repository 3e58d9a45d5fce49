"""Shared fixtures: one local Spark session and a writer of small test tables."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from stockroom.sources import schemas


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment setting)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    return session


TENANTS = [
    # tenant_code, id, company_name, active
    ("acme", 1, "Acme Wholesale", True),
    ("beta", 2, "Beta Retail", True),
    ("gone", 3, "Gone Ltd", False),
    ("empty", 4, "Empty Co", True),
]

DEFAULTS = {
    "products": {"sku": None, "name": "item", "selling_price": Decimal("10.00"),
                 "cost_price": Decimal("5.00"), "current_stock": 0, "min_stock_threshold": 10,
                 "max_stock_threshold": 1000, "active": True,
                 "created_at": datetime(2024, 1, 1)},
    "buyers": {"client_code": None, "business_name": "client", "client_type": "mayorista",
               "payment_terms": 30, "active": True, "credit_limit": Decimal("0.00")},
    "invoices": {"sale_number": None, "client_id": 1, "total_amount": Decimal("100.00"),
                 "payment_status": "pagado"},
}


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write the given rows (dicts per table) as Parquet with the declared schemas.

    Tables not given are written empty; the tenant registry defaults to TENANTS.
    Returns the folder to pass to the queries.
    """
    counter = {"n": 0}

    def build(**rows) -> str:
        counter["n"] += 1
        root = tmp_path / f"tables{counter['n']}"
        for name in schemas.ALL_TABLES + schemas.RECORD_LOGS:
            schema = schemas.schema(name)
            given = rows.get(name)
            if name == "tenants" and given is None:
                given = [dict(zip(("tenant_code", "id", "company_name", "active"), t))
                         for t in TENANTS]
            records = []
            for i, r in enumerate(given or []):
                full = dict(DEFAULTS.get(name, {}))
                full.update(r)
                if name == "products" and full.get("sku") is None:
                    full["sku"] = f"SKU-{full['id']}"
                if name == "buyers" and full.get("client_code") is None:
                    full["client_code"] = f"CLI-{full['id']}"
                if name == "invoices" and full.get("sale_number") is None:
                    full["sale_number"] = f"INV-{full['id']}"
                records.append(tuple(full.get(f.name) for f in schema.fields))
            spark.createDataFrame(records, schema).write.parquet(str(root / f"{name}.parquet"))
        return str(root)

    return build
