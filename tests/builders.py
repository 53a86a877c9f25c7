"""Small raw tables built by the tests, in the extracts' own schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from paymatch.sources.manifest import source

T0 = dt.datetime(2018, 3, 5, 10, 30, 0)


def raw_schema(name: str) -> StructType:
    type_map = {"string": "string", "bigint": "long", "double": "double", "timestamp_ntz": "timestamp_ntz"}
    from pyspark.sql.types import _parse_datatype_string
    return StructType([StructField(c, _parse_datatype_string(type_map[t]), True)
                       for c, t in source(name).columns])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = raw_schema(name)
    doubles = {f.name for f in schema.fields if f.dataType.typeName() == "double"}

    def value(r, f):
        v = r.get(f)
        return float(v) if f in doubles and v is not None else v
    data = [tuple(value(r, f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def header(order_id, status="delivered", at=T0, customer_id=None) -> dict:
    return {"order_id": order_id, "customer_id": customer_id or f"c-{order_id}",
            "order_status": status, "order_purchase_timestamp": at,
            "order_estimated_delivery_date": at + dt.timedelta(days=10)}


def line(order_id, n, price, freight, product="p1", seller="s1") -> dict:
    return {"order_id": order_id, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": T0, "price": price, "freight_value": freight}


def payment(order_id, n, kind, value, installments=1) -> dict:
    return {"order_id": order_id, "payment_sequential": n, "payment_type": kind,
            "payment_installments": installments, "payment_value": value}
