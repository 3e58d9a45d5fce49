"""New tenants, products, clients and insights from one log of create requests.

Requests carry their values as text.  Whether one is accepted depends on earlier ones only
through keys: the first complete request for a new key wins, and a tenant must have been
opened before its records.  Both are minima of ``seq`` per key, so nothing is replayed in order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType

from stockroom.functions import clock
from stockroom.functions.ranking import rank_all
from stockroom.operators.ledger import _next_ids
from stockroom.sources import schemas, tables
from stockroom.sources.loads import BUYER_DEFAULTS, PRODUCT_DEFAULTS
from stockroom.sources.sinks import RunFolder


@dataclass(frozen=True)
class Kind:
    """What a create request of one entity needs and where it goes."""

    table: str
    key: str | None
    required: tuple[str, ...]
    defaults: dict = field(default_factory=dict)


KINDS = {
    "tenant": Kind("tenants", "tenant_code", ("company_name",),
                   {"plan": "basic", "max_users": 5, "max_products": 1000, "active": True}),
    "product": Kind("products", "sku", ("sku", "name", "cost_price", "selling_price"), PRODUCT_DEFAULTS),
    "client": Kind("buyers", "client_code", ("client_code", "business_name"), BUYER_DEFAULTS),
    "insight": Kind("insights", None, ("triggered_by", "type", "priority", "title", "description", "confidence"),
                    {"channels": ["dashboard"], "data": "{}", "status": "generated", "is_active": True}),
}
# Columns that requests cannot set.
GENERATED = ("tenant_code", "id", "insight_id", "created_at", "updated_at")


def _typed(text: Column, kind: DataType) -> Column:
    """The text as a value of the column's type; NULL if it does not convert."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, BooleanType):
        return F.when(text == "true", True).when(text == "false", False)
    if isinstance(kind, ArrayType):
        return F.from_json(text, kind)
    return text.try_cast(kind)


def _value(name: str) -> Column:
    """Text of a named field; NULL if the request does not have it."""
    return F.try_element_at(F.filter("fields", lambda x: x["field"] == name), F.lit(-1))["value"]


def _read(requests: DataFrame, kind: Kind) -> DataFrame:
    """Requests with typed columns and ``reason`` for faults of their own values."""
    columns, bad = {}, F.lit(False)
    missing = F.lit(False)
    for f in schemas.schema(kind.table).fields:
        if f.name in GENERATED:
            continue
        text = _value(f.name)
        columns[f.name] = _typed(text, f.dataType)
        bad = bad | (text.isNotNull() & columns[f.name].isNull())
        if f.name in kind.required:
            missing = missing | F.coalesce(text == "", F.lit(True))
    reason = F.when(missing, "missing_field").when(bad, "bad_value")
    return requests.select("tenant_code", "seq", "entity", reason.alias("reason"),
                           *(c.alias(n) for n, c in columns.items()))


def _first_of_key(requests: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Refuse sound requests whose key is stored or was taken by an earlier sound request."""
    keys = list(dict.fromkeys(["tenant_code", key]))
    first = requests.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min("seq").alias("_first"))
    known = stored.select(*keys).distinct().withColumn("_known", F.lit(True))
    late = F.col("_known").isNotNull() | (F.col("seq") > F.col("_first"))
    return requests.join(first, keys, "left").join(known, keys, "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & late, "duplicate").otherwise(F.col("reason"))
    ).drop("_first", "_known")


def create_requests_apply(
    spark: SparkSession, data_dir: str, *, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Open tenants and add products, clients and insights from the log of create requests.

    Returns one row per request.  Writes new snapshots of the four tables and the rejected
    requests with their reasons.
    """
    t = tables(spark, data_dir)
    run = RunFolder(spark, "create_requests_apply", out_dir)
    now = clock.ts(clock.parse_as_of(as_of))
    log = t.clean("create_requests")
    results = []

    def read(name: str) -> DataFrame:
        # Written, so that the values are converted once and not again in each later step.
        return run.write(_read(log.filter(F.col("entity") == name), KINDS[name]), f"{name}_values", ())

    def record(name: str, requests: DataFrame) -> DataFrame:
        """Write the decided requests of one entity and the table with the accepted ones."""
        kind, stored = KINDS[name], t.clean(KINDS[name].table)
        sound = requests.filter(F.col("reason").isNull())
        if name == "tenant":
            top = t.tenants().agg(F.max("id")).first()[0] or 0
            sound = rank_all(sound, [], [F.col("seq"), F.col("tenant_code")], "id").withColumn("id", F.col("id") + F.lit(top))
        else:
            sound = _next_ids(spark, data_dir, kind.table, sound, [F.col("seq")])
        requests = requests.filter(F.col("reason").isNotNull()).withColumn("id", F.lit(None).cast("bigint"))
        decided = run.write(requests.unionByName(sound.withColumn("id", F.col("id").cast("bigint"))), f"{name}_requests", ())
        new = decided.filter(F.col("reason").isNull()).withColumns(
            {c: F.coalesce(c, F.lit(v).cast(stored.schema[c].dataType)) for c, v in kind.defaults.items()}
            | {"created_at": now, "updated_at": now})
        if name == "insight":
            new = new.withColumn("insight_id", F.concat(F.lit("ins_"), F.sha2(
                F.concat_ws("|", "tenant_code", F.lit("create"), F.col("seq").cast("string")), 256)))
        run.write(stored.unionByName(new.select(*stored.columns)), kind.table, () if name == "tenant" else ("tenant_code",))
        record_id = F.lit(None).cast("bigint") if name == "tenant" else F.col("id")
        results.append(decided.select("tenant_code", "seq", "entity", "reason", record_id.alias("record_id")))
        return decided

    opened = read("tenant")
    good_code = F.coalesce(F.col("tenant_code").rlike(r"\A[a-z0-9_]+\z"), F.lit(False))
    opened = opened.withColumn("reason", F.coalesce("reason", F.when(~good_code, "bad_code")))
    opened = record("tenant", _first_of_key(opened, t.tenants(), "tenant_code"))
    # When each tenant can take records: stored ones always, new ones after their request.
    since = t.active_tenants().select("tenant_code", F.lit(None).cast("bigint").alias("_since")).unionByName(
        opened.filter(F.col("reason").isNull()).select("tenant_code", F.col("seq").alias("_since"))
    ).withColumn("_open", F.lit(True))
    for name, kind in KINDS.items():
        if name == "tenant":
            continue
        requests = read(name).join(since, "tenant_code", "left")
        known = F.col("_open").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < F.col("seq")))
        requests = requests.withColumn("reason", F.when(~known, "unknown_tenant").otherwise(F.col("reason"))).drop(
            "_since", "_open")
        record(name, _first_of_key(requests, t.clean(kind.table), kind.key) if kind.key else requests)
    other = ~F.coalesce(F.col("entity").isin(*KINDS), F.lit(False))
    results.append(log.filter(other).select("tenant_code", "seq", "entity", F.lit("unsupported").alias("reason"),
                                            F.lit(None).cast("bigint").alias("record_id")))
    decisions = results[0]
    for r in results[1:]:
        decisions = decisions.unionByName(r)
    decisions = run.write(decisions.select(
        "tenant_code", "seq", "entity", F.col("reason").isNull().alias("accepted"), "reason", "record_id"), "decisions", ())
    run.write(decisions.filter(~F.col("accepted")), "rejected", ())
    return decisions
