"""Unwrapping raw JSON envelopes into typed landing rows.

A delivery is one JSON document ``{"<entity>": [record, ...]}``. A document is accepted only
if every record in it is valid; one bad record rejects the whole document, which then goes to
a rejects table with its reason instead of disappearing. Bodies are parsed once per row into
Spark's VARIANT type, so the JSON type of every field (string, number, null) is checked
exactly, on the executors, without a Python parser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import DECIMAL_TEXT_PATTERN, parse_time_strict
from basketflow.functions.times import sql_parse_time


@dataclass(frozen=True)
class EntitySpec:
    """Required record fields of one entity and how each is typed."""
    entity: str
    text_fields: tuple[str, ...]
    number_fields: tuple[str, ...] = ()
    time_field: str = "created_at"


CUSTOMERS = EntitySpec("customers", ("customer_id", "first_name", "last_name", "email", "created_at"))
PRODUCTS = EntitySpec("products", ("product_id", "product_name", "category", "created_at"), ("price",))

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field_type(rec: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(rec, f"$.{field}", "variant"))


def _record_ok(spec: EntitySpec, rec: Column) -> Column:
    """Record is a JSON object whose required fields are present, non-null and typed."""
    ok = F.schema_of_variant(rec).startswith("OBJECT")
    for field in spec.text_fields:
        ok = ok & (_field_type(rec, field) == F.lit("STRING"))
    for field in spec.number_fields:
        kind = _field_type(rec, field)
        numeric = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
        text = (kind == F.lit("STRING")) & F.try_variant_get(rec, f"$.{field}", "string").rlike(
            DECIMAL_TEXT_PATTERN)
        ok = ok & (numeric | text)
    return ok


def check_documents(envelopes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Documents of one entity with their parsed record list and a rejection reason.

    A doc_id delivered twice is the same document, so it counts once. ``reason`` is NULL for
    an accepted document, else one of ``not_json``, ``not_an_object``, ``missing_record_list``
    or ``invalid_record``.
    """
    docs = envelopes.where(F.col("entity") == spec.entity).dropDuplicates(["doc_id"])
    # The parser stops after the first value. Inside a list and inside an object, anything that
    # follows it breaks the text, so only a body that is one value passes both.
    single = (F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
              & F.try_parse_json(F.concat(F.lit('{"d":'), "body", F.lit("}"))).isNotNull())
    parsed = docs.withColumn("_v", F.when(single, F.try_parse_json("body")))
    records = F.try_variant_get(F.col("_v"), f"$.{spec.entity}", "array<variant>")
    all_ok = F.forall(records, lambda r: F.coalesce(_record_ok(spec, r), F.lit(False)))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant("_v").startswith("OBJECT"), F.lit("not_an_object"))
        .when(records.isNull(), F.lit("missing_record_list"))
        .when(~F.coalesce(all_ok, F.lit(False)), F.lit("invalid_record"))
    )
    return parsed.select("doc_id", "entity", "received_at", "body", reason.alias("reason"),
                         records.alias("_records"))


def rejected_documents(checked: DataFrame) -> DataFrame:
    """Rejected documents with their reason, as written to the rejects table."""
    return checked.where(F.col("reason").isNotNull()).select(
        "doc_id", "entity", "received_at", "reason", "body")


def unwrap_records(checked: DataFrame, spec: EntitySpec) -> DataFrame:
    """One typed row per record of an accepted document, with its 0-based position."""
    accepted = checked.where(F.col("reason").isNull())
    exploded = accepted.select("doc_id", F.posexplode("_records").alias("record_no", "_r"))
    cols = [F.col("doc_id"), F.col("record_no").cast("int").alias("record_no")]
    for field in spec.text_fields:
        text = F.variant_get(F.col("_r"), f"$.{field}", "string")
        if field == spec.time_field:
            cols.append(parse_time_strict(text, f"{field} in an accepted document").alias(field))
        else:
            cols.append(text.alias(field))
    for field in spec.number_fields:
        cols.append(F.variant_get(F.col("_r"), f"$.{field}", "decimal(18,2)").alias(field))
    out = exploded.select(*cols)
    order = ["doc_id", "record_no"] + [f for f in spec.text_fields if f != spec.time_field] \
        + list(spec.number_fields) + [spec.time_field]
    return out.select(*order)


def ingest_customer_envelopes(envelopes: DataFrame) -> DataFrame:
    """Typed customer rows of the accepted customer documents."""
    return unwrap_records(check_documents(envelopes, CUSTOMERS), CUSTOMERS)


def ingest_product_envelopes(envelopes: DataFrame) -> DataFrame:
    """Typed product rows of the accepted product documents; prices rounded half up to
    cents from the number as written (10.005 gives 10.01)."""
    return unwrap_records(check_documents(envelopes, PRODUCTS), PRODUCTS)


LANDING_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "created_at"],
    "products": ["product_id", "product_name", "category", "price", "created_at"],
}


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over record_envelopes), used by the tests.

def _envelope_sql(spec: EntitySpec) -> str:
    record_ok = _record_ok_sql(spec)
    text_cols = [f for f in spec.text_fields if f != spec.time_field]
    time_text = f"json_extract_string(rec, '$.{spec.time_field}')"
    select = ",\n    ".join(
        [f"json_extract_string(rec, '$.{f}') AS {f}" for f in text_cols]
        + [f"CAST(json_extract_string(rec, '$.{f}') AS DECIMAL(18,2)) AS {f}" for f in spec.number_fields]
        + [f"{sql_parse_time(time_text)} AS {spec.time_field}"])
    return f"""
WITH accepted AS ({_accepted_docs_sql(spec, record_ok)}
), exploded AS (
    SELECT doc_id, CAST(unnest(range(len(records))) AS INTEGER) AS record_no,
        unnest(records) AS rec
    FROM accepted
)
SELECT doc_id, record_no,
    {select}
FROM exploded
"""


def _record_ok_sql(spec: EntitySpec) -> str:
    checks = [f"coalesce(json_type(r, '$.{f}') = 'VARCHAR', false)" for f in spec.text_fields]
    for f in spec.number_fields:
        checks.append(
            f"(coalesce(json_type(r, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) OR "
            f"(coalesce(json_type(r, '$.{f}') = 'VARCHAR', false) AND "
            f"regexp_full_match(json_extract_string(r, '$.{f}'), '-?[0-9]+(\\.[0-9]+)?')))")
    return " AND ".join(["coalesce(json_type(r) = 'OBJECT', false)"] + checks)


def _accepted_docs_sql(spec: EntitySpec, record_ok: str) -> str:
    """Accepted documents of one entity with their record lists."""
    return f"""
    WITH docs AS (
        SELECT DISTINCT ON (doc_id) doc_id, body FROM record_envelopes WHERE entity = '{spec.entity}'
    ), lists AS (
        SELECT doc_id, json_extract(body, '$.{spec.entity}[*]') AS records FROM docs
        WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.{spec.entity}') = 'ARRAY'
    )
    SELECT doc_id, records FROM lists
    WHERE coalesce(list_bool_and(list_transform(records, lambda r: {record_ok})), true)"""


INGEST_CUSTOMER_ENVELOPES_SQL = _envelope_sql(CUSTOMERS)
INGEST_PRODUCT_ENVELOPES_SQL = _envelope_sql(PRODUCTS)


def _land_report_row(spec: EntitySpec) -> str:
    return (f"SELECT '{spec.entity}' AS table_name, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM ({_envelope_sql(spec)})) AS rows_loaded, "
            f"CAST((SELECT count(DISTINCT doc_id) FROM record_envelopes WHERE entity = '{spec.entity}')"
            f" - (SELECT count(*) FROM ({_accepted_docs_sql(spec, _record_ok_sql(spec))})) AS BIGINT)"
            f" AS docs_rejected")


INGEST_AND_LAND_ENVELOPES_SQL = _land_report_row(CUSTOMERS) + "\nUNION ALL\n" + _land_report_row(PRODUCTS)
