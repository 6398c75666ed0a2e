"""Declared schemas for all input tables."""

from pyspark.sql.types import StructType

# Columns of the bank's worksheet, in positional order.
DEPOSIT_COLUMNS = (
    "terminal",
    "location",
    "settle_date",
    "revenue_date",
    "amount",
    "notes",
    "hundreds",
    "fifties",
    "twenties",
    "tens",
    "fives",
    "extra_notes",
    "bag",
    "blank_1",
    "blank_2",
    "provisional",
)

DATABASE_SCHEMAS = {
    "txns": """
        txn_id bigint, account_pk bigint, machine_id bigint, site_id bigint,
        txn_time timestamp_ntz, txn_type int, status int, cash decimal(18,2), currency string,
        crypto decimal(28,8), coin string, wallet string""",
    "accounts": """
        account_pk bigint, public_id string, first_name string, middle_name string,
        last_name string, street string, city string, state string, zip string,
        created_at timestamp_ntz, created_machine_id bigint, enhanced int,
        updated_at timestamp_ntz""",
    "account_documents": """
        account_pk bigint, doc_type int, doc_number string, birth_date date, tax_id string""",
    "account_phones": "account_pk bigint, phone string",
    "machines": "machine_id bigint, machine_no string, label string",
    "sites": """
        site_id bigint, street string, city string, state string, zip string,
        contact_address string""",
    "collections": """
        collection_id bigint, machine_id bigint, collected_at timestamp_ntz,
        total decimal(18,2), summary string""",
    "machine_groups": "machine_id bigint, group_id int",
}

_DEPOSIT_SHEET_SCHEMA = "row_id bigint, sheet string, " + ", ".join(
    f"{c} string" for c in DEPOSIT_COLUMNS
)

SCHEMAS = {
    **DATABASE_SCHEMAS,
    "deposit_sheet": _DEPOSIT_SHEET_SCHEMA,
    "courier_sheet": _DEPOSIT_SHEET_SCHEMA,
    "identity_reviews": """
        review_id bigint, first_account_pk bigint, second_account_pk bigint,
        reviewed_at timestamp_ntz, verdict string""",
    "case_log": """
        row_id bigint, sheet string, public_id string, rejected string, reason string,
        department string, month_amount string, life_amount string, notes string""",
    "case_requests": "case_id bigint, seq bigint, public_id string",
    "competitor_export": """
        source string, line_no bigint, date_time string, risk string,
        total_amount decimal(28,8), transaction_id string, received_from string, sent_to string,
        amount decimal(28,8), entity_type string, entity_name string, geo string""",
}


class SchemaError(ValueError):
    """Raised when an input does not match its expected schema."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` if any declared column of `table` is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}.")
