"""Identity details for the accounts in a case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import US_DATE_FORMAT
from tillwatch.functions.text import decode, normalize_phone
from tillwatch.operators.groups import join_summary, keep_matching, top_k_per_group

# Display labels for account_documents.doc_type.
DOCUMENT_TYPES = {
    1: "Driver's license/State ID",
    2: "Passport",
    3: "Driver's license/State ID",
}


def case_identity(
    members: DataFrame, documents: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return the names, home address, one phone and one identity document of each case member.

    `members` is the output of `get_case_members`. Selects the document with the fewest missing
    fields and the phone with the most digits. Ties are broken by value to keep this deterministic.
    """
    n_missing_fields = F.expr(
        """int(coalesce(doc_number, '') = '') + int(doc_type IS NULL)
        + int(birth_date IS NULL) + int(coalesce(tax_id, '') = '')"""
    )
    tiebreakers = map(
        F.asc_nulls_last, ("doc_number", "doc_type", "birth_date", "tax_id")
    )
    documents = keep_matching(documents, members, ["account_pk"])
    best_document = top_k_per_group(
        documents, ["account_pk"], [n_missing_fields, *tiebreakers], 1
    ).drop("position")
    best_phone = (
        keep_matching(phones, members, ["account_pk"])
        .withColumn("phone", normalize_phone("phone"))
        .groupBy("account_pk")
        .agg(F.max_by("phone", F.struct(F.length("phone"), "phone")).alias("phone"))
    )
    with_document = join_summary(members, best_document, ["account_pk"], "left")
    return join_summary(with_document, best_phone, ["account_pk"], "left").select(
        "case_id",
        "first_name",
        "middle_name",
        "last_name",
        "public_id",
        "phone",
        decode("doc_type", DOCUMENT_TYPES).alias("id_type"),
        "doc_number",
        F.date_format("birth_date", US_DATE_FORMAT).alias("birth_date"),
        "tax_id",
        "street",
        "city",
        "state",
        "zip",
    )
