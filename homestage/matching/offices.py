"""Entity resolution for firms with multiple office ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lower, regexp_replace, trim, when

from homestage.operators.graph import linked_groups
from homestage.sources.datasets import read_tables

MIN_PHONE_DIGITS = 7
# A contact shared by more offices than this indicates a call center or portal rather than a single firm.
MAX_OFFICES_PER_CONTACT = 10


def cluster_offices(offices: DataFrame, phones: DataFrame) -> DataFrame:
    """Assign each office a ``firm_id`` using connected components over shared phone numbers and emails."""
    digits = regexp_replace("number", "[^0-9]", "")
    email = lower(trim("email"))
    phone_tokens = phones.select(
        "office_id", when(length(digits) >= MIN_PHONE_DIGITS, digits)
    )
    email_tokens = offices.select("office_id", when(email.contains("@"), email))
    contacts = (
        phone_tokens.union(email_tokens)
        .toDF("node", "token")
        .where(col("node").isNotNull())
    )
    return linked_groups(contacts, MAX_OFFICES_PER_CONTACT).toDF(
        "office_id", "firm_id", "members"
    )


def office_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged office ids that refer to the same firm."""
    return cluster_offices(
        *read_tables(spark, data_dir, "staged_offices", "staged_phones")
    )
