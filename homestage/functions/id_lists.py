"""Encode and decode the ID lists that the warehouse stores as delimited strings."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, split

from homestage.functions.columns import ColumnOrName

SEPARATOR = "|"
MISSING_ID = "null"


def join_ids_sql(ids: str) -> str:
    """Build SQL that joins an array of IDs, preserving order and duplicates. A null or empty array yields null."""
    return f"CASE WHEN size({ids}) > 0 THEN array_join({ids}, '{SEPARATOR}', '{MISSING_ID}') END"


def split_ids(joined_ids: ColumnOrName) -> Column:
    """Split a delimited ID list, keeping empty strings and ``MISSING_ID`` placeholders."""
    return split(joined_ids, re.escape(SEPARATOR))


def _join_struct_ids(lists: pa.Array) -> pa.Array:
    ids = lists.values
    if pa.types.is_struct(ids.type):
        ids = pc.struct_field(ids, "id")
    string_lists = pa.ListArray.from_arrays(
        lists.offsets, ids.cast(pa.string()).fill_null(MISSING_ID)
    )
    return pc.if_else(
        pc.greater(lists.value_lengths(), 0),
        pc.binary_join(string_lists, SEPARATOR),
        None,
    )


def register_join_ids(spark: SparkSession) -> None:
    """Register ``join_ids(list_of_structs)`` and ``join_id_list(list_of_structs.id)`` for use in Spark SQL.

    SQL UDFs can't accept arbitrary struct schemas, so ``join_ids`` is an Arrow UDF. Spark inlines ``join_id_list``
    into the query plan, which suits large tables, but its variant parameter rejects arrays of structs.
    """
    spark.udf.register("join_ids", arrow_udf(_join_struct_ids, "string"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION join_id_list(ids VARIANT) RETURNS STRING "
        f"RETURN {join_ids_sql('CAST(ids AS ARRAY<STRING>)')}"
    )
