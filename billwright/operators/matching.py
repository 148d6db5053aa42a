"""Entity resolution for sellers and linking of related documents in the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    length,
    lower,
    regexp_replace,
    when,
)

from billwright.functions.text import is_present, present, single_spaced, strip
from billwright.operators.graphs import connected_components, find_roots
from billwright.operators.grouping import first_per_key, join_aggregate, top_per_key
from billwright.sources.storage import materialize

MIN_TELEPHONE_DIGITS = 7
CORRECTING_TYPES = ("credit", "reissue")


def group_sellers(archive: DataFrame) -> DataFrame:
    """Group seller names that are transitively linked by shared phone numbers or email addresses."""
    normalized_name = lower(single_spaced("supplier_name"))
    digits = regexp_replace("supplier_tel", "[^0-9]", "")
    phone = when(length(digits) >= MIN_TELEPHONE_DIGITS, digits)
    email = when(col("supplier_email").contains("@"), lower(strip("supplier_email")))
    contacts = materialize(
        archive.select("supplier_name", "supplier_tel", "supplier_email")
        .distinct()
        .where(is_present("supplier_name"))
        .select(
            normalized_name.alias("node"), explode(array(phone, email)).alias("contact")
        )
    )
    # Linking each name to the smallest name sharing its contact gives the same components as linking all pairs.
    valid_contacts = contacts.where("contact IS NOT NULL")
    hubs = valid_contacts.groupBy("contact").agg(F.min("node").alias("hub"))
    components = connected_components(
        join_aggregate(valid_contacts, hubs, ["contact"]).select("node", "hub")
    )
    members = contacts.select("node").distinct().join(components, "node", "left")
    seller_groups = members.selectExpr(
        "node AS supplier_name", "coalesce(component, node) AS group_name"
    )
    non_root_counts = components.groupBy(col("component").alias("group_name")).agg(
        count("*").alias("others")
    )
    return join_aggregate(
        seller_groups, non_root_counts, ["group_name"], "left"
    ).selectExpr("supplier_name", "group_name", "coalesce(others, 0) + 1 AS group_size")


def correction_chains(archive: DataFrame) -> DataFrame:
    """Return each document's parent (the document it corrects), root invoice and depth in the chain."""
    header_cols = ("invoice_type", "invoice_number", "our_ref", "account_number")
    first_lines = first_per_key(archive, ["doc_id"], [desc("run_no"), "line_no"])
    documents = materialize(
        first_lines.select(
            "doc_id", *[lower(present(name)).alias(name) for name in header_cols]
        )
    )

    # A document cannot correct itself, so the two smallest doc_ids per join key cover every case.
    join_keys = ["account_number", "our_ref"]
    invoice_lookup = documents.selectExpr(
        "doc_id", "account_number", "invoice_number AS our_ref"
    ).dropna()
    candidates = (
        top_per_key(invoice_lookup, join_keys, ["doc_id"], 2)
        .groupBy(*join_keys)
        .agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("next_smallest"))
    )
    links = materialize(
        join_aggregate(
            documents.where(col("invoice_type").isin(*CORRECTING_TYPES)),
            candidates,
            join_keys,
        )
        .selectExpr(
            "doc_id", "if(smallest = doc_id, next_smallest, smallest) AS parent_id"
        )
        .where("parent_id != doc_id")
    )
    roots = find_roots(links).withColumnRenamed("node", "doc_id")
    return (
        documents.join(links, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "parent_id",
            "if(parent_id IS NULL, doc_id, root) AS root_id",
            "if(parent_id IS NULL, 0, int(depth)) AS depth",
        )
    )
