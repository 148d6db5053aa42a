"""Map each exact-match job to the SQL or brute-force reference that produces its expected rows."""

from billwright.jobs import JOBS
from tests.brute_force import archive, conversion, documents, replies, rules

SQL_REFERENCE_JOBS = [
    "file_type_inventory",
    "supplier_by_file_name",
    "pages_to_reread",
    "typed_invoice_lines",
    "nest_lines_into_invoices",
    "reconcile_invoice_totals",
    "duplicate_invoices",
    "monthly_supplier_spend",
    "vat_by_quarter",
    "top_products_by_account",
    "product_price_changes",
    "cheapest_recent_supplier",
    "unit_price_outliers",
    "batch_trace",
    "payments_due_by_week",
    "split_oversized_sheets",
    "folder_line_preview",
    "upsert_line_table",
    "reextraction_changes",
    "column_fill_rates",
    "supplier_identity_groups",
    "correction_chains",
    "stream_folder_arrivals",
    "stream_file_name_winners",
    "stream_reply_matching",
    "stream_supplier_totals",
]
BRUTE_FORCE_JOBS = {
    name: function
    for module in (archive, conversion, documents, replies, rules)
    for name, function in vars(module).items()
    if name in JOBS
}
EXACT_MATCH_JOBS = [*SQL_REFERENCE_JOBS, *sorted(BRUTE_FORCE_JOBS)]


def expected_rows(dataset, job_name):
    return (
        dataset.sql(job_name.removeprefix("stream_"))
        if job_name in SQL_REFERENCE_JOBS
        else list(BRUTE_FORCE_JOBS[job_name](dataset))
    )
