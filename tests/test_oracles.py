"""Each query's Spark job against an independent DuckDB statement of its result.

Runs over the sf0.01 tables and the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from quayside.plans import contact_book, contacts, deliveries, delimited, landing, monthly, protect, tables, transactions, transfer
from quayside.session import unique_name
from quayside.sources.landing import landing_table
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (transactions.split_transaction_fields, transactions.TRANSACTION_FIELDS_SQL),
    (transactions.mask_customer_field, transactions.MASKED_CUSTOMER_FIELD_SQL),
    (transactions.nonempty_transaction_fields, transactions.NONEMPTY_FIELDS_SQL),
    (transactions.reformat_transaction_dates, transactions.REFORMATTED_DATES_SQL),
    (transactions.keep_unparsed_transaction_dates, transactions.KEPT_UNPARSED_DATES_SQL),
    (transactions.normalize_transaction_dates, transactions.NORMALIZED_TRANSACTION_LINES_SQL),
    (transactions.normalize_transaction_quarantine, transactions.NORMALIZE_QUARANTINE_SQL),
    (transactions.transaction_date_audit, transactions.TRANSACTION_DATE_AUDIT_SQL),
    (transactions.load_transactions_table, transactions.LOADED_TRANSACTIONS_SQL),
    (transactions.pseudonymize_customer_ids, transactions.PSEUDONYMIZED_LINES_SQL),
    (transactions.write_transaction_lines, transactions.WRITTEN_TRANSACTION_LINES_SQL),
    (contacts.load_contacts_replace, contacts.LOADED_CONTACTS_A_SQL),
    (contacts.load_contacts_replace_b, contacts.LOADED_CONTACTS_B_SQL),
    (contacts.load_contacts_quarantine, contacts.QUARANTINED_CONTACTS_A_SQL),
    (contacts.load_contacts_quarantine_b, contacts.QUARANTINED_CONTACTS_B_SQL),
    (transactions.load_transactions_quarantine, transactions.TRANSACTION_LOAD_QUARANTINE_SQL),
    (contacts.load_contacts_pseudonymized, contacts.PSEUDONYMIZED_CONTACTS_A_SQL),
    (contacts.drop_contact_header_lines, contacts.CONTACT_LINES_WITHOUT_HEADER_SQL),
    (contacts.contact_fields_to_columns, contacts.CONTACT_FIELD_COLUMNS_SQL),
    (contacts.contact_phone_schema, contacts.CONTACT_PHONE_TYPES_SQL),
    (contacts.contact_load_audit, contacts.CONTACT_LOAD_AUDIT_SQL),
    (contacts.contact_line_digests, contacts.CONTACT_LINE_DIGESTS_SQL),
    (contacts.contact_line_full_digests, contacts.CONTACT_LINE_FULL_DIGESTS_SQL),
    (protect.contact_name_digests, protect.NAME_DIGESTS_SQL),
    (protect.hash_contact_columns, protect.HASHED_CONTACTS_SQL),
    (protect.export_hashed_contacts, protect.HASHED_CONTACTS_SQL),
    (transfer.export_contact_table_csv, transfer.CONTACT_BOOK_ROWS_SQL),
    (transfer.export_contact_table_json, transfer.CONTACT_BOOK_ROWS_SQL),
    (tables.create_contact_table, tables.CONTACT_BOOK_ROWS_SQL),
    (tables.count_contact_lines, tables.CONTACT_LINES_ROWS_SQL),
    (tables.log_contact_lines, tables.CONTACT_LINES_ROWS_SQL),
    (landing.repeated_landings, landing.REPEATED_LANDINGS_SQL),
    (transactions.late_transaction_lines, transactions.LATE_TRANSACTION_LINES_SQL),
    (transactions.normalize_chosen_date_fields, transactions.CHOSEN_DATE_FIELDS_SQL),
    (contacts.contact_load_audit_by_landing, contacts.CONTACT_AUDIT_BY_LANDING_SQL),
    (contact_book.reconcile_contact_table, contact_book.CONTACT_DIFFERENCES_SQL),
    (contact_book.contact_history, contact_book.CONTACT_HISTORY_SQL),
    (delimited.load_delimited_table, delimited.LOADED_LINES_SQL),
    (monthly.publish_transactions_by_month, monthly.TRANSACTIONS_BY_MONTH_SQL),
    (monthly.summarize_customer_spend, monthly.CUSTOMER_SPEND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_match_sql(spark, folder):
    tables_dir, target = data_dir(folder), unique_name("t_delivered")
    deliveries.load_deliveries(spark, landing_table(spark, tables_dir, "contact_lines"), target)
    assert_same_rows(spark.table(target), deliveries.DELIVERED_CONTACTS_SQL, tables_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    tables_dir = data_dir(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
