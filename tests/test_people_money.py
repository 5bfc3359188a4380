"""Contact, ledger and retail jobs compared with DuckDB SQL."""

import pytest

from tessera.plans import accounts, clicks, contacts, retail
from tests.compare import assert_same

CASES = [
    (contacts.contact_missing_fields, contacts.CONTACT_MISSING_FIELDS_SQL, False),
    (contacts.contact_gender_shares, contacts.CONTACT_GENDER_SHARES_SQL, False),
    (contacts.contact_duplicate_emails, contacts.CONTACT_DUPLICATE_EMAILS_SQL, False),
    (contacts.contact_duplicate_phone_rows, contacts.CONTACT_DUPLICATE_PHONE_ROWS_SQL, False),
    (contacts.contact_domains_by_gender, contacts.CONTACT_DOMAINS_BY_GENDER_SQL, False),
    (contacts.contact_email_name_parts, contacts.CONTACT_EMAIL_NAME_PARTS_SQL, False),
    (contacts.contact_masked_emails, contacts.CONTACT_MASKED_EMAILS_SQL, False),
    (contacts.contact_gender_group_size, contacts.CONTACT_GENDER_GROUP_SIZE_SQL, False),
    (accounts.daily_net_exposure, accounts.DAILY_NET_EXPOSURE_SQL, False),
    (accounts.account_daily_balance, accounts.ACCOUNT_DAILY_BALANCE_SQL, False),
    (retail.clean_retail_orders, retail.CLEAN_RETAIL_ORDERS_SQL, False),
    (retail.validate_invoice_lines, retail.VALIDATE_INVOICE_LINES_SQL, False),
    (retail.invoice_star_fact, retail.INVOICE_STAR_FACT_SQL, False),
    (retail.invoice_monthly_revenue_by_product, retail.INVOICE_MONTHLY_REVENUE_BY_PRODUCT_SQL, True),
    (retail.invoice_revenue_by_country, retail.INVOICE_REVENUE_BY_COUNTRY_SQL, True),
    (retail.top_customers_per_country, retail.TOP_CUSTOMERS_PER_COUNTRY_SQL, False),
    (retail.invoice_numeric_profile, retail.INVOICE_NUMERIC_PROFILE_SQL, False),
    (retail.customer_running_revenue, retail.CUSTOMER_RUNNING_REVENUE_SQL, False),
    (contacts.contact_person_groups, contacts.CONTACT_PERSON_GROUPS_SQL, False),
    (accounts.account_drawdown, accounts.ACCOUNT_DRAWDOWN_SQL, False),
    (retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (clicks.click_flag_dimension, clicks.CLICK_FLAG_DIMENSION_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql, ordered):
    assert_same(fn(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_masking_rules(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "a@b.c"), (2, "@b.c"), (3, "x@y@z.c"), (4, None), (5, "no-at")],
                               "contact_id long, email string")
    got = {r[0]: r[1] for r in contacts.mask_emails(df, "PUBLIC").collect()}
    assert got == {1: "******@b.c", 2: "@b.c", 3: "******@z.c", 4: None, 5: "no-at"}
    assert contacts.mask_emails(df, "ANALYST").collect() == df.collect()


def test_name_parts_rules(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("ann.b.cole@x.io",), ("ann@x.io",), ("a.b@x",), ("a.b.c.d@x",)], "email string")
    got = [tuple(r[1:]) for r in contacts.email_name_parts(df).collect()]
    assert got == [("ann", "b", "cole"), ("ann", None, "ann"), ("a", None, "b"), ("a", None, "d")]
