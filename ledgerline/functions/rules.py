"""Validation, standardization and measure rules as native column expressions.

Each function takes columns and returns a column, so a rule applied to a whole
table stays inside whole-stage code generation. Validators return 'Y' or 'N',
never NULL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address pattern: local part, @, domain, a dot, then two or more letters
# (the final class also admits a literal pipe). \z forbids a trailing newline.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}\z"
# US ZIP: five digits, optionally a dash and four more.
US_ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
# Canadian postal code: letter digit letter, optional space, digit letter digit.
CA_POSTAL_PATTERN = r"^[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]\z"
# UK postcodes are only length-checked: 6 to 8 characters.
UK_MIN_LENGTH, UK_MAX_LENGTH = 6, 8

# Spellings each standard value accepts, matched on trimmed upper-case input.
CUSTOMER_TYPES = {
    "RETAIL": ["RETAIL", "B2C", "CONSUMER"],
    "WHOLESALE": ["WHOLESALE", "BUSINESS", "B2B"],
    "ENTERPRISE": ["ENTERPRISE", "CORP", "CORPORATE"],
    "GOVERNMENT": ["GOVERNMENT", "GOVT"],
}
# ERP account groups and the customer type each stands for; any other group is ENTERPRISE.
ERP_ACCOUNT_GROUPS = {"0001": "RETAIL", "0002": "RETAIL", "0003": "WHOLESALE"}
CATEGORIES = {
    "ELECTRONICS": ["ELECTRONICS", "ELEC", "PHONES", "COMPUTERS"],
    "APPAREL": ["APPAREL", "CLOTHING", "CLOTHES", "FASHION"],
    "FURNITURE": ["FURNITURE", "HOME"],
    "FOOD & BEVERAGE": ["FOOD & BEVERAGE", "FOOD", "BEVERAGE", "GROCERIES"],
    "SPORTS & OUTDOORS": ["SPORTS", "OUTDOOR", "OUTDOORS"],
}
PAYMENT_METHODS = {
    "CREDIT_CARD": ["CC", "CREDIT", "CREDIT CARD", "VISA", "MASTERCARD", "AMEX"],
    "BANK_TRANSFER": ["ACH", "BANK", "WIRE", "BANK TRANSFER"],
    "CASH": ["CASH"],
    "CHECK": ["CHECK"],
    "DIGITAL_WALLET": ["PAYPAL", "DIGITAL"],
}
ORDER_STATUSES = {
    "PENDING": ["PENDING", "NEW", "SUBMITTED", "HELD"],
    "PROCESSING": ["PROCESSING", "IN PROGRESS"],
    "SHIPPED": ["SHIPPED", "IN TRANSIT"],
    "COMPLETED": ["COMPLETED", "DELIVERED", "DONE"],
    "CANCELLED": ["CANCELLED", "CANCEL", "REFUNDED"],
    "FAILED": ["FAILED", "ERROR"],
}
# Cleansing's own status rule: these spellings collapse, anything else keeps its case.
CLEANSE_STATUSES = {
    "COMPLETED": ["COMPLETE", "COMPLETED", "SHIPPED"],
    "CANCELLED": ["CANCELLED", "CANCELED"],
}

TAX_RATE = "0.08"
INELIGIBLE_STATUSES = ["CANCELLED", "FAILED"]


def flag(cond: Column) -> Column:
    """'Y' when ``cond`` is true, 'N' when false or NULL."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def blank_to_null(c: Column) -> Column:
    """Trim spaces; a value that is empty afterwards becomes NULL."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def title_case(c: Column) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    A word starts at the first character and after any character that is not
    a Unicode letter or digit, so o'BRIEN smith-jones becomes O'Brien Smith-Jones.
    """
    pieces = F.split(c, r"(?<=[^\p{L}\p{N}])")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


# ---- validators ---------------------------------------------------------------

def email_valid(c: Column) -> Column:
    return flag(c.rlike(EMAIL_PATTERN))


def phone_digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def phone_valid(c: Column) -> Column:
    return flag(F.length(phone_digits(c)) == 10)


def postal_code_valid(code: Column, country: Column) -> Column:
    rule = (
        F.when(country == "US", code.rlike(US_ZIP_PATTERN))
        .when(country == "CA", code.rlike(CA_POSTAL_PATTERN))
        .when(country == "UK", F.length(code).between(UK_MIN_LENGTH, UK_MAX_LENGTH))
        .otherwise(F.lit(True))
    )
    return flag(code.isNotNull() & rule)


def date_in_range(value: Column, as_of: datetime, min_date=None, max_date=None, not_future: str = "Y") -> Column:
    """Valid when present, within the inclusive bounds and, by default, not after the run day's midnight."""
    ok = value.isNotNull()
    if min_date is not None:
        ok = ok & (value >= F.lit(min_date))
    if max_date is not None:
        ok = ok & (value <= F.lit(max_date))
    if not_future == "Y":
        midnight = datetime(as_of.year, as_of.month, as_of.day)
        ok = ok & (value <= F.lit(midnight))
    return flag(ok)


def number_in_range(value: Column, min_value=None, max_value=None, exclude_zero: str = "Y") -> Column:
    ok = value.isNotNull()
    if exclude_zero == "Y":
        ok = ok & (value != 0)
    if min_value is not None:
        ok = ok & (value >= F.lit(min_value))
    if max_value is not None:
        ok = ok & (value <= F.lit(max_value))
    return flag(ok)


def markup_percent(cost: Column, price: Column) -> Column:
    """(price - cost) / cost x 100 at 2 places, halves away from zero; NULL when cost is 0 or NULL."""
    return F.round(F.try_divide((price - cost) * 100, cost), 2)


def pricing_valid(cost: Column, price: Column, min_margin_percent=10) -> Column:
    m = markup_percent(cost, price)
    ok = (cost > 0) & (cost < price) & (m >= F.lit(min_margin_percent)) & (m < 1000)
    return flag(ok)


# ---- standardizers --------------------------------------------------------------

def standardize(c: Column, mapping: dict, fallback: str) -> Column:
    key = F.upper(F.trim(c))
    expr = None
    for target, spellings in mapping.items():
        cond = key.isin(spellings)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lit(fallback))


def standard_customer_type(c: Column) -> Column:
    return standardize(c, CUSTOMER_TYPES, "UNKNOWN")


def erp_customer_type(group: Column) -> Column:
    """The customer type that an ERP account group stands for."""
    return F.coalesce(*[F.when(F.trim(group) == code, kind) for code, kind in ERP_ACCOUNT_GROUPS.items()], F.lit("ENTERPRISE"))


def standard_category(c: Column) -> Column:
    return standardize(c, CATEGORIES, "OTHER")


def standard_payment_method(c: Column) -> Column:
    return standardize(c, PAYMENT_METHODS, "OTHER")


def standard_order_status(c: Column) -> Column:
    return standardize(c, ORDER_STATUSES, "UNKNOWN")


def cleanse_status(c: Column) -> Column:
    """Cleansing's status rule: collapse completed and cancelled spellings, blank to UNKNOWN, else trimmed."""
    t = F.trim(c)
    key = F.upper(t)
    return (
        F.when(key.isin(CLEANSE_STATUSES["COMPLETED"]), F.lit("COMPLETED"))
        .when(key.isin(CLEANSE_STATUSES["CANCELLED"]), F.lit("CANCELLED"))
        .when(t.isNull() | (t == ""), F.lit("UNKNOWN"))
        .otherwise(t)
    )


# ---- measures ---------------------------------------------------------------------

def quality_score(email_flag: Column, phone_flag: Column, address_flag: Column, null_count: Column, total_fields) -> Column:
    """0-100 record score; a NULL flag costs nothing, a NULL null count gives NULL."""
    total = F.lit(total_fields).cast("decimal(10,0)") if not isinstance(total_fields, Column) else total_fields.cast("decimal(10,0)")
    score = (
        F.lit(100)
        - F.when(email_flag == "N", 15).otherwise(0)
        - F.when(phone_flag == "N", 10).otherwise(0)
        - F.when(address_flag == "N", 10).otherwise(0)
    ).cast("decimal(20,2)")
    share = F.round(F.try_divide(null_count.cast("decimal(10,0)") * 100, total), 2)
    penalty = F.when(total > 0, F.round(share / 2, 0)).otherwise(F.lit(0))
    raw = score - penalty
    clamped = F.when(raw < 0, 0).when(raw > 100, 100).otherwise(raw)
    return F.when(null_count.isNull(), F.lit(None)).otherwise(clamped).cast("int")


def profit_amount(quantity: Column, unit_price: Column, unit_cost: Column) -> Column:
    """(price - cost) x quantity at 2 places; NULL operands or overflow of decimal(15,2) give 0."""
    raw = F.round((unit_price - unit_cost) * quantity, 2)
    return F.coalesce(raw.try_cast("decimal(15,2)"), F.lit(0).cast("decimal(15,2)"))


def profit_percent(unit_cost: Column, unit_price: Column) -> Column:
    """Markup over cost floored at 0; NULL, zero cost or a markup of 1000% or more give 0."""
    m = markup_percent(unit_cost, unit_price).try_cast("decimal(5,2)")
    zero = F.lit(0).cast("decimal(5,2)")
    return F.when(m.isNull(), zero).when(m < 0, zero).otherwise(m).cast("decimal(5,2)")


def line_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity x price x (1 - discount / 100) at 2 places, a NULL discount counting as 0."""
    return F.round(quantity * unit_price * (F.lit(1) - F.coalesce(discount_pct, F.lit(0)) / 100), 2)


def tax_amount(quantity: Column, unit_price: Column) -> Column:
    """Tax at the standard rate on the undiscounted amount, at 2 places."""
    return F.round(quantity * unit_price * F.lit(TAX_RATE).cast("decimal(3,2)"), 2)


def eligible_status(status: Column) -> Column:
    """True for statuses that count as sales (not CANCELLED, FAILED or NULL)."""
    return status.isNotNull() & ~status.isin(INELIGIBLE_STATUSES)
