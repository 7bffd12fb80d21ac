"""Column expressions shared by the jobs (all built-in Spark functions)."""

from ledgerlake.functions.dates import (
    epoch_to_timestamp, exchange_date, parse_origination_date, parse_gateway_timestamp, year_month,
    date_key, file_name_date,
)
from ledgerlake.functions.money import MONEY, to_money, monthly_emi, convert_to_usd, money_sum
from ledgerlake.functions.text import normalize_email, phone_digits, normalized_name, borrower_key, clean_text

__all__ = [
    "epoch_to_timestamp", "exchange_date", "parse_origination_date", "parse_gateway_timestamp", "year_month",
    "date_key", "file_name_date", "MONEY", "to_money", "monthly_emi", "convert_to_usd", "money_sum",
    "normalize_email", "phone_digits", "normalized_name", "borrower_key", "clean_text",
]
