"""Text normalisation used for keys and matching."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def clean_text(col: Column) -> Column:
    """Trim surrounding spaces; case and Unicode are kept."""
    return F.trim(col)


def normalize_email(col: Column) -> Column:
    """Trim, lower-case and drop a '+tag' in front of the '@'."""
    return F.regexp_replace(F.lower(F.trim(col)), r"\+[^@]*@", "@")


def phone_digits(col: Column) -> Column:
    """The digits of a phone number, everything else removed."""
    return F.regexp_replace(col, r"[^0-9]", "")


def normalized_name(col: Column) -> Column:
    """Trimmed, inner white space runs made one space, lower-cased; null counts as empty text."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(col, F.lit("")), r"\s+", " ")))


def borrower_key(first_name: Column, last_name: Column, dob: Column) -> Column:
    """Hex SHA-256 of 'first|last|yyyy-MM-dd'; namesakes born the same day share it."""
    dob_text = F.coalesce(F.date_format(dob, "yyyy-MM-dd"), F.lit(""))
    return F.sha2(F.concat_ws("|", normalized_name(first_name), normalized_name(last_name), dob_text), 256)
