"""Validation and normalisation of contact fields.

A record is accepted when its name and birthday are valid; a bad phone,
email or address only becomes null.
"""

from __future__ import annotations

import datetime as dt
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = dt.date(2024, 1, 1)

# Names: one or more ASCII letters or spaces.
NAME_PATTERN = "^[A-Za-z ]+$"
# Birthdays: day-month-year with 1-2 digit day and month and a 4-digit year.
BIRTHDAY_PATTERN = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
# What the part of an email before the '@' may hold beside letters and digits.
LOCAL_SIGNS = ".!#$%&'*+/=?^_`{|}~-"
# Postal state whose part must continue with digits and spaces only.
STATE = "NSW"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim all leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_col(c), "^\\s+|\\s+$", "")


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(F.length(c) > 0, c)


def is_valid_name(name) -> Column:
    return F.coalesce(_col(name).rlike(NAME_PATTERN), F.lit(False))


def normalize_date(text, as_of: dt.date = AS_OF) -> Column:
    """The date of a real ``d-M-yyyy`` text strictly before ``as_of``, else null."""
    t = _col(text)
    padded = F.concat_ws("-", F.lpad(F.regexp_extract(t, BIRTHDAY_PATTERN, 1), 2, "0"),
                         F.lpad(F.regexp_extract(t, BIRTHDAY_PATTERN, 2), 2, "0"),
                         F.regexp_extract(t, BIRTHDAY_PATTERN, 3))
    parsed = F.try_to_date(padded, "dd-MM-yyyy")
    ok = t.rlike(BIRTHDAY_PATTERN) & (parsed < F.lit(as_of))
    return F.when(F.coalesce(ok, F.lit(False)), parsed)


def normalize_phone(text) -> Column:
    """Digits only, leading zeros dropped but one digit kept; else null."""
    t = _col(text)
    return F.when(F.coalesce(t.rlike("^[0-9]+$"), F.lit(False)),
                  F.regexp_replace(t, "^0+(?!$)", ""))


def _only(text: Column, allowed: str) -> Column:
    """Whether a text has characters, and none but those allowed."""
    return (F.length(text) > 0) & (F.translate(text, allowed, "") == "")


def _is_domain(text: Column) -> Column:
    """Two or more labels between dots, the last one a word of two letters or
    more; or four numbers of up to three digits in brackets."""
    labels = F.split(text, r"\.")
    last = F.element_at(labels, -1)
    named = (F.size(labels) > 1) & F.forall(labels, lambda label: _only(label, ascii_letters + digits + "-"))
    numbers = F.split(F.substring(text, F.lit(2), F.length(text) - 2), r"\.")
    address = (F.size(numbers) == 4) & F.forall(numbers, lambda n: _only(n, digits) & (F.length(n) <= 3))
    return ((named & _only(last, ascii_letters) & (F.length(last) > 1))
            | (text.startswith("[") & text.endswith("]") & address))


def normalize_email(text) -> Column:
    t = _col(text)
    sides = F.split(t, "@")
    valid = (F.size(sides) == 2) & _only(F.get(sides, F.lit(0)), ascii_letters + digits + LOCAL_SIGNS) & _is_domain(F.get(sides, F.lit(1)))
    return F.when(F.coalesce(valid, F.lit(False)), t)


def _first_word(p: Column) -> Column:
    return F.regexp_extract(p, "^\\s*(\\S+)", 1)


def _after_first_word(p: Column) -> Column:
    return F.regexp_extract(p, "^\\s*\\S+([\\s\\S]*)$", 1)


def normalize_address(text, state: str = STATE) -> Column:
    """Keep the address when the first comma-separated part whose first word
    is the state (any case) and that has anything after that word continues
    with only digits and spaces; otherwise null."""
    t = _col(text)
    parts = F.split(strip(t), ",", -1)
    deciding = F.filter(parts, lambda p: (F.upper(_first_word(p)) == state.upper())
                        & (F.length(_after_first_word(p)) > 0))
    part = F.try_element_at(deciding, F.lit(1))
    ok = strip(_after_first_word(part)).rlike("^[ 0-9]+$")
    return F.when(F.coalesce(ok, F.lit(False)), t)
