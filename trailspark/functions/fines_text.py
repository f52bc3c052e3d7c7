"""Parsing the scraped fines register: amounts, decision dates and quoted-article lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number after commas and spaces are removed: optional sign, digits, an optional
# fraction and an optional exponent. Anything else (Unknown, n/a, currency signs, stray letters,
# nan, inf) is not an amount.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ARTICLE_SEPARATOR = ", "


def fine_amount(col: str = "fine_eur") -> Column:
    """The fine in euro as a double, or null when the text is not a plain number."""
    cleaned = F.translate(F.col(col), ", ", "")
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.cast("double"))


def decision_date(col: str = "decision_date") -> Column:
    """The decision date read strictly as yyyy-MM-dd (impossible dates give null)."""
    c = F.col(col)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def quoted_articles(col: str = "quoted_articles") -> Column:
    """The quoted articles in order; null is empty text, so it gives one empty article."""
    return F.split(F.coalesce(F.col(col), F.lit("")), ARTICLE_SEPARATOR, -1)
