"""Short, stable names for questions whose wording differs from form to form."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs of (keywords, short title). A title matches a rule if it contains every keyword as a
# substring, even inside a word. The first matching rule wins.
SHORT_TITLE_RULES = (
    ("name", "name"),
    ("email", "email"),
    ("phone", "phone"),
    ("citizen", "is_us_citizen"),
    ("resident", "is_us_citizen"),
    ("region", "region"),
    ("state", "state"),
    ("province", "province"),
    ("territory", "province"),
    ("country other", "country_other"),
    ("country", "country"),
    ("city", "city"),
    ("location", "location"),
    ("career", "career_status"),
    ("education", "career_status"),
    ("employment", "employment_status"),
    ("income", "annual_income"),
    ("funding", "available_funding"),
    ("refer", "is_referred"),
    ("congrat", "congratulations"),
)


def short_title(title: Column) -> Column:
    """Return the short title of the first matching rule, falling back to the original title."""
    lowercase_title = F.lower(title)
    matches = [
        F.when(
            reduce(and_, map(lowercase_title.contains, keywords.split())), short_name
        )
        for keywords, short_name in SHORT_TITLE_RULES
    ]
    return F.coalesce(*matches, title)
