"""Parsing of submission request metadata and referrer URLs."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.json_text import parse_lenient_object
from leadlake.functions.text import null_if_empty
from leadlake.schemas import METADATA, make_string_struct

# Maps each campaign column of the submissions fact table to its URL query parameter.
TRACKED_PARAMETERS = {
    "form_source": "form-source",
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign",
}


def get_tracked_parameters(spark: SparkSession) -> dict[str, str]:
    """Return the URL query parameter name for each campaign column.

    Form providers use vendor-specific names for the referring-site parameter, so a Spark config
    such as ``spark.leadlake.parameter.form_source`` overrides the default.
    """
    return {
        column: spark.conf.get(f"spark.leadlake.parameter.{column}", default)
        for column, default in TRACKED_PARAMETERS.items()
    }


def parse_metadata(text: Column, *fields: str) -> Column:
    """Parse the given request metadata fields (default: all); null if the text is not an object."""
    return parse_lenient_object(
        text, make_string_struct(*fields) if fields else METADATA
    )


def extract_metadata_field(text: Column, field: str) -> Column:
    """Extract a single request metadata field, such as ``referer``."""
    return parse_metadata(text, field)[field]


def extract_query_string(url: Column) -> Column:
    """Extract a URL's raw query string, without the fragment; null if the URL is malformed."""
    return F.try_parse_url(url, F.lit("QUERY"))


def extract_query_parameter(query_string: Column, name: str) -> Column:
    """Extract a parameter's first value, undecoded; null if absent, while empty stays empty."""
    return F.get(
        F.regexp_extract_all(query_string, F.lit(rf"(?:^|&)\Q{name}\E=([^&]*)"), 1), 0
    )


def extract_hostname(url: Column) -> Column:
    """Extract a URL's lowercase hostname, even if it has underscores or accented characters."""
    authority = F.try_parse_url(url, F.lit("AUTHORITY"))
    return null_if_empty(F.lower(F.regexp_replace(authority, r"^.*@|:\d*\z", "")))
