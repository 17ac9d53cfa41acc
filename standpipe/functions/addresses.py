"""Parse street addresses such as '12 Mill Road'. Other text, such as directions, yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, trim

_NUMBER_AND_STREET = r"(?s)\A([0-9]{1,9}) (.+)\z"


def _extract_address_part(address: Column | str, group: int) -> Column:
    return nullif(regexp_extract(trim(address), _NUMBER_AND_STREET, group), lit(""))


def extract_house_number(address: Column | str) -> Column:
    """Extract the leading house number as an integer."""
    return _extract_address_part(address, 1).cast("int")


def extract_street_name(address: Column | str) -> Column:
    """Extract the text after the house number, lowercased."""
    return lower(_extract_address_part(address, 2))
