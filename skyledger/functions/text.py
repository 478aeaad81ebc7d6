"""Strict parsing of text fields.

A plain cast is too permissive for raw data: it accepts ``2026-1`` as a date and ``1d`` and ``NaN`` as
numbers, and truncates 3.7 to 3. These parsers validate the format first and return null for malformed values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
SHORT_INTEGER_PATTERN = r"^[+-]?[0-9]{1,9}\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_date(text: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def read_double(text: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = f"try_cast({text} AS double)"
    is_valid = f"{text} RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('inf')"
    return expr(f"CASE WHEN {is_valid} THEN {number} END")


def read_int(text: str) -> Column:
    """Parse a 32-bit integer, accepting whole-number decimals such as ``3.0``."""
    number = f"try_cast({text} AS double)"
    is_valid = f"{text} RLIKE r'{DECIMAL_PATTERN}' AND {number} % 1 = 0"
    return expr(f"CASE WHEN {is_valid} THEN try_cast({number} AS int) END")


PARSERS = {"date": read_date, "double": read_double, "int": read_int}


def folded_name(name: str) -> Column:
    """Trim, NFC-normalise and lowercase a name for matching misspellings.

    Spark has no function for Unicode normalisation or locale-independent lowercasing, so this calls the Java
    libraries bundled with it.
    """
    normalised = (
        f"java_method('com.ibm.icu.text.Normalizer', 'compose', trim({name}), false)"
    )
    lowercased = f"java_method('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', {normalised})"
    return expr(f"CASE WHEN {name} IS NOT NULL THEN {lowercased} END")
