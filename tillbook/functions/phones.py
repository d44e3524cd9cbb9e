"""Phone number validation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Kawi, Tangsa, Kaktovik and Nag Mundari numerals, which are missing from Java 17's Unicode data.
EXTRA_UNICODE_NUMERALS = (
    r"\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1D2C0}-\x{1D2D3}\x{1E4F0}-\x{1E4F9}"
)
# Match 10 or 11 numeric characters in any script. Unlike $, \z rejects a trailing newline.
PHONE_PATTERN = r"\A[\p{N}" + EXTRA_UNICODE_NUMERALS + r"]{10,11}\z"


def is_valid_phone(phone: Column) -> Column:
    """Return whether the raw, untrimmed phone number is valid. Nulls are invalid."""
    return coalesce(phone.rlike(PHONE_PATTERN), lit(False))
