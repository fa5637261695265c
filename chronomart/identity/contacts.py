"""Normalisation of names and contact details for matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def with_contacts(customers_df: DataFrame) -> DataFrame:
    """Normalise `email` and `phone` and unpivot them into `channel` and `contact`. Invalid contacts become null."""
    email = F.lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    contact_cols = {
        "email": F.when(email.contains("@"), email),
        "phone": F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    }
    id_cols = [name for name in customers_df.columns if name not in contact_cols]
    return customers_df.withColumns(contact_cols).unpivot(
        id_cols, list(contact_cols), "channel", "contact"
    )


def normalise_name(full_name: Column) -> Column:
    """Lowercase a name, collapse punctuation, symbols and whitespace into single spaces, and trim it."""
    return F.trim(F.regexp_replace(F.lower(full_name), r"[^\p{L}\p{M}\p{N}]+", " "))


def sort_name_words(name: Column) -> Column:
    """Sort the words of a normalised name so that matching ignores word order."""
    return F.array_join(F.sort_array(F.split(name, " ")), " ")
