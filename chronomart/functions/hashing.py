"""Hash keys and hash diffs, computed as lowercase hex MD5 so that other systems can reproduce them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators in the hash input. Changing one invalidates the stored hashes.
LINK_KEY_SEPARATOR = "||"
ATTRIBUTE_SEPARATOR = "|"

_HASH_BYTES = 16
# Prefix for packed non-hash strings. It makes them longer than a packed hash, so length distinguishes the two.
_NULL_HASH_SENTINEL = bytes(_HASH_BYTES + 1)


def normalised_key(business_key: Column) -> Column:
    """Cast the key to a trimmed, uppercase string so that case and padding variants match."""
    return F.upper(F.trim(business_key.cast("string")))


def hub_hash_key(business_key: Column) -> Column:
    """Return the hash key for a business key of any type."""
    return F.md5(normalised_key(business_key))


def link_hash_key(hub_hash_keys: Iterable[Column | str]) -> Column:
    """Return the hash key for a combination of hub keys. Key order matters."""
    return F.md5(F.concat_ws(LINK_KEY_SEPARATOR, *hub_hash_keys))


def hash_diff(attributes: Iterable[str]) -> Column:
    """Hash the attributes as strings for change detection. Nulls and empty strings produce the same hash."""
    string_values = F.array(*[F.col(name).cast("string") for name in attributes])
    return F.md5(F.array_join(string_values, ATTRIBUTE_SEPARATOR, null_replacement=""))


def packed(name: str) -> Column:
    """Encode a hex hash as binary, halving its size and preserving sort order. Other strings also round-trip."""
    value = F.col(name)
    is_hash = value.rlike(rf"\A[0-9a-f]{{{2 * _HASH_BYTES}}}\z")
    return F.when(is_hash, F.unhex(value)).otherwise(
        F.concat(F.lit(_NULL_HASH_SENTINEL), value.cast("binary"))
    )


def unpacked(name: str) -> Column:
    """Decode a column encoded by `packed` back to its original string."""
    value = F.col(name)
    non_hash_string = F.substr(value, F.lit(len(_NULL_HASH_SENTINEL) + 1)).cast(
        "string"
    )
    return F.when(F.length(value) == _HASH_BYTES, F.lower(F.hex(value))).otherwise(
        non_hash_string
    )
