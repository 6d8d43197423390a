"""Identify deleted accounts without retaining their usernames or password hashes.

A *fingerprint* (the ``mark`` column) is the SHA-256 of an id, username or password hash, prefixed with its identifier
type. The catalog retains the fingerprints of deleted accounts so that remaining references can be found later.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Table and log columns that identify an account, mapped to their identifier type.
CREDENTIAL_FIELDS = {
    "username": "name",
    "createur_nom": "name",
    "password_hash": "hash",
}
ACCOUNT_IDENTIFIER_FIELDS = {
    "user_id": "id",
    "new_user_id": "id",
    "createur_id": "id",
} | CREDENTIAL_FIELDS


def extract_fingerprints(row: Column, fields: Collection[str]) -> Column:
    """Return an array of fingerprints for the account identifiers among a struct's ``fields``, skipping nulls."""
    hash_inputs = (
        F.concat(F.lit(f"{ACCOUNT_IDENTIFIER_FIELDS[name]}:"), row[name].cast("string"))
        for name in fields
        if name in ACCOUNT_IDENTIFIER_FIELDS
    )
    return F.array_compact(
        F.array(*(F.unhex(F.sha2(hash_input, 256)) for hash_input in hash_inputs))
    )


def get_account_fingerprints(accounts: DataFrame) -> DataFrame:
    """Return (user_id, mark) rows with the fingerprints of each account's id, username and password hash."""
    fields = ["user_id", "username", "password_hash"]
    return accounts.select(
        "user_id",
        F.explode_outer(extract_fingerprints(F.struct(*fields), fields)).alias("mark"),
    )
