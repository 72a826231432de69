"""Column protection and credential checks.

Encryption stays in Spark's built-in AES functions; only password hashing
and verification run in Python (Arrow-batched pandas UDFs), and both
deduplicate their inputs first so each distinct (secret, hash) pair is worked
on once however many rows share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions import crypto
from tableguard.functions.text import parse_decimal_text

PERMITTED_DECRYPT_ROLES = ("admin", "hr_manager", "finance_analyst")


def encrypt_columns(df: DataFrame, cols: list[str], passphrase: str) -> DataFrame:
    """Encrypt text columns with AES-256-GCM (random nonce) to base64.

    NULL stays NULL and other columns are untouched.  Encrypted columns are
    marked in the schema metadata; encrypting a marked column again is refused.
    """
    for c in cols:
        if crypto.is_marked_encrypted(df, c):
            raise ValueError(f"column {c} is already encrypted")
    keyed = crypto.with_key(df, passphrase)
    out = [crypto.marked(crypto.encrypt_text(F.col(c)), c, True) if c in cols else F.col(c)
           for c in df.columns]
    return keyed.select(*out)


def decrypt_columns(df: DataFrame, cols: list[str], passphrase: str, role: str,
                    permitted: tuple[str, ...] = PERMITTED_DECRYPT_ROLES, lenient: bool = False) -> DataFrame:
    """Decrypt columns for a permitted role; any other role is refused.

    A wrong passphrase fails the job; ``lenient`` gives NULL instead.
    """
    if role not in permitted:
        raise PermissionError(f"role {role} may not decrypt")
    keyed = crypto.with_key(df, passphrase)
    out = [crypto.marked(crypto.decrypt_text(F.col(c), lenient), c, False) if c in cols else F.col(c)
           for c in df.columns]
    return keyed.select(*out)


def rotate_key(df: DataFrame, cols: list[str], old: str, new: str, role: str) -> DataFrame:
    """Encrypt columns anew under another passphrase; a value that ``old`` doesn't decrypt fails the job."""
    return encrypt_columns(decrypt_columns(df, cols, old, role), cols, new)


def rotation_check(df: DataFrame, key: str, col: str, old: str, new: str) -> DataFrame:
    """Each value as ``new`` decrypts it, and whether ``old`` is refused (NULL for a NULL value)."""
    opened = crypto.with_key(df, new).select(key, F.col(col).alias("_stored"), crypto.decrypt_text(F.col(col)).alias(col))
    refused = F.when(F.col("_stored").isNotNull(), crypto.decrypt_text(F.col("_stored"), lenient=True).isNull())
    return crypto.with_key(opened, old).select(key, col, refused.alias("old_key_refused"))


def update_encrypted(df: DataFrame, col: str, where, factor: str, passphrase: str) -> DataFrame:
    """Multiply an encrypted decimal column by ``factor`` for rows matching ``where``.

    The value is decrypted, multiplied as a decimal, rounded half up to two
    places, written with two decimals and re-encrypted inside one expression,
    so plaintext exists only inside the task.  Other rows keep their
    ciphertext byte for byte.  Adds ``changed``.
    """
    keyed = crypto.with_key(df, passphrase)
    plain = crypto.decrypt_text(F.col(col))
    amount = parse_decimal_text(plain, 18, 2)
    hit = F.coalesce(where, F.lit(False)) & amount.isNotNull()
    raised = F.round(amount * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(22,2)").cast("string")
    new_value = F.when(hit, crypto.encrypt_text(raised)).otherwise(F.col(col))
    out = [crypto.marked(new_value, c, True) if c == col else F.col(c) for c in df.columns]
    return keyed.select(*out, hit.alias("changed"))


def _spread(df: DataFrame) -> DataFrame:
    """Deal few bytes of rows to all cores: hashing takes far longer than moving them."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def hash_secrets(df: DataFrame, col: str, out_col: str, iterations: int) -> DataFrame:
    """Salted PBKDF2 hash of each secret; equal secrets get different hashes."""
    return _spread(df).withColumn(out_col, crypto.hash_udf(iterations)(F.col(col)))


def verify_pairs(df: DataFrame, secret: str, stored: str, out_col: str = "verified") -> DataFrame:
    """Add whether ``stored`` verifies ``secret``, hashing each distinct pair once."""
    pairs = df.select(secret, stored).filter(F.col(secret).isNotNull() & F.col(stored).isNotNull()).distinct()
    pairs = _spread(pairs)
    checked = pairs.withColumn(out_col, crypto.verify_udf()(F.col(secret), F.col(stored)))
    out = df.join(checked, [secret, stored], "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(False)))


def verify_logins(requests: DataFrame, accounts: DataFrame, name_limit: int = 50,
                  default_ip: str = "127.0.0.1") -> DataFrame:
    """Check login requests against stored hashes and build login-log rows.

    ``requests``: attempt_id, username, password, ip_address.  Success needs
    exactly one account with the exact username and a verifying hash; a NULL
    password fails.  Unknown user and wrong password get the same message.
    The password never reaches the output.
    """
    acc = accounts.groupBy("username").agg(
        F.count(F.lit(1)).alias("_n"), F.first("password_hash").alias("_hash"), F.first("role").alias("_role")
    )
    joined = requests.join(acc, "username", "left").withColumn(
        "_hash", F.when(F.col("_n") == 1, F.col("_hash"))
    )
    checked = verify_pairs(joined, "password", "_hash", "_ok")
    ok = F.col("_ok")
    return checked.select(
        "attempt_id",
        F.substring("username", 1, name_limit).alias("username"),
        F.coalesce(F.col("ip_address"), F.lit(default_ip)).alias("ip_address"),
        ok.alias("success"),
        F.when(ok, F.col("_role")).alias("role"),
        F.when(ok, F.lit("Login successful")).otherwise(F.lit("Invalid username or password")).alias("message"),
    )


def provisioning_password(username) -> object:
    """The password an account is provisioned with: 'Welcome-' + username."""
    return F.concat(F.lit("Welcome-"), username)


def default_password_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose hash still verifies their provisioning password."""
    cand = accounts.withColumn("_pw", provisioning_password(F.col("username")))
    checked = verify_pairs(cand, "_pw", "password_hash", "_ok")
    return checked.filter("_ok").select("account_id", "username", "role")


def bound_lookup(values: DataFrame, value_col: str, accounts: DataFrame) -> DataFrame:
    """Per untrusted value: matching accounts (exact username) and the highest role.

    Values are joined as data, never spliced into query text, so quote and
    comment payloads match only an account with that literal name.
    """
    acc = accounts.groupBy("username").agg(
        F.count(F.lit(1)).alias("match_count"), F.max("role").alias("max_role")
    )
    v = values.select(F.col(value_col).alias("input_value")).filter(F.col("input_value").isNotNull()).distinct()
    out = v.join(acc, v["input_value"] == acc["username"], "left")
    return out.select("input_value", F.coalesce("match_count", F.lit(0)).alias("match_count"), "max_role")


def bound_lookup_one(spark, accounts: DataFrame, value: str) -> DataFrame:
    """Single-value form through a parameterised SQL statement (the value is bound)."""
    return spark.sql(
        "SELECT count(*) AS match_count, max(role) AS max_role FROM {acc} WHERE username = :v",
        args={"v": value}, acc=accounts,
    )
