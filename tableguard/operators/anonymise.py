"""Copies in which nobody is named: pseudonyms for ids, invented personal data, change logs without secrets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.tokens import INNER, OUTER, keyed_digest, with_pads
from tableguard.session import ensure_checkpoint_dir

DRAWN_DIGITS = 14
FIRST_NAMES = ["Ada", "Bora", "Cem", "Deniz", "Ece", "Firuze", "Gül", "Hakan", "Işık", "Jale", "Kaya", "Lale", "Mert", "Nil", "Oya", "Pelin"]
LAST_NAMES = ["Akarsu", "Bozkır", "Çınar", "Dağlı", "Erguvan", "Fidan", "Gündüz", "Harman", "Irmak", "Kestane", "Limon", "Menekşe", "Nehir", "Ova"]
SECRET_FIELDS = ["password_hash", "salary", "national_id"]


def pseudonyms(values: DataFrame, column: str, secret: str, digits: int = DRAWN_DIGITS) -> DataFrame:
    """(column, pseudonym) for each distinct text: 1 to 11 letters and digits that only ``secret`` ties to the text.

    No two texts share a pseudonym, and none is one of the texts. A pseudonym is drawn from a text's keyed digest;
    those that clash are all drawn again with the next number, so the result hangs on the texts and
    the secret only. ``digits``: hexadecimal digits drawn, 14 at most.
    """
    ensure_checkpoint_dir(values.sparkSession)
    texts = values.select(column).filter(F.col(column).isNotNull()).distinct().checkpoint()
    taken, settled, left, draw = texts.select(F.col(column).alias("pseudonym")), [], texts, 0
    while not left.isEmpty():
        drawn = F.conv(F.substring(keyed_digest(F.concat(F.lit(f"{draw}:"), F.col(column))), 1, digits), 16, 36)
        made = with_pads(left, secret).select(column, F.lower(drawn).alias("pseudonym")).checkpoint()
        several = made.groupBy("pseudonym").count().filter("count > 1").select("pseudonym")
        clashes = taken.unionByName(several)
        settled.append(made.join(clashes, "pseudonym", "left_anti").select(column, "pseudonym"))
        left = made.join(clashes, "pseudonym", "left_semi").select(column).checkpoint()
        taken, draw = taken.unionByName(settled[-1].select("pseudonym")), draw + 1
    return reduce(DataFrame.unionByName, settled, texts.limit(0).withColumn("pseudonym", F.col(column)))


def _one_of(names: list[str], by: str) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(F.lit(names[0]), by), F.lit(len(names))) + 1).cast("int"))


def pseudonymised(db: dict[str, DataFrame], people: list[str], secret: str, digits: int = DRAWN_DIGITS) -> dict[str, DataFrame]:
    """All tables, with pseudonyms for national_id and invented personal data in ``people``, and without any notes.

    Rows that shared a national_id still do, and then share their names and phone too. Ids, references and
    all other columns stay; NULL stays NULL.
    """
    names = pseudonyms(reduce(DataFrame.unionByName, (db[t].select("national_id") for t in people)), "national_id", secret, digits)
    invented = {
        "first_name": _one_of(FIRST_NAMES, "pseudonym"), "last_name": _one_of(LAST_NAMES, "pseudonym"),
        "phone": F.concat(F.lit("0000 "), F.lpad(F.pmod(F.xxhash64("pseudonym"), F.lit(10**7)).cast("string"), 7, "0")),
        "email": F.concat(F.lit("person"), F.col("id").cast("string"), F.lit("@example.org")),
        "address": F.concat(F.lit("Example Street "), (F.pmod(F.xxhash64("pseudonym"), F.lit(400)) + 1).cast("string")),
    }
    copy = {}
    for table, df in db.items():
        columns = {c: F.col(c) for c in df.columns}
        if "notes" in columns:
            columns["notes"] = F.lit(None).cast("string")
        if table in people:
            columns |= {c: F.when(F.col(c).isNotNull(), made) for c, made in invented.items() if c in columns}
            columns["national_id"] = F.col("pseudonym")
            df = df.join(names, "national_id", "left")
        copy[table] = df.select(*(value.alias(c) for c, value in columns.items()))
    return copy


def _same_value(value: Column) -> Column:
    """A text that two JSON values share if they are equal: numbers by value, everything else by type and text."""
    kind = F.schema_of_variant(value)
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    exact = F.try_variant_get(value, "$", "decimal(38,18)").cast("string")
    return F.when(number, F.concat(F.lit("number "), F.coalesce(exact, F.try_variant_get(value, "$", "double").cast("string")))).otherwise(
        F.to_json(value))


def redacted_log(log: DataFrame, secret: str, fields: list[str] = SECRET_FIELDS) -> DataFrame:
    """The change log, one row for each log_id, with keyed tokens for the secret fields of both images.

    Equal values of one field get equal tokens everywhere, so changes stay visible. NULL values and
    missing fields stay as they are; an image that isn't a JSON object becomes NULL. ``redacted_values`` counts the tokens.
    """
    rows = with_pads(log.distinct(), secret)

    def hidden(name: Column, value: Column) -> Column:
        return name.isin(fields) & ~F.coalesce(F.is_variant_null(value), F.lit(True))

    def token(name: Column, value: Column) -> Column:
        text = F.concat(F.lit('"token:'), keyed_digest(F.concat(name, F.lit("="), _same_value(value))), F.lit('"'))
        return F.when(hidden(name, value), F.parse_json(text)).otherwise(value)

    images = {c: F.when(F.json_object_keys(c).isNotNull(), F.from_json(c, "map<string,variant>")) for c in ("old_data", "new_data")}
    rows = rows.withColumns({f"_{c}": image for c, image in images.items()})
    many = sum((F.coalesce(F.size(F.map_filter(f"_{c}", hidden)), F.lit(0)) for c in images), F.lit(0))
    return rows.withColumns({"redacted_values": many.cast("int")} | {c: F.to_json(F.transform_values(f"_{c}", token)) for c in images}).drop(
        INNER, OUTER, *(f"_{c}" for c in images))
