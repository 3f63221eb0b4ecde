"""Personal data replaced by keyed surrogates of the same kind.

Detected entities are e-mail and IP addresses, phone, card and social security
numbers, secret tokens, and names after a title.  The same entity gets the same
surrogate wherever it occurs, so texts stay coherent, and two entities never
share one: surrogates are drawn from a keyed hash, compared over the whole
corpus, and drawn again where they collide with each other or with real data,
names and addresses each time from a wider range, so that there is room for all.
Column expressions only; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import stored

# Titles tell the gender of the name that follows.
_MALE = "Mr|Herr|Monsieur|Señor|господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|госпожа"

#: Kinds of entity and their patterns; where several begin at one place, the first wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,})\b",
    "ip": r"\b(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.?\d)",
    "card": r"\b\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "name": rf"\b(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>")

# Given names by gender and script, and the syllables and endings of family names.
_GIVEN = {
    ("m", "latin"): "Adam Boris Carl Daniel Edgar Felix Gustav Henry Ivan Jonas Karl Leo Martin Nils Oscar Paul".split(),
    ("f", "latin"): "Anna Berta Clara Diana Emma Frida Greta Helen Ida Julia Karla Lena Maria Nora Olga Paula".split(),
    ("m", "cyrillic"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Фёдор".split(),
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия Мария Нина Ольга Полина Раиса Софья".split(),
}
_SYLLABLES = {"latin": "ba de fi go hu ka le mi no ru sa te vi wo za lo".split(), "cyrillic": "ба ве го ду жи ка ле ми но пу ра се ти фо ха зи".split()}
_ENDING = {("m", "latin"): "ner", ("f", "latin"): "ner", ("m", "cyrillic"): "нов", ("f", "cyrillic"): "нова"}


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _surrogate(key: str, value: Column, attempt: Column) -> Column:
    """A value of the same kind and format, drawn from a hash of key, entity and attempt."""
    # A name is known by its words, whatever its title; e-mail addresses do not depend on case.
    kind = F.col("kind")
    same = F.when(kind == "email", F.lower(value)).when(kind == "name", F.regexp_replace(value, r"^\S+ ", "")).otherwise(value)
    seed = F.concat_ws("\0", F.lit(key), same, attempt.cast("string"))
    digest = F.concat(*[F.sha2(F.concat_ws("\0", F.lit(str(k)), seed), 512) for k in range(2)])

    def number(i: Column | int, below: int) -> Column:
        return F.conv(F.substr(digest, (F.lit(i) * 4) % 250 + 1, F.lit(4)), 16, 10).cast("int") % below

    def letter(alphabet: str, i: Column) -> Column:
        return F.substr(F.lit(alphabet), number(i, len(alphabet)) + 1, F.lit(1))

    def like(text: Column, hexadecimal: bool = False) -> Column:
        """Each digit becomes a digit and each letter one of its case and script; the rest stays."""
        lower, upper = ("abcdef", "ABCDEF") if hexadecimal else ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

        def one(c: Column, i: Column) -> Column:
            return (F.when(c.rlike("[0-9]"), letter("0123456789", i)).when(c.rlike(r"[a-z\p{Ll}&&\p{IsLatin}]"), letter(lower, i))
                    .when(c.rlike(r"[\p{Lu}&&\p{IsLatin}]"), letter(upper, i)).when(c.rlike(r"[\p{Ll}&&\p{IsCyrillic}]"), letter("абвгдежзиклмнопрстуфхцчшэюя", i))
                    .when(c.rlike(r"[\p{Lu}&&\p{IsCyrillic}]"), letter("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", i)).otherwise(c))

        return F.array_join(F.transform(F.split(text, ""), one), "")

    wider = F.when(attempt > 0, F.substr(digest, F.lit(201), attempt * 2)).otherwise("")
    email = F.concat(like(F.substring_index(value, "@", 1)), wider, F.lit("@mail"), number(61, 100).cast("string"), F.lit(".example.org"))
    # First private addresses, then reserved ones, then any.
    network = F.when(attempt < 2, 10).when(attempt < 6, 240 + number(3, 16)).otherwise(1 + number(3, 255))
    ip = F.concat_ws(".", network.cast("string"), *[number(i, 256).cast("string") for i in range(3)])
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, like(F.substr(value, F.length(country) + 1)))

    def name(gender: str, script: str) -> Column:
        syllables = F.array(*map(F.lit, _SYLLABLES[script]))
        length = F.sequence(F.lit(1), 4 + F.least(attempt, F.lit(20)) * 2)
        family = F.concat(F.array_join(F.transform(length, lambda i: F.get(syllables, number(i, 16))), ""), F.lit(_ENDING[gender, script]))
        given = F.concat(F.get(F.array(*map(F.lit, _GIVEN[gender, script])), number(0, 16)), F.lit(" "))
        return F.concat(F.regexp_extract(value, r"^\S+ ", 0), F.when(same.contains(" "), given).otherwise(F.lit("")), F.initcap(family))

    male, cyrillic = value.rlike(f"^(?:{_MALE})\\b"), value.rlike(r"\p{IsCyrillic}+$")
    person = (F.when(male & cyrillic, name("m", "cyrillic")).when(male, name("m", "latin"))
              .when(cyrillic, name("f", "cyrillic")).otherwise(name("f", "latin")))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "name", person)
            .when(kind == "secret", like(value, hexadecimal=True)).otherwise(like(value)))


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """value, kind and surrogate for the distinct values in ``entities`` (value).

    No surrogate equals another one or a value of the table, letter case aside: of values that collide, the
    first in order keeps its surrogate and the others draw again.
    """
    spark = entities.sparkSession
    distinct = entities.where("value is not null").distinct()
    table = distinct.select("value", _kind(F.col("value")).alias("kind"), F.lit(0).alias("attempt"))
    while True:
        table = stored(spark, table.select("value", "kind", "attempt", _surrogate(key, F.col("value"), F.col("attempt")).alias("surrogate")), "surrogates")
        who = F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.col("value"))
        taken = (table.select(F.lower("surrogate").alias("drawn"), F.struct(F.lit(1).alias("order"), who.alias("value")).alias("owner"))
                 .union(table.select(F.lower("value"), F.struct(F.lit(0), F.lit("")))))
        owners = taken.groupBy("drawn").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first != last")
        losers = table.join(owners, F.lower("surrogate") == F.col("drawn")).where(F.struct(F.lit(1).alias("order"), who.alias("value")) != F.col("first"))
        losers = stored(spark, losers.select(F.col("value").alias("loser")), "collisions")
        if losers.isEmpty():
            return table.select("value", "kind", "surrogate")
        table = table.join(losers, F.col("value") == F.col("loser"), "left").select("value", "kind", (F.col("attempt") + F.col("loser").isNotNull().cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str, count: str | None = "n_replaced") -> DataFrame:
    """``documents`` with every entity in ``text`` replaced, and their number as ``count`` unless that is None.

    All rows and columns stay, whatever their names, except that ``count`` takes the place of a column so called.
    NULL and empty texts are unchanged.  ``key`` selects the surrogates: keep it secret, and use the same one to get
    the same surrogates again.
    """
    spark = documents.sparkSession
    columns = [c for c in documents.columns if c != count]
    # Most texts have no digit, @ or title at all; that is quick to see.
    has = F.coalesce(F.col("text").rlike(rf"[0-9@]|\b(?:{_MALE}|{_FEMALE})\b") & F.col("text").rlike(ENTITY), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    mentions = stored(spark, documents.where(has).select("doc_id", F.explode(F.array_distinct(found)).alias("value")).distinct(), "mentions")
    surrogates = entity_surrogates(mentions.select("value"), key)
    own, known, new = (_free_name(name, columns) for name in ("of", "surrogates", "new"))
    of_document = stored(spark, mentions.join(surrogates, "value").groupBy(F.col("doc_id").alias(own)).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias(known)), "surrogates")

    pieces = documents.where(has).join(of_document, F.col("doc_id").eqNullSafe(F.col(own)))

    def rebuild(values: Column) -> Column:
        def piece(between: Column, i: Column) -> Column:
            return F.concat(between, F.coalesce(F.try_element_at(known, F.get(values, i)), F.lit("")))

        return F.struct(F.array_join(F.transform(F.split("text", ENTITY, -1), piece), "").alias("text"), F.size(values).alias("n"))

    # As the variable of a lambda the list of entities is extracted once.
    replaced = pieces.withColumn(new, F.explode(F.transform(F.array(found), rebuild)))
    rest = documents.where(~has)
    if count is not None:
        replaced, rest = replaced.withColumn(count, F.col(f"{new}.n")), rest.withColumn(count, F.lit(0))
        columns.append(count)
    return rest.select(*columns).unionByName(replaced.withColumn("text", F.col(f"{new}.text")).select(*columns))


def _free_name(name: str, taken: list[str]) -> str:
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name
