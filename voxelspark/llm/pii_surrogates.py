"""Replace personal data and secrets by surrogates of the same kind.

Entities are found by pattern: e-mail addresses, phone, card and network
numbers, secret tokens, and names.  A name is known by what stands around it, a title,
an introduction such as "my name is" or an address behind it, or by a common given name.
After a title or an introduction, up to two capitalised words count as the name.  Each
person or number gets one surrogate for the whole corpus, drawn from a keyed hash,
however an address is capitalised, a number is spaced or a person is titled.  Addresses of
one domain keep a domain in common, people of one family name a family name.  A surrogate keeps the format: digits stand for digits and letters for letters of the same
case and script, card numbers stay valid, and names keep gender and script.
Surrogates that another entity has already, or that are themselves an entity of
the corpus, are drawn again, and get longer after a few draws, until all are distinct.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.session import work_root

#: Given names by gender and script; a name's surrogate comes from its own list.
GIVEN_NAMES = {
    "female latin": "Anna Maria Julia Laura Emma Sophie Clara Elena Marta Lucia Alice Sarah Mary Linda Claire Camille".split(),
    "male latin": "Peter Thomas Michael David Daniel Martin Paul Lucas Pablo Carlos Pierre Louis John James Robert Hans".split(),
    "female cyrillic": "Анна Мария Ольга Елена Наталья Ирина Татьяна Светлана".split(),
    "male cyrillic": "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split(),
}

#: Titles before a name, by the gender that they tell; the last ones tell none.
TITLES = {
    "female": "Mrs Ms Frau Sra Señora Madame Mme госпожа г-жа".split(),
    "male": "Mr Herrn Herr Señor Monsieur господин г-н".split(),
    None: "Dr Professor Prof Doktor".split(),
}
#: Offices that follow a title in place of a name.
OFFICES = "President Chairman Speaker Minister Justice Präsident Präsidentin Ministerin Kanzler Kanzlerin".split()
#: Words after which people say their own names.
INTRODUCTIONS = ["y name is", "ch heiße", "ein Name ist", "e m'appelle", "e llamo", "i nombre es", "еня зовут"]

WORD = r"\p{Lu}(?:\p{Ll}|['’]\p{Lu})\p{Ll}*+(?:-?\p{Lu}\p{Ll}++)*+"
TITLE = r"(?:(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? )++"
NAMES = [
    rf"{TITLE}(?!(?:{'|'.join(OFFICES)})(?!\p{{L}})){WORD}(?: {WORD})?",
    rf"(?=\p{{Lu}})(?<=(?:{'|'.join(INTRODUCTIONS)}) ){WORD}(?: {WORD})?",
    rf"(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)}) {WORD}",
    rf"{WORD} {WORD}(?= <[^<>\s@]++@)",
]

#: Patterns by kind, tried in this order.  None can match inside a longer run of its own characters.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "token": r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{32,128}|(?:sk|pk|ghp|AKIA)[-_]?[0-9A-Za-z]{16,64})(?![0-9A-Za-z])",
    "card": r"(?<![0-9.-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9]|[.-][0-9])",
    "phone": r"(?<![0-9])\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ -]?[0-9]{2,4}){2,4}(?![0-9])",
    "network": r"(?<![0-9.])(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}(?![0-9]|\.[0-9])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(NAMES)})(?!\p{{L}})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
#: Draws before surrogates get longer, one character a draw.
SHORT_DRAWS = 3


def entities(text: Column) -> Column:
    """All entities of a text in order; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))


def _kind(entity: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _check_digit_sum(digits: Column) -> Column:
    """Sum of the card number check over an array of digits, the last one counted once."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    terms = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(terms, F.lit(0), lambda total, d: total + d)


def _digits(text: Column) -> Column:
    return F.split(F.regexp_replace(text, "[^0-9]", ""), "").cast("array<int>")


def _number(key: Column, place: Column) -> Column:
    """A number from 0 to 65,535 for each place, drawn from a hash in hexadecimal."""
    return F.conv(F.substring(key, place % 60 + 1, F.lit(4)), 16, 10).cast("int")


def _letters(entity: Column, key: Column, hexadecimal: Column) -> Column:
    """Another string of the same format: digits, cases and scripts stay where they are."""
    pick = lambda letters, n: F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1))

    def change(char: Column, place: Column) -> Column:
        n = _number(key, place)
        letter = F.when(char.rlike(r"\p{IsCyrillic}"), pick(CYRILLIC, n)).when(hexadecimal, pick("abcdef", n)).otherwise(pick(LATIN, n))
        return (
            F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(entity, ""), change), "")


def _identity(entity: Column, kind: Column) -> Column:
    """What stays the same however the entity is written."""
    return F.when(kind == "email", F.lower(entity)).when(
        kind.isin("phone", "card"), F.regexp_replace(entity, "[^0-9+]", "")).when(
        kind == "name", F.regexp_replace(entity, f"^{TITLE}", "")).otherwise(entity)


def _titled_gender(entity: Column) -> Column:
    """The gender that the title of a name tells, or null."""
    titled = lambda gender: entity.rlike(rf"^(?:{'|'.join(TITLES[gender])})\.? ")
    return F.when(titled("female"), "female").when(titled("male"), "male")


def _given_name(given: Column, gender: Column, key: Column) -> Column:
    """A given name of the same script and gender; where nothing else tells it, the last letter does."""
    script = F.when(given.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    group = F.concat_ws(" ", F.coalesce(gender, F.when(given.rlike("[aая]$"), "female").otherwise("male")), script)
    for name, names in GIVEN_NAMES.items():
        group = F.when(given.isin(names), name).otherwise(group)
    chosen = given
    for name, names in GIVEN_NAMES.items():
        pick = F.element_at(F.array(*map(F.lit, names)), _number(key, F.lit(0)) % len(names) + 1)
        chosen = F.when(group == name, pick).otherwise(chosen)
    return chosen


def _surrogate(identity: Column, kind: Column, gender: Column, key: Column, shared_key: Column, extra: int) -> Column:
    """A surrogate of the entity's kind, fixed by the keys; some kinds get ``extra`` characters more.

    ``shared_key`` is that of the domain of an address, or of a family name.
    """
    letters = F.substring(F.translate(key, "0123456789", "ghijklmnop"), 41, extra)
    digits = F.substring(F.translate(key, "abcdef", "012345"), 41, extra)
    like = _letters(identity, key, F.lit(False))
    domain = F.substring(F.translate(shared_key, "0123456789", "ghijklmnop"), 1, 10)
    mail = F.concat(_letters(F.substring_index(identity, "@", 1), key, F.lit(False)), letters, F.lit("@"), domain, F.lit(".example.org"))
    network = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(key, i * 4) % 255 + 1).cast("string")), ".")
    body = F.regexp_replace(like, "[0-9]$", "0")
    card = F.regexp_replace(body, F.lit("0$"), ((10 - _check_digit_sum(_digits(body)) % 10) % 10).cast("string"))
    family = F.concat(_letters(F.substring_index(identity, " ", -1), shared_key, F.lit(False)), letters)
    given = _given_name(F.substring_index(identity, " ", 1), gender, key)
    name = F.when(identity.contains(" "), F.concat(given, F.lit(" "), family)).otherwise(family)
    return (
        F.when(kind == "email", mail).when(kind == "network", network).when(kind == "card", card)
        .when(kind == "token", _letters(identity, key, identity.rlike("^[0-9A-Fa-f]+$")))
        .when(kind == "name", name)
        .otherwise(F.concat(like, digits)))


def _written_like(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the entity's capitals, title, or spaces between the digits."""
    capital = F.concat(F.upper(F.substring(surrogate, 1, 1)), F.expr("substring(surrogate, 2)"))
    mail = F.when(entity == F.upper(entity), F.upper(surrogate)).when(entity.rlike(r"^\p{Lu}"), capital).otherwise(surrogate)
    new = F.regexp_replace(surrogate, "[^0-9]", "")
    upto = lambda place: F.length(F.regexp_replace(F.substring(entity, F.lit(1), place), "[^0-9]", ""))
    spaced = F.array_join(F.transform(
        F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(new, upto(i + 1), F.lit(1))).otherwise(c)), "")
    rest = F.substring(new, upto(F.length(entity)) + 1, F.length(new))
    return F.when(kind == "email", mail).when(kind.isin("phone", "card"), F.concat(spaced, rest)).when(
        kind == "name", F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), surrogate)).otherwise(surrogate)


def assign_surrogates(found: DataFrame, secret: str) -> DataFrame:
    """``entity, surrogate`` for each distinct ``entity``, no surrogate for two or in the corpus.

    Sixteen-digit numbers that fail the card check are no cards and stay.
    """
    distinct = found.distinct().withColumn("kind", _kind(F.col("entity")))
    distinct = distinct.where((F.col("kind") != "card") | (_check_digit_sum(_digits(F.col("entity"))) % 10 == 0))
    distinct = distinct.withColumn("identity", _identity(F.col("entity"), F.col("kind"))).checkpoint()
    gender = F.min(F.when(F.col("kind") == "name", _titled_gender(F.col("entity")))).alias("gender")
    waiting, given = distinct.groupBy("kind", "identity").agg(gender).checkpoint(), None
    known = waiting.select(F.col("identity").alias("surrogate"))
    for draw in count():
        key = F.sha2(F.concat_ws("\n", F.lit(secret), "kind", "identity", F.lit(draw)), 256)
        shared = F.substring_index("identity", "@", -1)
        shared = F.when(F.col("kind") == "name", F.substring_index("identity", " ", -1)).otherwise(shared)
        shared_key = F.sha2(F.concat_ws("\n", F.lit(secret), shared), 256)
        drawn = waiting.withColumn("surrogate", _surrogate(
            F.col("identity"), F.col("kind"), F.col("gender"), key, shared_key, max(0, draw + 1 - SHORT_DRAWS)))
        first = Window.partitionBy("surrogate").orderBy("kind", "identity")
        taken = known if given is None else known.union(given.select("surrogate"))
        new = (
            drawn.withColumn("turn", F.row_number().over(first)).where("turn = 1").drop("turn")
            .join(taken, "surrogate", "left_anti").select("kind", "identity", "surrogate").checkpoint())
        given = new if given is None else given.union(new)
        waiting = waiting.join(new, ["kind", "identity"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return distinct.join(given, ["kind", "identity"]).select(
        "entity", _written_like(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("surrogate"))


def replace_entities(
    docs: DataFrame, secret: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc, text, n_entities`` for every input row, with all entities replaced.

    Only documents that hold entities are written aside and shuffled.  Null texts stay null, and
    repeated rows are replaced alike, each one for itself.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    holds = F.coalesce(F.col("text").rlike(ANY), F.lit(False))  # ends at the first entity
    clean = rows.where(~holds).select("doc", "text", F.lit(0).alias("n_entities"))
    held = rows.where(holds).select(
        F.struct("doc", F.xxhash64("text").alias("hash")).alias("key"), "text", entities(F.col("text")).alias("entities")).checkpoint()
    places = held.select("key", "entities").dropDuplicates(["key"]).select("key", F.posexplode("entities").alias("place", "entity"))
    surrogates = assign_surrogates(places.select("entity"), secret)
    new = (
        places.join(surrogates, "entity", "left")
        .groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("surrogate", "entity").alias("new")))).alias("new"),
            F.count("surrogate").cast("int").alias("n_entities")))
    pieces = F.zip_with(F.split("text", ANY, -1), F.col("new.new"), lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))))
    held, new = held.alias("a"), new.alias("b")
    same = F.col("a.key.doc").eqNullSafe(F.col("b.key.doc")) & (F.col("a.key.hash") == F.col("b.key.hash"))
    return clean.union(held.join(new, same).select("a.key.doc", F.array_join(pieces, "").alias("text"), "n_entities"))
