"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone and card numbers, IP addresses, account numbers, access
keys and names after a title are found by one pattern. Plain numbers stay: a
card number without gaps must have the right check digit, and four numbers
after a word like "version" are no address. Each entity gets a surrogate
derived from a secret key: characters are replaced by others of their kind,
script and case, signs stay, and names follow the title's gender. The same
entity gets the same surrogate everywhere, so references stay readable.

Two entities could by chance get one surrogate, or an entity the real value of
another. All distinct entities of the corpus are therefore checked, and those
in conflict derive again with a higher attempt number until none is left.

Everything is a column expression; texts stay inside the engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.storage import stored

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Госпожа")
#: Titles that tell no gender.
OTHER_TITLES = ("Dr", "Prof", "Professor")

_ANY_TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
_TITLE_BEGIN = "".join(sorted({title[0] for title in MALE_TITLES + FEMALE_TITLES + OTHER_TITLES}))
#: Parts of a name that are kept: they tell nobody apart.
_PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "bin", "ibn", "al", "ten", "ter", "zu")
_KEPT = rf"(?:{'|'.join(_PARTICLES)}|(?:Dr|Prof|Jr)\b\.?)"
#: Initials, or a word with inner capitals, hyphens and apostrophes, but without a genitive's ending.
_NAME_WORD = rf"(?!(?:{_ANY_TITLE})\b)(?:(?:\p{{Lu}}\.-?)+|\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:['’-](?!s(?!\p{{L}}))[\p{{L}}\p{{M}}]++)*+)"
_NAME = rf"(?:{_KEPT}\s){{0,3}}{_NAME_WORD}(?:\s(?:{_KEPT}\s){{0,3}}{_NAME_WORD})*+(?:\sJr\b\.?)?"
#: One character before and one after rule out most words before the titles are compared.
_TITLED = rf"(?=[\p{{Lu}}{''.join(sorted({p[0] for p in _PARTICLES}))}])(?<=\s)(?<=(?=[{_TITLE_BEGIN}])\b(?:{_ANY_TITLE})\.?\s){_NAME}"

#: Beginnings of access keys that name their issuer, with what follows.
SECRETS = {
    "AKIA": "[0-9A-Z]{16}", "ASIA": "[0-9A-Z]{16}", "AIza": "[0-9A-Za-z_-]{35}", "gh[oprsu]_": "[0-9A-Za-z]{36,255}", "github_pat_": "[0-9A-Za-z_]{40,255}",
    "xox[abeprs]-": "[0-9A-Za-z-]{10,255}", "[rs]k_(?:live|test)_": "[0-9A-Za-z]{16,255}", "eyJ": r"[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+",
}
_SECRET = "|".join(f"{begin}{rest}" for begin, rest in SECRETS.items())
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_VERSION = r"(?i:version|release|firmware|build|\bv)[ .:]{0,2}"
#: Digits without gaps that are a card number only with the right check digit.
_UNBROKEN = "^[0-9]{12,19}$"

_MAILBOX = r"[\p{L}\p{N}._%+-]"
# A mailbox begins where its run of characters does, after another entity, or at the 64th character before the sign.
_EMAIL = rf"(?={_MAILBOX})(?:(?<!{_MAILBOX})|\G|(?={_MAILBOX}{{64}}@)){_MAILBOX}{{1,64}}+@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+"
#: Text without spaces puts letters right before and after an entity, so numbers end only at digits, and only codes that
#: hold letters themselves need a word's start.
_WORD_BEGIN, _WORD_END = "(?<![0-9A-Za-z])", "(?![0-9A-Za-z])"
_CODES = {
    "secret": rf"(?=[Aaegxrs])(?:{_SECRET})",
    "token": r"(?=[0-9A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,128}",
    "account": r"(?=[A-Z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
}
_NUMBERS = {
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "ip": rf"(?=[0-9])(?<![0-9]|[0-9]\.)(?<!{_VERSION})(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "card": r"(?=[0-9])(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "social": r"(?=[0-9])(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
}
#: Kinds of entities with their patterns, in order of precedence.
KINDS = {"email": _EMAIL} | {kind: f"{_WORD_BEGIN}(?:{p}){_WORD_END}" for kind, p in _CODES.items()} | _NUMBERS | {"name": _TITLED}


def _any_of(patterns: dict[str, str]) -> str:
    return "|".join(f"(?:{p})" for p in patterns.values())


#: All kinds but e-mail addresses. What several kinds ask of a place in the text is looked at once for all of them.
_WITHOUT_EMAIL = f"{_WORD_BEGIN}(?:(?:{_any_of(_CODES)}){_WORD_END}|{_TITLED})|(?=[+0-9])(?:{_any_of(_NUMBERS)})"
PATTERN = f"{_EMAIL}|{_WITHOUT_EMAIL}"
#: Every entity but an e-mail address has a digit, a title before it or an access key's beginning, told by a rare character.
_SIGN = rf"(?=[0-9_Axy{_TITLE_BEGIN}])(?:[0-9_]|A(?:KIA|SIA|Iza)|xox|yJ|(?:{_ANY_TITLE})\.?\s)"

#: Alphabets from which a character's substitute is taken, by the characters that they replace.
ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"[\p{IsLatin}&&\p{Ll}]", "áéíóúàèìòùâêîôûäëïöüñç"),
    (r"[\p{IsLatin}&&\p{Lu}]", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜÑÇ"),
    (r"[\p{IsCyrillic}&&\p{Ll}]", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"[\p{IsGreek}&&\p{Ll}]", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"[\p{IsGreek}&&\p{Lu}]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡林郭何高罗"),
)
#: First names by script and gender.
FIRST_NAMES = {
    "latin": {
        "m": "Adam,Bruno,Carl,David,Emil,Felix,Georg,Hugo,Ivan,Jonas,Karim,Leo,Martin,Noel,Oscar,Paul,Robert,Simon,Thomas,Victor",
        "f": "Anna,Bella,Clara,Diana,Emma,Flora,Greta,Helena,Irina,Julia,Karla,Laura,Maria,Nora,Olivia,Paula,Rosa,Sofia,Teresa,Vera",
        "n": "Alex,Andrea,Ariel,Charlie,Jamie,Jordan,Kim,Luca,Morgan,Nikita,Noa,Quinn,Robin,Sasha,Taylor",
    },
    "cyrillic": {"m": "Иван,Пётр,Андрей,Борис,Виктор,Глеб,Денис,Егор,Максим,Олег", "f": "Анна,Вера,Галина,Дарья,Елена,Ирина,Мария,Нина,Ольга,Софья", "n": "Валя,Женя,Саша,Слава,Шура"},
}


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 512)


def _draw(digest: Column, place: Column, size: int) -> Column:
    """A number below ``size`` from the digest, another for every place."""
    return F.pmod(F.conv(F.substr(digest, F.pmod(place * 5, F.lit(120)) + 1, F.lit(8)), 16, 10).cast("long") + place * (place >= 24).cast("int"), F.lit(size)).cast("int")


def _substituted(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced by one of its alphabet; other characters stay."""

    def one(char: Column, place: Column) -> Column:
        out = F.when(F.lit(False), char)
        for replaced, alphabet in ALPHABETS:
            out = out.when(char.rlike(replaced), F.substr(F.lit(alphabet), _draw(digest, place, len(alphabet)) + 1, F.lit(1)))
        return out.otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def kind_of(entity: Column) -> Column:
    whole = [F.when(entity.rlike(f"^(?:{p})$"), name) for name, p in KINDS.items() if name != "name"]
    return F.coalesce(*whole, F.lit("name"))


def _given(word: Column, role: Column, attempt: Column, digest: Column) -> Column:
    """A first name of the role's gender; later attempts add letters, since the lists are short."""
    def one(script: str, letter: str) -> Column:
        choose = lambda names: F.element_at(F.split(F.lit(names), ","), _draw(digest, F.lit(0), names.count(",") + 1) + 1)
        listed = F.coalesce(*[F.when(role == gender, choose(names)) for gender, names in FIRST_NAMES[script].items()])
        more = F.repeat(F.lit(letter), F.greatest(attempt - 1, F.lit(0)) * 2)
        return F.concat(listed, F.when(attempt > 1, _substituted(more, digest)).otherwise(F.lit("")))

    return F.when(word.rlike(r"\p{IsCyrillic}"), one("cyrillic", "а")).otherwise(one("latin", "a"))


def surrogate(entity: Column, role: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``entity``: of a word of a name if it has a ``role``
    (``m``, ``f`` or, of unknown gender, ``n`` for a first name, ``last`` for others), else of the whole."""
    digest = _digest(key, F.lower(entity), attempt.cast("string"))
    # Short names run out of surrogates, and so do short mailboxes; later attempts are longer.
    longer = F.floor(attempt / 4).cast("int")
    letter = F.regexp_extract(F.concat(entity, F.lit("a")), r"\p{Ll}", 0)
    stem, dot = F.regexp_replace(entity, r"\.$", ""), F.regexp_extract(entity, r"\.$", 0)
    own = F.concat(_substituted(F.concat(stem, F.repeat(letter, longer)), digest), dot)
    domain = F.regexp_extract(entity, r"@(.*)\.[^.]+$", 1)
    email = F.concat(
        _substituted(F.concat(F.substring_index(entity, "@", 1), F.repeat(F.lit("0"), longer)), digest), F.lit("@"),
        _substituted(domain, _digest(key, F.lower(domain))), F.regexp_extract(entity, r"\.[^.]+$", 0),
    )
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: _draw(digest, i, 254) + 1), ".")
    hexadecimal = F.when(F.upper(entity) == entity, F.upper(F.substr(digest, F.lit(1), F.length(entity)))).otherwise(F.substr(digest, F.lit(1), F.length(entity)))
    issuer = F.regexp_extract(entity, f"^(?:{'|'.join(SECRETS)})", 0)
    secret = F.concat(issuer, _substituted(F.substr(entity, F.length(issuer) + 1), digest))
    kind = kind_of(entity)
    return (
        F.when(role == "last", own).when(role != "", _given(entity, role, attempt, digest))
        .when(kind == "email", email).when(kind == "ip", octets).when(kind == "token", hexadecimal).when(kind == "secret", secret)
        .otherwise(_substituted(entity, digest))
    )


def _matched(text: Column) -> Column:
    """What the pattern finds in a text, plain numbers included. Texts without
    a sign of any entity are not searched, and those without ``@`` not for e-mail addresses."""
    search = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.when(text.isNotNull(), F.array().cast("array<string>"))
    return F.when(text.contains("@"), search(PATTERN)).when(text.rlike(_SIGN), search(_WITHOUT_EMAIL)).otherwise(nothing)


def _personal(found: Column) -> Column:
    """Whether a match is no plain number: unbroken digits need an issuer's first digit and the card numbers' check digit."""
    doubled = F.transform(F.split(F.reverse(found), ""), lambda digit, i: digit.cast("int") * (i % 2 + 1))
    total = F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit - F.when(digit > 9, 9).otherwise(0))
    return F.when(found.rlike(_UNBROKEN), found.rlike("^[2-6]") & (total % 10 == 0)).otherwise(True)


def _found(text: Column) -> Column:
    """The entities of a text."""
    return F.filter(_matched(text), _personal)


def _title(before: Column) -> Column:
    """The word before an entity."""
    return F.regexp_extract(F.substr(before, F.greatest(F.length(before) - 12, F.lit(1))), r"(\p{L}+)\.?\s$", 1)


def _gender(title: Column) -> Column:
    """The role of first names after a title; null after any other word."""
    return F.when(title.isin(*FEMALE_TITLES), "f").when(title.isin(*MALE_TITLES), "m").when(title.isin(*OTHER_TITLES), "n")


def _words(name: Column) -> Column:
    """The words of a name, each with the white space after it."""
    return F.split(name, r"(?<=\s)")


def _roles(name: Column, gender: Column) -> Column:
    """``word`` and ``role`` of every word of a titled name that is replaced: the last one is the last name, as are initials."""
    words = F.filter(F.transform(_words(name), lambda w: F.regexp_replace(w, r"\s", "")), lambda w: ~w.rlike(f"^{_KEPT}$"))
    return F.transform(words, lambda w, i: F.struct(w.alias("word"), F.when((i == F.size(words) - 1) | w.endswith("."), "last").otherwise(gender).alias("role")))


def _units(entity: Column) -> Column:
    """What must stay distinct, as ``word`` and ``role``: the words of a name, first names for every gender, else the whole entity."""
    every = F.array_distinct(F.concat(*[_roles(entity, F.lit(gender)) for gender in "mfn"]))
    return F.when(kind_of(entity) == "name", every).otherwise(F.array(F.struct(entity.alias("word"), F.lit("").alias("role"))))


def _unit(word: Column, role: Column) -> Column:
    return F.concat(role, F.lit(" "), F.lower(word))


def conflicts(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The entities that need a later attempt for their surrogate to be
    distinct from all others and from all real entities: ``entity`` (role and
    text in lower case; names word by word) and ``attempt``."""
    found = docs.select(F.explode(_found(F.col(text))).alias("found")).select(F.explode(_units(F.col("found"))).alias("unit")).select("unit.*")
    entities = found.groupBy(_unit(F.col("word"), F.col("role")).alias("entity")).agg(F.min("word").alias("spelled"), F.first("role").alias("role"), F.lit(0).alias("attempt"))
    entities = stored(entities, "entities")
    while True:
        given = entities.withColumn("surrogate", F.lower(surrogate(F.col("spelled"), F.col("role"), F.col("attempt"), key)))
        twice = given.groupBy("surrogate").agg(F.count("entity").alias("n"), F.min("entity").alias("first")).filter("n > 1")
        real = entities.select(F.lower("spelled").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clash = given.join(twice, "surrogate", "left").join(real, "surrogate", "left").filter("real or entity != first").select("entity", F.lit(1).alias("again"))
        clash = stored(clash, "entity-conflicts")
        if clash.isEmpty():
            return entities.filter("attempt > 0").select("entity", "attempt")
        entities = stored(entities.join(clash, "entity", "left").select("entity", "spelled", "role", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), "entities")


def _named(text: Column) -> Column:
    """``word`` and ``role`` of the words of all titled names in a text."""
    titled = F.regexp_extract_all(text, F.lit(rf"\b(?:{_ANY_TITLE})\.?\s{_NAME}"), F.lit(0))
    gender = lambda t: _gender(F.regexp_extract(t, r"^\p{L}+", 0))
    return F.array_distinct(F.flatten(F.transform(titled, lambda t: _roles(F.regexp_replace(t, r"^\p{L}+\.?\s", ""), gender(t)))))


def _pattern(named: Column) -> Column:
    """The pattern of a text's entities, among them untitled mentions of its titled names."""
    words = F.filter(F.transform(named, lambda n: n["word"]), lambda w: w.rlike(r"^[^.]{2,}$"))
    # In falling order a longer name comes before its own beginning.
    one = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.array_distinct(words), asc=False), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    mention = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])"), one, F.lit(r"(?:\s"), one, F.lit(")*"))
    return F.when(F.size(words) > 0, mention).otherwise(F.lit(PATTERN))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``n_entities``.

    A null text stays null, with 0 entities. Repeated rows and the same entity
    in several rows get the same surrogates, and different ones get different
    surrogates. Names are replaced word by word, also where a document repeats
    a titled name, or a part of it, without the title.
    """
    later = stored(conflicts(docs, key, text), "later-attempts")
    digest = F.sha2(F.col(text).cast("binary"), 256)
    units = F.flatten(F.transform(_found(F.col(text)), _units))
    affected = (
        docs.select(digest.alias("_text"), F.explode(F.transform(units, lambda u: _unit(u["word"], u["role"]))).alias("entity")).join(later, "entity")
        .groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("_later"))
    )
    affected = stored(affected, "texts-with-later-attempts")
    rows = docs.withColumn("_digest", digest).join(affected, F.col("_digest") == F.col("_text"), "left")
    rows = rows.withColumn("_found", _matched(F.col(text)))
    rows = rows.withColumn("_named", F.when(F.exists("_found", lambda e: kind_of(e) == "name"), _named(F.col(text))))
    rows = rows.withColumn("_pattern", F.when(F.size("_named") > 0, _pattern(F.col("_named"))).otherwise(F.lit(PATTERN)))
    rows = rows.withColumn("_found", F.when(F.size("_named") > 0, F.regexp_extract_all(F.col(text), F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))
    rows = rows.withColumn("_around", F.when(F.size("_found") > 0, F.split(F.col(text), F.col("_pattern"), -1)))

    def one(word: Column, role: Column) -> Column:
        return surrogate(word, role, F.coalesce(F.try_element_at("_later", _unit(word, role)), F.lit(0)), key)

    def name(entity: Column, title: Column) -> Column:
        gender = _gender(title)
        # Without a title, a word has the role that it has in a titled name.
        roles = F.when(gender.isNotNull(), _roles(entity, gender)).otherwise(F.col("_named"))

        def replaced(piece: Column) -> Column:
            word, space = F.regexp_replace(piece, r"\s", ""), F.regexp_extract(piece, r"\s$", 0)
            role = F.get(F.filter(roles, lambda r: r["word"] == word), F.lit(0))["role"]
            return F.when(role.isNull(), piece).otherwise(F.concat(one(word, role), space))

        return F.array_join(F.transform(_words(entity), replaced), "")

    def substitute(entity: Column, i: Column) -> Column:
        new = F.when(kind_of(entity) == "name", name(entity, _title(F.get("_around", i)))).otherwise(one(entity, F.lit("")))
        return F.concat(F.when(_personal(entity), new).otherwise(entity), F.get("_around", i + 1))

    replaced = F.transform("_found", substitute)
    return rows.withColumn(text, F.when(F.size("_found") > 0, F.concat(F.get("_around", F.lit(0)), F.array_join(replaced, ""))).otherwise(F.col(text))).withColumn(
        "n_entities", F.greatest(F.size(F.filter("_found", _personal)), F.lit(0))
    ).drop("_digest", "_text", "_later", "_found", "_around", "_named", "_pattern")
