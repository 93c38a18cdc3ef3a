"""Replacing personal data with keyed surrogates of the same form.

E-mail addresses, phone, card, account and identity numbers, IP addresses,
credentials and names after a title are found by one pattern and replaced in
place, all with built-in functions.  A surrogate keeps the type and format of what it
replaces: digits stay digits, letters stay letters of their script and case,
card numbers keep their issuer digit and stay as valid as they were, octets
stay octets, and a given name becomes another one of the same gender.

Surrogates come from a keyed permutation of all strings of one format: four
times, one half of the characters is shifted by amounts that a keyed digest
of the other half gives.  So the same person or number always gets the same
surrogate in every document (coreference), and two different ones never get
the same (distinctness) without comparing them across the corpus; ``clashes``
checks this for any table of replacements.  Without the key a surrogate
can't be turned back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import new_work_dir

TITLE = (
    r"(?:Mrs?|Ms|Miss|Dr|Prof|Professor|Sir|Herrn?|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Mlle|Господин|Госпожа|Доктор)\.? (?:Dr\. )?"
)
# Names that are also ordinary words or months: they are replaced after a title
# or beside another name, but not where they stand alone.
ALSO_WORDS = (
    "April August Bill Brown Dawn Faith Frank Grace Grant Green Hope Joy June King Long Mark May Rich Rose Short Summer White Will Young "
    "Klein Lang Weber Wolf Petit Rue Marché Вера Любовь Надежда"
).split()
# Forms of personal data, in the order in which they are tried at a place.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "credential": r"(?<![A-Za-z])(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{8,}+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": (
        r"(?<![0-9.-])[3-6](?:[0-9]{12,18}|[0-9]{7}[ -][0-9]{8}|[0-9]{3}(?:(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3}(?![ -]?[0-9]))?"
        r"|[ -][0-9]{6}[ -][0-9]{4,5}|(?:[ -][0-9]{3}){3}))(?![0-9])"
    ),
    # International, North American, and with a trunk zero or in pairs.
    "phone": (
        r"(?<![0-9A-Za-z])(?:\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|\+[0-9](?:(?:[ .-]?\(?|\)[ .-]?)[0-9]){6,12}"
        r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
        r"|(?:0[1-9][0-9]{1,3}|\(0[1-9][0-9]{0,3}\))(?:[ /-][0-9]{5,8}|(?:[ -][0-9]{3,4}){2})"
        r"|0[1-9](?:[ .-][0-9]{2}){4}|[6-9][0-9]{2}(?: [0-9]{2}){3})(?![0-9])"
    ),
    "name": rf"(?<![\p{{L}}]){TITLE}\p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,3}}",
}
ANY_FORM = "|".join(FORMS.values())
# A text without any of these holds none of the forms.
HINT = rf"[0-9@]|[=:]|{TITLE}"

# Common given names by gender.
GIVEN_NAMES = (
    (
        "James John Robert Michael William David Thomas Peter Paul Hans Karl Klaus Pierre Jean Luc Carlos José Juan Miguel Luis "
        "Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Steven Andrew Kevin Brian George Edward Henry Jack Oliver "
        "Stefan Andreas Jürgen Wolfgang Uwe Markus Felix Lukas Jonas Jacques Philippe Michel Nicolas Antoine Louis Hugo Étienne "
        "Antonio Manuel Francisco Javier Pedro Diego Pablo Sergio Иван Сергей Александр Дмитрий Андрей Алексей Михаил Николай"
    ).split(),
    (
        "Mary Anna Laura Linda Susan Karen Sarah Emma Julia Petra Ingrid Claire Marie Sophie Camille Carmen Lucía Elena Sofía Isabel "
        "Patricia Jennifer Elizabeth Barbara Jessica Nancy Lisa Margaret Sandra Ashley Emily Nicole Helen Rachel Olivia Alice Grace "
        "Sabine Monika Ursula Renate Heike Katrin Lena Hannah Greta Nathalie Isabelle Sylvie Juliette Chloé Manon Léa Élodie "
        "María Ana Pilar Teresa Rosa Marta Paula Lucia Мария Елена Ольга Татьяна Наталья Ирина Светлана Екатерина"
    ).split(),
)
# Each becomes another one of its gender and script.
NAME_GROUPS = [[name for name in names if (name[0] >= "А") == cyrillic] for names in GIVEN_NAMES for cyrillic in (False, True)]
# Alphabets within which characters move.
ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)


# Those for names: vowels stay vowels, so that names can be spoken.
SOUNDS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ", *ALPHABETS[5:],
)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def shifted_letter(char: Column, amount: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """``char`` moved within its alphabet; any other character as it is."""
    letters = "".join(alphabets)

    def moved(place: Column) -> Column:
        first, size, start = F.lit(0), F.lit(len(alphabets[0])), 0
        for alphabet in alphabets[1:]:
            start += len(alphabets[alphabets.index(alphabet) - 1])
            first = F.when(place > start, start).otherwise(first)
            size = F.when(place > start, len(alphabet)).otherwise(size)
        there = F.substr(F.lit(letters), first + (place - 1 - first + amount) % size + 1, F.lit(1))
        return F.when(place > 0, there).otherwise(char)

    return let(F.instr(F.lit(letters), char), moved)


def shifted_sound(char: Column, amount: Column) -> Column:
    return shifted_letter(char, amount, SOUNDS)


def shifted_octet(octet: Column, amount: Column) -> Column:
    return ((octet.cast("int") + amount) % 256).cast("string")


def permuted(items: Column, key: Column, shifted=shifted_letter) -> Column:
    """A keyed permutation of the arrays of characters (or octets) that have
    the same alphabets in the same places."""
    half = F.floor(F.size(items) / 2).cast("int")
    halves = F.struct(
        F.slice(items, F.lit(1), half).alias("left"), F.slice(items, half + 1, F.size(items) - half).alias("right")
    )

    def turned(both: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat(key, F.lit(":"), turn.cast("string"), F.lit(":"), F.lower(F.array_join(both["left"], "."))), 512)
        return let(digest, lambda digest: F.struct(
            F.transform(both["right"], lambda item, i: shifted(
                item, F.conv(F.substr(digest, i % 62 * 2 + 1, F.lit(4)), 16, 10).cast("int"))).alias("left"),
            both["left"].alias("right"),
        ))

    turns = F.array(*map(F.lit, range(4)))
    return F.aggregate(turns, halves, turned, lambda both: F.concat(both["left"], both["right"]))


def check_sum(number: Column) -> Column:
    """The sum that is a multiple of ten in valid card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))


def formatted(plain: Column, found: Column, gap: str) -> Column:
    """The characters of ``plain`` with the gaps that ``found`` has."""
    return let(plain, lambda plain: F.array_join(F.transform(F.split(found, ""), lambda char, i: F.when(char.rlike(gap), char).otherwise(
        F.substr(plain, F.length(F.regexp_replace(F.substr(found, F.lit(1), i + 1), gap, "")), F.lit(1)))), ""))


def other_name(name: Column, key: str) -> Column:
    """Another name for one word of a name, whatever its role.

    A common given name becomes another one of the same gender and script.  Any other
    word gets new letters but, if it is long enough, keeps its last one, which
    often tells the gender.
    """
    common, *by_group = (F.split(F.lit(" ".join(names)), " ") for names in (sum(GIVEN_NAMES, []), *NAME_GROUPS))

    def spoken(word: Column) -> Column:
        end = F.when(F.length(word) > 3, F.length(word) - 1).otherwise(F.length(word))
        letters = permuted(F.split(F.substr(word, F.lit(1), end), ""), F.lit(f"{key}:name"), shifted_sound)
        return F.concat(F.array_join(letters, ""), F.substr(word, end + 1))

    # New letters that happen to spell a common name are drawn again.
    out = F.aggregate(F.array(*map(F.lit, range(4))), name, lambda word, turn: F.when(
        (turn == 0) | F.array_contains(common, word), spoken(word)).otherwise(word))
    for names, listed in zip(NAME_GROUPS, by_group):
        place = F.array_position(listed, name).cast("int")
        step = 1 + sum(key.encode()) % (len(names) - 1)
        out = F.when(place > 0, listed[(place - 1 + step) % len(names)]).otherwise(out)
    return out


def surrogate(found: Column, key: str) -> Column:
    """The replacement of one string that matched a form."""
    kind = F.lit("name")
    for form in ("phone", "card", "ssn", "ip", "iban", "access_key", "credential", "email"):
        kind = F.when(found.rlike(f"^(?:{FORMS[form]})$"), form).otherwise(kind)
    at = F.instr(found, "@")
    digits = F.regexp_replace(found, "[^0-9]", "")
    account = F.regexp_replace(found, " ", "")
    # The last nine digits are the same with a country code, a trunk zero or neither.
    phone_start = F.greatest(F.length(digits) - 9, F.when(found.startswith("+"), 2).otherwise(1))
    title = F.regexp_extract(found, f"^{TITLE}", 0)
    words = F.split(F.substr(found, F.length(title) + 1), "(?<=[ -])|(?=[ -])")

    # What stays in front, without gaps; what gets new characters; what stays behind.
    def parts(kind: Column) -> Column:
        whole = F.when(kind.isin("card", "phone"), digits).when(kind == "iban", account).otherwise(found)
        head = (
            F.when(kind == "credential", F.length(F.regexp_extract(found, r"^[A-Za-z_-]+\s*[=:]\s*[\"']?", 0)))
            .when(kind.isin("access_key", "iban"), 4).when(kind == "card", 1).when(kind == "phone", phone_start).otherwise(0))
        end = F.when(kind == "email", at - 1).when(kind == "card", F.length(digits) - 1).otherwise(F.length(whole))
        return F.struct(kind.alias("kind"), F.substr(whole, F.lit(1), head).alias("head"), F.substr(whole, head + 1, end - head).alias("body"))

    def replaced(part: Column) -> Column:
        moved = F.array_join(permuted(F.split(part["body"], ""), F.concat(F.lit(f"{key}:"), part["kind"])), "")
        return let(F.concat(part["head"], moved), lambda plain: (
            F.when(part["kind"] == "email", F.concat(plain, F.substr(found, at)))
            .when(part["kind"] == "iban", formatted(plain, found, " "))
            .when(part["kind"] == "phone", formatted(plain, found, "[^0-9]"))
            .when(part["kind"] == "card", F.when(check_sum(found) % 10 != 0, found).otherwise(formatted(
                F.concat(plain, ((10 - check_sum(F.concat(plain, F.lit("0"))) % 10) % 10).cast("string")), found, "[^0-9]")))
            .otherwise(plain)))

    octets = F.transform(F.split(found, r"\."), lambda octet: octet.cast("int").cast("string"))
    return let(kind, lambda kind: (
        F.when(kind == "name", F.concat(title, F.array_join(F.transform(words, lambda word: other_name(word, key)), "")))
        .when(kind == "ip", F.array_join(permuted(octets, F.lit(f"{key}:ip"), shifted_octet), "."))
        .otherwise(let(parts(kind), replaced))))


def any_form(text: Column) -> Column:
    """The pattern of all personal data in ``text``: the forms, and each word
    of the names that follow a title somewhere in it, but for ordinary words."""
    names = F.regexp_extract_all(text, F.lit(f"({FORMS['name']})"), 0)
    words = F.array_distinct(F.flatten(F.transform(names, lambda name: F.split(F.regexp_replace(name, f"^{TITLE}", ""), "[ -]"))))
    words = F.array_except(words, F.split(F.lit(" ".join(ALSO_WORDS)), " "))
    return let(words, lambda words: F.when(F.size(words) > 0, F.concat(
        F.lit(ANY_FORM + r"|(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))).otherwise(F.lit(ANY_FORM)))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by surrogates.

    Adds ``personal``, an array with ``found`` and ``surrogate`` of every
    replacement in order.  A name that follows a title is replaced wherever
    the text has it again.  All other text stays exactly as it is.  A null
    text stays null and an empty one empty, both without replacements;
    repeated rows are treated alike; other columns pass through, except one
    that is itself named ``personal``.
    """
    text = F.col("text")

    def parts(form: Column) -> Column:
        """What was found, and the text between."""
        found = F.regexp_extract_all(text, F.concat(F.lit("("), form, F.lit(")")), 1)
        return F.struct(
            F.transform(found, lambda x: F.struct(x.alias("found"), surrogate(x, key).alias("surrogate"))).alias("found"),
            F.split(text, form, -1).alias("between"))

    listed = docs.withColumn("personal", F.when(text.rlike(HINT), let(any_form(text), parts)))
    found = F.coalesce(F.col("personal.found"), F.array().cast("array<struct<found:string,surrogate:string>>"))
    pieces = F.transform(
        F.col("personal.between"),
        lambda piece, i: F.concat(piece, F.coalesce(F.get(F.col("personal.found"), i)["surrogate"], F.lit(""))))
    return listed.withColumns({
        "text": F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text),
        "personal": F.filter(found, lambda x: x["found"] != x["surrogate"]),  # numbers that are no cards stay
    })


def checked_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``with_surrogates``, stored in the shared work folder and checked there: no
    two strings in ``docs`` may get the same surrogate."""
    path = new_work_dir(docs.sparkSession, "surrogates")
    with_surrogates(docs, key).write.parquet(path)
    replaced = docs.sparkSession.read.parquet(path)
    if n := clashes(replaced).count():
        raise ValueError(f"{n} surrogates or replaced strings are not distinct; choose another key")
    return replaced


def clashes(replaced: DataFrame) -> DataFrame:
    """Surrogates of ``with_surrogates`` output that stand for more than one
    string, or strings with more than one surrogate; there should be none."""
    # An address may be written with a zero before an octet.
    plain = F.regexp_replace("p.found", r"(?<![^.])0(?=[0-9](?:\.|$))", "")
    pairs = replaced.select(F.explode("personal").alias("p")).select(plain.alias("found"), "p.surrogate").distinct()
    both = pairs.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("surrogate").alias("value"))
    return both.union(pairs.groupBy("found").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("found"))
