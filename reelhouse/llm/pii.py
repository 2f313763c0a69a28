"""Replace personal data by surrogates that keep type, format, script and gender.

Found are e-mail addresses, IP addresses, phone numbers, card and account numbers, secret tokens, and names
after a form of address (``Mr``, ``Frau``, ``г-жа`` ...) or an introduction (``my name is``, ``me llamo`` ...).
Each distinct entity of the corpus gets one surrogate, drawn by a keyed hash of its canonical form:

* Digits give digits, hexadecimal and letters give the same kind and case, and punctuation stays, so a
  number keeps its format. The canonical form of a number is its digits, so one phone number in two
  formats gets the same new digits in both.
* A name is replaced word by word, so ``Mrs Ann Lee`` and ``Mrs Lee`` stay one person. New names are built
  from syllables of the same script (Latin, Cyrillic or Greek), with endings that fit the gender of the form of
  address. An introduced name has the gender that a form of address gives one of its words elsewhere, else none.
* Two neighbouring words of such a name are a name in every text that holds them, if at least one in ten of these
  texts introduces or addresses it. So ``Miss New York`` doesn't change the city's name.
* Where a name of a text or a word of it stands elsewhere in the text by itself, it gets the same surrogate. If a man
  and a woman of the text share the word, the full name decides between them; the word alone gets one of the two
  surrogates, always the same.
* Entities of a type must not share a surrogate, nor may a surrogate be an entity of the corpus. Where
  that happens, all but the first draw again until none is left. Every few draws, names get one more
  syllable and addresses a wider range, so there is always room for more of them.

The key decides the surrogates and must be kept secret. Everything is built from DataFrame functions. A name that
no text of the corpus introduces or addresses stays.

Defined results: a null text stays null and an empty one empty; rows that repeat an id are each
replaced in full; rows without an id are replaced too; an empty table gives an empty table.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import free_name
from reelhouse.session import checkpoint_root, stored
from reelhouse.sources.tables import read_table

#: Forms of address by the gender they tell.
MALE = ("Mr", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "г-н", "господин", "κύριος", "κύριο")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Señorita", "Sra", "Srta", "Madame", "Mme", "Mademoiselle", "Mlle", "г-жа", "госпожа", "κυρία")
#: What people say before their name.
INTRODUCTIONS = (
    "my name is", "mein Name ist", "ich heiße", "me llamo", "mi nombre es", "je m'appelle", "mon nom est", "меня зовут", "με λένε",
)
WORD = r"\p{Lu}[\p{L}'-]*[\p{L}](?<!'s)"
#: What stands before the words of a name.
TITLE = rf"(?:{'|'.join((*MALE, *FEMALE))})\.? "
INTRODUCTION = rf"(?iu:{'|'.join(INTRODUCTIONS)}) (?:{TITLE})?"
#: Share of the texts with a pair of words that must introduce or address it before it counts as a name in all of them.
INTRODUCED = 0.1
#: Patterns by type, in the order in which they are tried at each place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "number": r"(?<![\w.])(?!\d{4}-\d\d-\d\d\b)(?:[A-Z]{2})?\d(?:[ -]?\d){8,18}(?!\d)",
    "token": r"(?<![A-Za-z0-9])(?=[A-Za-z_-]*\d)(?:(?:sk|pk|ghp|xox[abp])[_-])?[A-Za-z0-9]{20,}(?![A-Za-z0-9])",
    "name": rf"(?<![\p{{L}}-])(?:{INTRODUCTION}|{TITLE}){WORD}(?: {WORD}){{0,2}}",
}
#: Nothing begins inside a word, which spares the patterns most places of a text.
ANY = f"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"
#: Two neighbouring words that may be a name; the next pair may begin with the second one.
PAIR = rf"(?<![\p{{L}}'-])(?=({WORD} {WORD})(?!\p{{L}}))"
#: What stands around the names of a text where they are found again: no letter, and not the rest of an e-mail address.
AGAIN = (r"(?<!\p{L})(?=\p{Lu})(?:", r")(?!\p{L})(?![\w.%+-]*@)")
#: Draws after which the room for new names and addresses grows.
DRAWS = 3
#: Parts into which the surrogates of one text are divided, so that each place searches few of them.
PARTS = 1024
#: Syllables and endings of new names by script.
SYLLABLES = {
    "latin": ("ba be bi bo da de do fa fe fi ga go ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe pi ra re ri ro sa se si ta te ti to va ve vi".split(), "a", "o"),
    "cyrillic": ("ба бе би бо да де до фа фе фи га го ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па пе пи ра ре ри ро са се си та те ти то ва ве ви".split(), "а", "ов"),
    "greek": ("βα βε βι βο δα δε δι δο κα κε κι κο λα λε λι λο μα με μι μο να νε νι νο πα πε πι πο σα σε σι σο τα τε τι το".split(), "α", "ος"),
}
#: What stands before the ending, and the ending for people of unknown gender.
STEMS = {"latin": ("r", "i"), "cyrillic": ("р", "и"), "greek": ("ρ", "ι")}


def _digest(key: str, *parts: Column) -> Column:
    """128 hexadecimal digits that only the key's owner can foretell."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *(p.cast("string") for p in parts), F.lit(key)), 512)


def _letter(digest: Column, i: Column, among: str | list[str]) -> Column:
    """An element of ``among`` chosen by the ``i``-th pair of digits of the digest."""
    pick = F.conv(F.substring(digest, (i * 2 % 126 + 1).cast("int"), F.lit(2)), 16, 10).cast("int") % len(among)
    return F.element_at(F.array(*(F.lit(x) for x in among)), pick + 1)


def _same_format(form: Column, digest: Column) -> Column:
    """``form`` with every digit and letter replaced by one of its kind."""
    hexadecimal = form.rlike("^[0-9a-f]+$")

    def new(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike("[0-9]"), _letter(digest, i, "0123456789"))
            .when(c.rlike("[a-z]"), F.when(hexadecimal, _letter(digest, i, "abcdef")).otherwise(_letter(digest, i, "abcdefghijklmnopqrstuvwxyz")))
            .when(c.rlike("[A-Z]"), _letter(digest, i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c)
        )

    return F.array_join(F.transform(F.split(form, ""), new), "")


def _name(form: Column, gender: Column, digest: Column, n_syllables: Column) -> Column:
    """A name of the same script and gender."""

    def build(script: str) -> Column:
        (syllables, female, male), (stem, unknown) = SYLLABLES[script], STEMS[script]
        drawn = F.transform(F.sequence(F.lit(0), n_syllables - 1), lambda i: _letter(digest, i, syllables))
        return F.initcap(F.concat(F.array_join(drawn, ""), F.lit(stem), F.when(gender == "f", female).when(gender == "m", male).otherwise(unknown)))

    return F.when(form.rlike(r"\p{IsCyrillic}"), build("cyrillic")).when(form.rlike(r"\p{IsGreek}"), build("greek")).otherwise(build("latin"))


def _surrogate(key: str) -> Column:
    """The draw number ``attempt`` for the entity (``kind``, ``form``)."""
    kind, form = F.col("kind"), F.col("form")
    digest = _digest(key, kind, form, F.col("attempt"))
    wider = F.floor(F.col("attempt") / DRAWS).cast("int")
    # Private addresses, then reserved ones, then numbers that no address has: more than there are addresses.
    private = F.concat_ws(".", F.lit("10"), *(_number(digest, i, 256) for i in range(3)))
    reserved = F.concat_ws(".", _number(digest, 3, 16, 240), *(_number(digest, i, 256) for i in range(3)))
    beyond = F.concat_ws(".", *(_number(digest, i, 744, 256) for i in range(4)))
    address = F.when(wider == 0, private).when(wider == 1, reserved).otherwise(beyond)
    email = F.concat(*(_letter(digest, F.lit(i), "abcdefghijklmnopqrstuvwxyz") for i in range(10)), F.lit("@example."), F.regexp_extract(form, r"([a-z]+)$", 1))
    return (
        F.when(kind == "email", email).when(kind == "ip", address)
        .when(kind.startswith("name"), _name(form, F.right(kind, F.lit(1)), digest, wider + 4)).otherwise(_same_format(form, digest))
    )


def _number(digest: Column, i: int, n: int, first: int = 0) -> Column:
    """One of ``n`` numbers from ``first`` on."""
    return (F.conv(F.substring(digest, 8 * i + 1, 4), 16, 10).cast("int") % n + first).cast("string")


def _lead(found: Column) -> Column:
    """What stands before the name in a match."""
    return F.regexp_extract(found, f"^(?:{INTRODUCTION}|{TITLE})", 0)


def _name_words(found: Column) -> Column:
    return F.split(F.substring(found, F.length(_lead(found)) + 1, F.length(found)), " ")


def _canonical(found: Column) -> Column:
    """``kind`` and ``form`` of everything in a match that is replaced: one element, or one for each word of a name."""
    title = F.regexp_extract(_lead(found), rf"({'|'.join((*MALE, *FEMALE))})\.? $", 1)
    gender = F.when(title.isin(*FEMALE), "f").when(title.isin(*MALE), "m").otherwise("n")
    one = lambda kind, form: F.array(F.struct(F.lit(kind).alias("kind"), form.alias("form")))
    words = F.transform(_name_words(found), lambda w: F.struct(F.concat(F.lit("name "), gender).alias("kind"), w.alias("form")))
    cases = {
        "email": one("email", F.lower(found)), "ip": one("ip", found), "phone": one("phone", F.regexp_replace(found, r"\D", "")),
        "number": one("number", F.regexp_replace(found, r"\D", "")), "token": one("token", found),
    }
    return reduce(lambda rest, kind: F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), cases[kind]).otherwise(rest), reversed(cases), words)


def _with_known_gender(parts: DataFrame) -> DataFrame:
    """``parts`` where a name of unknown gender takes that of its first word that has one elsewhere."""
    told = parts.where("kind IN ('name f', 'name m')").groupBy("form").agg(F.min("kind").alias("told"))
    told = parts.where("kind = 'name n'").join(told, "form").groupBy("found").agg(F.min_by("told", "place").alias("told"))
    return parts.join(told, "found", "left").select("found", "place", F.coalesce("told", "kind").alias("kind"), "form")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, form, surrogate`` for the distinct ``kind, form`` of ``entities``, no surrogate twice in a kind."""
    checkpoint_root(entities.sparkSession)
    every = entities.distinct().checkpoint()
    names, done, waiting = every.select("kind", F.col("form").alias("surrogate")), None, every.withColumn("attempt", F.lit(0))
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(key))
        firsts = drawn.groupBy("kind", "surrogate").agg(F.min("form").alias("form"))
        firsts = firsts.join(names, ["kind", "surrogate"], "left_anti")
        if done is not None:
            firsts = firsts.join(done, ["kind", "surrogate"], "left_anti")
        firsts = firsts.select("kind", "form", "surrogate").checkpoint()
        done = firsts if done is None else done.unionByName(firsts)
        waiting = waiting.join(firsts, ["kind", "form"], "left_anti").withColumn("attempt", F.col("attempt") + 1).checkpoint()
        if waiting.isEmpty():
            return done


def _mentioned_names(texts: DataFrame, pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``row, name, new`` for every text and pair of words in it that other texts introduce often enough as a name.

    ``texts`` has ``row, text``, ``pairs`` has ``row, found``, and ``names`` tells the ``words`` and their surrogates ``new`` of each ``found``.
    """
    two = lambda i: F.struct(F.concat_ws(" ", F.col("words")[i], F.col("words")[i + 1]).alias("name"), F.slice("new", i + 1, 2).alias("new"))
    neighbours = names.where(F.size("words") > 1).select("found", F.inline(F.transform(F.sequence(F.lit(0), F.size("words") - 2), two)))
    introduced = pairs.join(neighbours, "found").groupBy("name").agg(F.count_distinct("row").alias("n_introduced"), F.min("new").alias("new"))
    introduced = stored(introduced, "introduced-names")
    mentions = texts.select("row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PAIR), F.lit(1)))).alias("name"))
    mentions = stored(mentions.join(introduced, "name"), "mentioned-names")
    often = mentions.groupBy("name").agg(F.count_distinct("row").alias("n"), F.max("n_introduced").alias("n_introduced"))
    often = stored(often.where(F.col("n_introduced") >= INTRODUCED * F.col("n")).select("name"), "names")
    return mentions.join(often, "name").select("row", "name", "new")


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, one after the other, by those of ``digits``."""
    marks = F.split(found, r"\d")
    return F.concat(F.array_join(F.zip_with(marks, F.split(digits, ""), lambda m, d: F.concat(m, F.coalesce(d, F.lit("")))), ""))


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity in the text replaced, and ``n_replaced``, the number of places."""
    checkpoint_root(docs.sparkSession)
    row, at, again, n = (free_name(docs, name) for name in ("row_key", "surrogates", "again", "n_replaced"))
    row_key = F.xxhash64(F.col(doc_id), F.col(text))
    texts = docs.select(row_key.alias("row"), F.col(text).alias("text"))
    pairs = texts.select("row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("found")).distinct().checkpoint()
    found = pairs.select("found").distinct()
    parts = found.select("found", F.posexplode(_canonical(F.col("found"))).alias("place", "part")).select("found", "place", "part.*")
    parts = _with_known_gender(parts.checkpoint()).checkpoint()
    drawn = surrogates(parts.select("kind", "form"), key)
    filled = parts.join(drawn, ["kind", "form"]).groupBy("found").agg(F.sort_array(F.collect_list(F.struct("place", "kind", "surrogate"))).alias("parts"))
    first, is_name = F.col("parts")[0], F.col("parts")[0]["kind"].startswith("name")
    surrogate = (
        F.when(first["kind"].isin("phone", "number"), _refill(F.col("found"), first["surrogate"]))
        .when(is_name, F.concat(_lead(F.col("found")), F.array_join("parts.surrogate", " "))).otherwise(first["surrogate"])
    )
    words = F.when(is_name, _name_words(F.col("found")))
    filled = stored(filled.select("found", surrogate.alias("surrogate"), words.alias("words"), F.col("parts.surrogate").alias("new")), "surrogates")

    # What a text's own names say goes before what other texts say.
    entry = lambda found, new, again, rank: F.struct(found.alias("found"), new.alias("surrogate"), F.lit(again).alias("again"), F.lit(rank).alias("rank"))
    name = lambda words, new, rank: F.concat(
        F.array(entry(F.array_join(words, " "), F.array_join(new, " "), True, rank)), F.zip_with(words, new, lambda w, n: entry(w, n, True, rank))
    )
    whole = F.array(entry(F.col("found"), F.col("surrogate"), False, 0))
    own = pairs.join(filled, "found").select(F.col("row").alias(row), F.inline(F.concat(whole, F.coalesce(name("words", "new", 0), F.array()))))
    others = _mentioned_names(texts, pairs, filled).select(F.col("row").alias(row), F.inline(name(F.split("name", " "), F.col("new"), 1)))
    entries = own.unionByName(others).repartition(row).groupBy(row, "found")
    entries = entries.agg(F.min(F.struct("rank", "surrogate"))["surrogate"].alias("surrogate"), F.max("again").alias("again"))
    part_of = lambda x: F.pmod(F.hash(x), F.lit(PARTS))
    # Longer names come first, so a full name is tried before its words.
    names = F.collect_list(F.when(F.col("again"), F.struct((-F.length("found")).alias("size"), "found")))
    maps = entries.groupBy(row, part_of("found").alias("part")).agg(F.map_from_entries(F.collect_list(F.struct("found", "surrogate"))).alias("map"), names.alias("names"))
    names = F.sort_array(F.flatten(F.collect_list("names")))["found"]
    maps = maps.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct("part", "map"))).alias(at), names.alias(again))
    pattern = F.when(F.size(again) > 0, F.concat(F.lit(f"{ANY}|{AGAIN[0]}"), F.array_join(again, "|"), F.lit(AGAIN[1]))).otherwise(ANY)
    joined = docs.withColumn(row, row_key).join(maps.select(row, at, pattern.alias(again)), row, "left")
    places = F.regexp_extract_all(F.col(text), F.col(again), F.lit(0))
    pieces = F.zip_with(F.split(F.col(text), F.col(again), -1), places, lambda p, m: F.concat(p, F.coalesce(F.element_at(F.element_at(F.col(at), part_of(m)), m), F.lit(""))))
    new_text = F.when(F.col(at).isNull(), F.col(text)).otherwise(F.array_join(pieces, ""))
    return joined.select(*(new_text.alias(text) if c == text else F.col(c) for c in docs.columns), F.when(F.col(at).isNull(), 0).otherwise(F.size(places)).alias(n))


def documents_without_personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document of the corpus with surrogates for its personal data.

    The key comes from the setting ``spark.reelhouse.surrogates.key`` unless given. Without either the run draws a
    secret one of its own: its surrogates fit together, but not with those of another run.
    """
    key = key or spark.conf.get("spark.reelhouse.surrogates.key", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)
