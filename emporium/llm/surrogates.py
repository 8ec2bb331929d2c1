"""Replace personal data by invented values of the same kind.

Each detected value gets a surrogate that a secret key determines: an email for an email,
as many digits in the same layout for a number, a name of the same gender and script for a
name. The same person keeps the same surrogate in all documents, however the value is
written, and two different values never share one: surrogates are checked against each
other and against the real values of the corpus, and drawn again on a clash. People of one
name but different stated gender are two. Where a text repeats a name without its title,
that is replaced too.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.stored import stored

#: Patterns of titles and phrases that mark a name, by the gender that they state, if any.
TITLES = {
    "m": ("Mr", "Sir", "Herrn?", "Monsieur", r"M\.", "Señor", "Sr", "Don", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Srta", "Doña", "Госпожа"),
    "": ("Dr", "Doctor", "Prof", "Professor", "[Nn]ame is", "[Nn]ame ist", "heiße", "[ms]['’]appelle", "llamo", "nombre es"),
}
TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?\x20"
NAME = r"\p{Lu}(?:[\p{L}\p{M}'’-]*\p{L})"
#: All decimal digits but ASCII ones, and the ASCII digits for them.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
THEIR_VALUES = "".join(str(unicodedata.decimal(c)) for c in OTHER_DIGITS)
#: First and last syllables of invented names, by gender and script.
NAMES = {
    ("m", "latin"): (("Al", "Ber", "Cor", "Dan", "Ed", "Fer", "Gor", "Hen", "Jor", "Mar"), ("don", "rick", "vin", "mund", "bert", "nel", "win", "gar")),
    ("f", "latin"): (("Al", "Bea", "Cla", "Dia", "Eve", "Flo", "Gre", "Han", "Jo", "Mar"), ("lina", "tta", "nne", "rina", "bel", "ssa", "lia", "nora")),
    ("m", "cyrillic"): (("Ал", "Бор", "Вла", "Дан", "Ег", "Мак", "Ник", "Рад"), ("ор", "ислав", "имир", "ил", "ан", "ей")),
    ("f", "cyrillic"): (("Ал", "Бор", "Вла", "Дан", "Ев", "Мар", "Ник", "Рад"), ("ина", "ислава", "ана", "ия", "ела", "ора")),
}

#: Not where a date begins, which may look like a phone number with what follows it.
DATE = r"(?!\d{1,2}[./-]\d{1,2}[./-]\d{4})"

#: Patterns by kind, in the order in which they are tried at a place.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)",
    "phone": "|".join(
        rf"(?<!\w){layout}(?!\w)"
        for layout in (
            r"\+\d{1,3}(?:[ .()-]{0,2}\d){7,12}",
            r"\(?\d{3}\)?[ .-]{1,2}\d{3}[ .-]\d{4}",
            r"00[1-9]\d{0,2}(?:[ .()/-]{1,2}\d{1,8}){2,6}",  # 0033 6 12 34 56 78
            DATE + r"0[1-9](?:[ .-]?\d{2}){4}",  # 06 12 34 56 78
            DATE + r"(?=(?:[ ()/-]{0,3}\d){9})\(?0[1-9]\d{0,3}\)?[ /-]{1,3}(?:\d{5,9}|\d{2,4}(?:[ -]\d{2,4}){1,3})",  # 030 12345678
            r"[6-9]\d{2}[ -]\d{3}[ -]\d{3}",  # 912 345 678
            r"[6-9]\d{2}(?:[ -]\d{2}){3}",
            r"[89]\d[ -]\d{3}[ -]\d{2}[ -]\d{2}",
        )
    ),
    "number": r"(?<!\w)\d{13,19}(?!\w)|(?<!\w)\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}(?!\w)|(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "name": rf"(?<!\w)(?:{TITLE})++{NAME}(?:\x20{NAME})?",
}
#: What every text with personal data has: quick to search, so that few texts meet all patterns.
SIGN = rf"[0-9@\p{{Nd}}]|{TITLE}"
ANY = "(?U)" + "|".join(f"(?:{pattern})" for pattern in KINDS.values())


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """The documents with all personal data in `text` replaced, and their number in `n_replaced`.

    Row count and other columns stay; a null text stays null, with 0 replacements.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    personal = F.coalesce(F.col("text").rlike(SIGN) & F.col("text").rlike(ANY), F.lit(False))
    # Only texts with personal data are sent through the join; all others stay where they are read.
    rest = documents.where(~personal).select(*columns, F.lit(0).alias("n_replaced"))
    texts = documents.where(personal).select(*columns, F.sha2("text", 256).alias("_blob"))
    hits = texts.select("_blob", "text").dropDuplicates(["_blob"])
    values = hits.select("_blob", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "value"))
    values = stored(values, "personal-data")
    chosen = values.join(surrogates(values.select("value").distinct(), key), "value")
    untitled = lambda column: F.regexp_replace(column, f"^(?:{TITLE})+", "")
    is_name = F.col("value").rlike(f"^{TITLE}")
    # Longer names first, as they may hold shorter ones.
    pattern = F.concat(F.lit(r"(?U)(?<!\w)"), untitled("value"), F.lit(r"(?!\w)"))
    name = F.struct((-F.length(untitled("value"))).alias("order"), pattern.alias("pattern"), untitled("surrogate").alias("new"))
    chosen = chosen.groupBy("_blob").agg(
        F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("_chosen"),
        F.array_sort(F.collect_set(F.when(is_name, name))).alias("_names"),
    )
    joined = texts.join(stored(chosen, "replacements"), "_blob")
    renamed = lambda before: F.aggregate("_names", before, lambda text, name: F.regexp_replace(text, name["pattern"], name["new"]))
    pieces = F.zip_with(
        F.split("text", ANY), "_chosen", lambda before, new: F.concat(renamed(before), F.coalesce(new["surrogate"], F.lit("")))
    )
    replaced = [F.array_join(pieces, "").alias(c) if c == "text" else F.col(c) for c in columns]
    return rest.union(joined.select(*replaced, F.size("_chosen").alias("n_replaced")))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for a table of different values."""
    kind = F.coalesce(*(F.when(F.col("value").rlike(f"(?U)^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()))
    plain = F.translate("value", OTHER_DIGITS, THEIR_VALUES)
    title = F.when(kind == "name", F.regexp_extract("value", f"^(?:{TITLE})+", 0))
    same = F.expr(
        r"""CASE WHEN kind IN ('phone', 'number') THEN regexp_replace(plain, r'\D', '')
                 WHEN kind = 'name' THEN substring(value, length(title) + 1) ELSE lower(plain) END"""
    )
    people = values.select("value", kind.alias("kind"), title.alias("title"), plain.alias("plain"))
    people = people.withColumn("person", same)
    titled = lambda sex: F.col("title").rlike(r"(?:^|\x20)(?:" + "|".join(TITLES[sex]) + r")\.?\x20")
    sex = F.when(F.col("kind") == "name", F.when(titled("f"), "f").when(titled("m"), "m"))
    # Who is only named without a gender is the person whose gender other places state.
    stated_elsewhere = F.min("sex").over(Window.partitionBy("kind", "person"))
    people = people.withColumn("sex", sex).withColumn("sex", F.coalesce("sex", stated_elsewhere, F.lit("")))
    # A title that states the gender tells more than one that doesn't.
    stated = F.when(F.col("title").rlike("^(?:" + "|".join(TITLES["m"] + TITLES["f"]) + r")\.?\x20"), F.col("value"))
    open_ones = people.groupBy("kind", "person", "sex").agg(F.coalesce(F.min(stated), F.min("value")).alias("example"))
    real = stored(open_ones, "people")
    open_ones, settled, turn = real, None, 0
    while True:
        drawn = stored(open_ones.withColumn("core", _core(_random(key, turn), turn)), "drawn")
        taken = real.select("kind", F.col("person").alias("core"))
        taken = taken if settled is None else taken.union(settled.select("kind", "core"))
        first = drawn.groupBy("kind", "core").agg(F.min(F.struct("person", "sex")).alias("first")).select("kind", "core", "first.*")
        good = first.join(taken, ["kind", "core"], "left_anti")
        good = stored(good, "surrogates")
        settled = good if settled is None else settled.union(good)
        open_ones = drawn.drop("core").join(good, ["kind", "person", "sex"], "left_anti")
        turn += 1
        if open_ones.isEmpty():
            break
    return people.join(settled, ["kind", "person", "sex"]).select("value", _written("plain", "core").alias("surrogate"))


def _random(key: str, turn: int) -> Column:
    """64 hex digits that the key, the person and the number of the draw determine."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(turn)), "kind", "person", "sex"), 256)


def _core(random: Column, turn: int) -> Column:
    """The surrogate without its layout: digits, an address or a name.

    Names have as many words as the person's, up to two, and grow by a syllable with each
    turn, so that there are enough of them for any number of people.
    """
    part = lambda start, n: F.conv(F.substring(random, start, n), 16, 10).cast("long")
    digits = F.concat(*(F.lpad((part(k, 12) % 10**7).cast("string"), 7, "0") for k in (1, 14, 27)))
    address = F.concat_ws(".", *((part(k, 6) % 254 + 1).cast("string") for k in (1, 8, 15, 22)))
    female = F.col("sex") == "f"
    cyrillic = F.col("example").rlike(r"\p{IsCyrillic}")
    pick = lambda options, start: F.get(F.array(*map(F.lit, options)), (part(start, 6) % len(options)).cast("int"))
    word = lambda first, last, at: F.concat(pick(first, at), pick(last, at + 7), pick([x.lower() for x in first], at + 14), pick(last, at + 21))
    more = lambda last, k: F.get(
        F.array(*map(F.lit, last)),
        (F.conv(F.substring(F.sha2(F.concat(random, F.lit(str(k))), 256), 1, 6), 16, 10).cast("long") % len(last)).cast("int"),
    )
    longer = lambda first, last, at: F.concat(word(first, last, at), *(more(last, k) for k in range(turn)))
    second = lambda parts: F.when(F.col("person").contains(" "), word(*parts, 30))
    name = F.coalesce(
        *(
            F.when((female == (g == "f")) & (cyrillic == (s == "cyrillic")), F.concat_ws(" ", longer(*parts, 1), second(parts)))
            for (g, s), parts in NAMES.items()
        )
    )
    return (
        F.when(F.col("kind") == "email", F.concat(F.lit("user."), F.substring(random, 1, 12), F.lit("@example.org")))
        .when(F.col("kind") == "ip", address)
        .when(F.col("kind") == "name", name)
        .otherwise(F.substring(digits, F.lit(1), F.length("person")))
    )


def _written(value: str, core: str) -> Column:
    """The surrogate in the value's layout: digits between the same signs, a name behind the same titles."""
    digits = F.expr(
        f"""aggregate(split({value}, ''), named_struct('text', '', 'used', 0), (s, c) -> named_struct(
            'text', concat(s.text, IF(c RLIKE '[0-9]', substring({core}, s.used + 1, 1), c)),
            'used', s.used + IF(c RLIKE '[0-9]', 1, 0)), s -> s.text)"""
    )
    return (
        F.when(F.col("kind").isin("phone", "number"), digits)
        .when(F.col("kind") == "name", F.concat("title", core))
        .otherwise(F.col(core))
    )
