"""Near-duplicate company names, for entity resolution.

Names are reduced to a comparison key: accents removed, upper case,
punctuation dropped, spaces collapsed and the legal-form words at the end
(LTDA, ME, EPP, EIRELI, S.A., ...) removed.  Companies with equal keys have the
same name; keys are similar when they differ by one of these:

* ``order``: the same words in another order;
* ``spacing``: the same letters, with words joined or parted;
* ``typo``: one longer word with a letter added, missing, changed or swapped;
* ``abbreviation``: words cut short.

Similar keys are found through signatures that both have, not by comparing all
pairs.  A signature keeps so much of a name that only few different names can
share it, however many companies there are: all words but one letter, or one
whole word and the beginnings of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.operators.enrich import salted_join

# Accented letters of Portuguese names and their plain forms.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"

# Legal-form words that may end a company name.
LEGAL_FORMS = ("LTDA", "ME", "EPP", "EIRELI", "SA", "S A", "MEI", "SS", "SIMPLES")

# Words that connect others and may be left out.
CONNECTING = ("DE", "DA", "DO", "DAS", "DOS", "E")

# Shorter words and numbers have too many neighbours for a typo to be told.
TYPO_LETTERS = 5
# Letters that an abbreviation keeps at least.
KEPT_LETTERS = 3


def name_key(name: Column | str) -> Column:
    """Comparison key of a company name; NULL when nothing is left."""
    c = F.col(name) if isinstance(name, str) else name
    text = F.upper(F.translate(c, ACCENTED, PLAIN))
    text = F.regexp_replace(text, r"[^A-Z0-9 ]+", " ")
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    forms = "|".join(f.replace(" ", r"\s") for f in LEGAL_FORMS)
    text = F.trim(F.regexp_replace(text, rf"(\s({forms}))+$", ""))
    return F.when(text != "", text)


def key_words(key: str) -> Column:
    """The words of a key in alphabetical order, without connecting ones."""
    return F.array_sort(F.filter(F.split(key, " "), lambda w: ~w.isin(*CONNECTING)))


def _may_have_typo(word: Column) -> Column:
    return (F.length(word) >= TYPO_LETTERS) & ~word.rlike("[0-9]")


def signatures(key: str) -> Column:
    """Codes of which similar keys have at least one in common."""
    words = key_words(key)

    def but_one(word: Column, at: Column) -> Column:
        others = F.filter(words, lambda _, i: i != at)
        rest = F.array_join(others, " ")
        spots = F.when(_may_have_typo(word), F.sequence(F.lit(0), F.length(word))).otherwise(F.array(F.lit(0)))
        typos = F.transform(spots, lambda i: F.xxhash64(
            F.lit("typo"), rest, F.when(i == 0, word).otherwise(F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))))
        starts = F.array_join(F.array_sort(F.transform(others, lambda w: F.left(w, F.lit(KEPT_LETTERS)))), " ")
        return F.concat(typos, F.array(F.xxhash64(F.lit("abbreviation"), word, starts)))

    spacing = F.xxhash64(F.lit("spacing"), F.replace(F.col(key), F.lit(" "), F.lit("")))
    return F.array_distinct(F.concat(F.array(spacing), F.flatten(F.transform(words, but_one))))


def difference(left: str, right: str) -> Column:
    """How two different keys are similar, or NULL if they are not."""
    a, b = key_words(left), key_words(right)
    only_a, only_b = F.array_except(a, b), F.array_except(b, a)
    one, other = F.get(only_a, F.lit(0)), F.get(only_b, F.lit(0))
    letters = lambda w: F.array_sort(F.split(w, ""))
    edits = F.levenshtein(one, other)
    typo = _may_have_typo(one) & _may_have_typo(other) & ((edits <= 1) | (edits == 2) & (letters(one) == letters(other)))
    shortened = F.forall(F.zip_with(only_a, only_b, lambda x, y: F.coalesce(
        (F.least(F.length(x), F.length(y)) >= KEPT_LETTERS) & (x.startswith(y) | y.startswith(x)), F.lit(False))), lambda same: same)
    letters_only = lambda key: F.replace(F.col(key), F.lit(" "), F.lit(""))
    return (
        F.when(a == b, "order")
        .when(letters_only(left) == letters_only(right), "spacing")
        .when((F.size(a) != F.size(b)) | (F.size(only_a) != F.size(only_b)) | (F.size(only_a) == 0), F.lit(None))
        .when((F.size(only_a) == 1) & typo, "typo")
        .when((F.size(a) > F.size(only_a)) & shortened, "abbreviation")
    )


def similar_keys(keys: DataFrame) -> DataFrame:
    """(name_key, other_key, difference) for all similar pairs of distinct keys,
    in both directions."""
    signed = keys.select("name_key", F.explode(signatures("name_key")).alias("signature"))
    pairs = (
        signed.join(signed.withColumnRenamed("name_key", "other_key"), "signature")
        .where("name_key < other_key").select("name_key", "other_key").distinct()
        .withColumn("difference", difference("name_key", "other_key")).where("difference is not null")
    )
    return reduce(DataFrame.unionByName, [pairs, pairs.select(
        F.col("other_key").alias("name_key"), F.col("name_key").alias("other_key"), "difference")])


def similar_names(companies: DataFrame) -> DataFrame:
    """Companies whose name is the same as or similar to another company's.

    Returns (company_id, legal_name, name_key, group_companies, similar): one
    row per distinct (company, name).  ``group_companies`` is how many distinct
    companies carry that key; ``similar`` lists the similar keys with the kind
    of difference and the number of their companies, sorted by key.
    """
    named = (
        companies.where(F.col("company_id").isNotNull() & F.col("legal_name").isNotNull())
        .select("company_id", "legal_name")
        .distinct()
        .withColumn("name_key", name_key("legal_name"))
        .where(F.col("name_key").isNotNull())
    )
    sizes = (
        named.select("name_key", "company_id")
        .distinct()
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("group_companies"))
    )
    others = sizes.select(F.col("name_key").alias("other_key"), F.col("group_companies").alias("companies"))
    similar = (
        similar_keys(sizes.select("name_key")).join(others, "other_key").groupBy("name_key")
        .agg(F.array_sort(F.collect_list(F.struct("other_key", "difference", "companies"))).alias("similar"))
    )
    found = sizes.join(similar, "name_key", "left").where("group_companies > 1 or similar is not null")
    return salted_join(named, found, "name_key", "inner").select(
        "company_id", "legal_name", "name_key", "group_companies",
        F.coalesce("similar", F.array().cast(similar.schema["similar"].dataType)).alias("similar"),
    )
